"""Detect when a run is completed and fully loaded, and therefore ready to publish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.times import epoch_minutes
from reservelake.operators.joins import join_lookup, filter_by_keys
from reservelake.operators.ordered import with_running_totals
from reservelake.schemas import COMPLETED, COUNT, RESULT_KEY, TEXT, TIMESTAMP, columns
from reservelake.sources.commit_index import CommitIndex
from reservelake.sources.datasets import AppendOnlySource
from reservelake.sources.tables import RevisableTable
from reservelake.streaming.job import StreamJob

FIRST_LOADS = "first_loads"
TIMELINE = "timeline"
AUXILIARY_SCHEMAS = {
    FIRST_LOADS: columns(
        **dict.fromkeys(RESULT_KEY, TEXT),
        declared=COUNT,
        loaded_at=TIMESTAMP,
        known_at=TIMESTAMP,
    ),
    TIMELINE: columns(
        run_id=TEXT, loaded_at=TIMESTAMP, new_results=COUNT, declared=COUNT
    ),
}
SCHEMA = columns(
    run_id=TEXT, rows_received=COUNT, rows_declared=COUNT, ready_at=TIMESTAMP
)


class RunReadiness(StreamJob):
    """Tracks each run's distinct result count, first declared count and the time it became ready.

    Deduplicating arbitrarily late reloads requires retaining every result key. That is too large
    for the streaming state store, so each key is persisted with the table when first seen. A batch
    is compared only with the keys it could duplicate, from the commits that contain its runs, and
    the resulting deltas are appended to a compact per-run timeline.
    """

    def __init__(
        self, results: AppendOnlySource, metadata: AppendOnlySource, path: str
    ):
        table = RevisableTable(
            results.spark, path, SCHEMA, "run_id", **AUXILIARY_SCHEMAS
        )
        super().__init__("RUN_READINESS", table)
        self.results = results
        self.metadata = metadata
        self.index = CommitIndex(table, ["run_id"], TIMELINE)

    def source(self) -> DataFrame:
        """Union results and metadata into a narrow stream; only results have a ``scenario_id``."""
        declared_expr = (
            f"IF(status = '{COMPLETED}', model_point_count, NULL) AS declared"
        )
        results_df = self.new_rows(self.results).select(*RESULT_KEY, "loaded_at")
        metadata_df = self.new_rows(self.metadata).selectExpr(
            "run_id", declared_expr, "loaded_at"
        )
        return results_df.unionByName(metadata_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, step: str) -> None:
        table = self.table
        if table.has_step(step):
            return
        with table.committing(step) as txn, txn.workspace() as workspace:
            incoming_df = workspace.hold(batch_df, "arrived")
            existing_df, timeline_df = self._side_parts([])
            if not table.is_new():
                ranges_df = workspace.hold(
                    _compute_model_point_ranges(incoming_df), "spans"
                )
                commits = self.index.commits_with(table.supersede(txn, ranges_df))
                existing_df, timeline_df = self._side_parts(commits)
                existing_df = _filter_to_ranges(existing_df, ranges_df)
                timeline_df = filter_by_keys(
                    timeline_df, ranges_df, "run_id", spread_by=["loaded_at"]
                )
            txn.write(_find_first_loads(incoming_df, existing_df), FIRST_LOADS)
            txn.write(_compute_timeline_deltas(txn.read(FIRST_LOADS)), TIMELINE)
            txn.write(_compute_readiness(timeline_df.union(txn.read(TIMELINE))))

    def _side_parts(self, commits: list[int]) -> list[DataFrame]:
        return [
            self.table.history(part, commits).drop("commit_no")
            for part in AUXILIARY_SCHEMAS
        ]


def _compute_model_point_ranges(incoming_df: DataFrame) -> DataFrame:
    model_points_df = incoming_df.select("run_id", "model_point_id").distinct()
    return model_points_df.groupBy("run_id").agg(
        F.min("model_point_id").alias("first_point"),
        F.max("model_point_id").alias("last_point"),
    )


def _filter_to_ranges(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    is_in_range = F.expr("model_point_id BETWEEN first_point AND last_point")
    return join_lookup(
        df,
        ranges_df,
        ["run_id"],
        "left_semi",
        spread_by=["model_point_id"],
        condition=is_in_range,
    )


def _find_first_loads(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return keys that are new or were loaded before their recorded first load, ``known_at``."""
    return (
        existing_df.withColumn("known_at", F.col("loaded_at"))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*RESULT_KEY, "declared")
        .agg(F.min("loaded_at").alias("loaded_at"), F.min("known_at").alias("known_at"))
        .filter("known_at IS NULL OR loaded_at < known_at")
    )


def _compute_timeline_deltas(first_loads_df: DataFrame) -> DataFrame:
    """Compute the result count delta and any declared count per run and load time.

    An existing result that arrives with an earlier load time counts as -1 at its previous load time
    and +1 at the earlier one.
    """
    deltas_expr = "stack(2, loaded_at, 1, known_at, -1) AS (loaded_at, change)"
    return (
        first_loads_df.selectExpr("run_id", "scenario_id", "declared", deltas_expr)
        .dropna(subset="loaded_at")
        .groupBy("run_id", "loaded_at")
        .agg(
            F.expr("sum(IF(scenario_id IS NULL, 0, change)) AS new_results"),
            F.min("declared").alias("declared"),
        )
    )


def _compute_readiness(deltas_df: DataFrame) -> DataFrame:
    timeline_df = deltas_df.groupBy("run_id", "loaded_at").agg(
        F.sum("new_results").alias("new_results")
    )
    running_totals_df = with_running_totals(
        timeline_df,
        ["run_id"],
        "loaded_at",
        epoch_minutes("loaded_at"),
        {"received": F.col("new_results")},
    )
    declarations_df = (
        deltas_df.dropna(subset="declared")
        .groupBy("run_id")
        .agg(F.min(F.struct("loaded_at", "declared")).alias("declaration"))
    )
    is_ready = "loaded_at >= declaration.loaded_at AND received >= declaration.declared"
    return (
        join_lookup(
            running_totals_df,
            declarations_df,
            ["run_id"],
            "left",
            spread_by=["loaded_at"],
        )
        .groupBy("run_id")
        .agg(
            F.sum("new_results").alias("rows_received"),
            F.max("declaration.declared").alias("rows_declared"),
            F.expr(f"min(loaded_at) FILTER (WHERE {is_ready}) AS ready_at"),
        )
    )
