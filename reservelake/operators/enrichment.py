"""The silver layer: results joined to their run's metadata, with derived measures.

Run ids are not guaranteed to be unique in the metadata, so a result appears once per metadata row
of its run, or once as an *unmatched* row if the run has no metadata.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from reservelake.functions.measures import (
    NET_LIABILITY,
    ROUNDED_RATIO,
    csm_ratio,
    net_liability,
    rounded_csm_ratio,
)
from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.operators.joins import join_lookup
from reservelake.operators.ordered import flag_first_row
from reservelake.schemas import (
    COUNT,
    FLAG,
    RESULT_DIMENSIONS,
    RESULTS_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from reservelake.session import materialize
from reservelake.sources.change_stream import RESULTS_STREAM, ChangeStream
from reservelake.sources.commit_index import CommitIndex
from reservelake.sources.datasets import AppendOnlySource
from reservelake.sources.filesystem import escape_glob
from reservelake.sources.tables import RevisableTable

RUN_COLUMNS = ("model_version", "run_status", "run_duration_sec")
ENRICHED_COLUMNS = (*RESULTS_SCHEMA.names, *RUN_COLUMNS, "net_liability", "csm_ratio")
IS_UNMATCHED = "metadata_loaded_at IS NULL"
# SQL predicate for net-new rows, as opposed to rows that replace an unmatched row.
# Late metadata never changes amounts, so summing only these rows keeps totals correct.
IS_ADDITION = "NOT (was_unmatched AND is_primary)"
# Results loaded and processed in the same batch were joined to the same metadata.
BATCH_KEY = ("run_id", "loaded_at", "processed_at")


class EnrichedTable(RevisableTable):
    """Enriched results table whose unmatched rows are superseded when their metadata arrives.

    Stores ``ENRICHED_COLUMNS``, three audit timestamps and two flags. ``is_primary`` marks one row
    per raw result, and ``was_unmatched`` marks rows created by backfilling an unmatched row.
    """

    revisable = IS_UNMATCHED
    spread_by = ("model_point_id",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        rounded: bool,
        **part_schemas: StructType,
    ):
        self.rounded = rounded
        schema = columns(
            RESULTS_SCHEMA,
            model_version=TEXT,
            run_status=TEXT,
            run_duration_sec=COUNT,
            net_liability=NET_LIABILITY,
            csm_ratio=ROUNDED_RATIO if rounded else DoubleType(),
            loaded_at=TIMESTAMP,
            metadata_loaded_at=TIMESTAMP,
            processed_at=TIMESTAMP,
            is_primary=FLAG,
            was_unmatched=FLAG,
        )
        super().__init__(spark, path, schema, "run_id", **part_schemas)

    def reserve_for(self, writer: str) -> None:
        """Allow only one writer type: each tracks its own offset, so two would duplicate rows."""
        registered_writers = self.file_system.names(
            f"{escape_glob(self.path)}/_feeder/*"
        )
        if not registered_writers:
            self.file_system.make_folder(f"{self.path}/_feeder/{writer}")
        elif registered_writers != [writer]:
            raise RuntimeError(
                f"{self.path} is fed by {registered_writers[0]}, not by {writer}."
            )

    @cached_property
    def index(self) -> CommitIndex:
        """Index of the result batches in each commit and the metadata they were joined to."""
        return CommitIndex(self, (*BATCH_KEY, "metadata_loaded_at"))

    def results(self, lookup_keys: DataFrame) -> DataFrame:
        """Return one row per loaded result, including reloads, from the matching commits.

        Only commits containing one of the runs or batches in ``lookup_keys`` are read.
        """
        return (
            self.read(self.index.commits_with(lookup_keys))
            .filter("is_primary")
            .withColumn("was_unmatched", F.expr(IS_UNMATCHED))
            .drop(*RUN_COLUMNS, "metadata_loaded_at", "is_primary")
        )


def join_runs(
    results: DataFrame, runs: DataFrame, how: str, condition: Column | None = None
) -> DataFrame:
    """Join results to per-run rows on ``run_id``, handling skew from very large runs."""
    return join_lookup(
        results,
        runs,
        ["run_id"],
        how,
        spread_by=["model_point_id"],
        condition=condition,
    )


def prepare_run_metadata(metadata: DataFrame) -> DataFrame:
    """Select the metadata columns for enrichment and flag each run's first row as ``is_primary``.

    ``run_duration_sec`` is compute time over all nodes, not wall-clock time.
    """
    run_metadata = metadata.selectExpr(
        "run_id",
        "model_version",
        "status AS run_status",
        "total_compute_seconds AS run_duration_sec",
        "loaded_at AS metadata_loaded_at",
    )
    return flag_first_row(run_metadata, ["run_id"], "metadata_loaded_at", "is_primary")


def enrich(
    results: DataFrame,
    metadata: DataFrame,
    *,
    rounded: bool = False,
    point_in_time: bool = False,
) -> DataFrame:
    """Add run metadata, net liability and the CSM ratio to raw results.

    ``rounded`` gives the ratio to 4 decimal places instead of as a double. With ``point_in_time``,
    a result only joins to metadata loaded at or before its own load time, regardless of when the
    job runs.
    """
    as_of_condition = (
        F.expr("metadata_loaded_at <= loaded_at") if point_in_time else None
    )
    return join_runs(
        results, prepare_run_metadata(metadata), "left", as_of_condition
    ).withColumns(
        {
            "net_liability": net_liability(),
            "csm_ratio": rounded_csm_ratio() if rounded else csm_ratio(),
            "processed_at": timestamp_ntz_literal(utc_now()),
            "is_primary": F.expr("coalesce(is_primary, true)"),
            "was_unmatched": F.lit(False),
        }
    )


def append_new_results(
    results: AppendOnlySource, metadata: DataFrame, silver: EnrichedTable
) -> None:
    """Enrich unprocessed raw rows and append them to ``silver``."""
    silver.reserve_for(RESULTS_STREAM)
    stream = ChangeStream(RESULTS_STREAM, results, silver)
    stream.consume(lambda new_rows: enrich(new_rows, metadata, rounded=silver.rounded))


def join_late_metadata(
    results: DataFrame, late_metadata: DataFrame, join_keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Join ``EnrichedTable.results()`` to late-arriving rows from ``prepare_run_metadata``."""
    joined = join_lookup(
        results, late_metadata, join_keys, "inner", spread_by=["model_point_id"]
    )
    return joined.withColumn("is_primary", F.expr("is_primary AND was_unmatched"))


def backfill_late_metadata(silver: EnrichedTable, metadata: DataFrame) -> DataFrame:
    """Backfill stored results with late-arriving metadata and return the added rows.

    Only commits containing affected runs are read, and only those runs are written to. Their
    unmatched rows are superseded in the same commit.
    """
    watermarks = (
        silver.index.entries()
        .groupBy(*BATCH_KEY)
        .agg(F.max("metadata_loaded_at").alias("seen_until"))
    )
    is_late = F.expr("seen_until IS NULL OR metadata_loaded_at > seen_until")
    late_metadata = join_lookup(
        watermarks,
        prepare_run_metadata(metadata),
        ["run_id"],
        "inner",
        spread_by=BATCH_KEY,
        condition=is_late,
    )
    late_metadata = materialize(late_metadata, "missed-metadata")
    previous_commit = silver.last_commit()
    if not late_metadata.isEmpty():
        with silver.committing() as draft:
            draft.write(
                join_late_metadata(
                    silver.results(late_metadata.select(*BATCH_KEY)),
                    late_metadata,
                    BATCH_KEY,
                )
            )
            silver.supersede(draft, late_metadata.filter("seen_until IS NULL"))
    return silver.committed_after(previous_commit)


def get_latest_enriched_rows(
    results: DataFrame, metadata: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` enriched rows, using load time as the processing time.

    These can only come from the latest ``limit`` results, so the limit is applied before the join.
    """
    latest = results.orderBy(
        F.desc("loaded_at"), *RESULT_DIMENSIONS, net_liability()
    ).limit(limit)
    output_cols = (*RESULT_DIMENSIONS, "run_status", "net_liability")
    return (
        enrich(latest, metadata)
        .select(F.col("loaded_at").alias("processed_at"), *output_cols)
        .orderBy(F.desc("processed_at"), *map(F.asc_nulls_last, output_cols))
        .limit(limit)
    )
