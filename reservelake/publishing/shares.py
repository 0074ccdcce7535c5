"""Data shares: filtered copies of the published views in one persistent directory per consumer.

A Spark view cannot restrict anyone who can read its underlying files, so consumers are isolated
by giving each its own copy::

    <path>/live/consumer_id=<id>/refresh=<n>/view_name=<view>/lot=<lot>/
    <path>/provider/

A consumer's directory is created private and never replaced, so permissions granted on it persist.
Each refresh appears there atomically with all its views: incremental rows for the detail view and
full snapshots of the others. Data a consumer may no longer access moves to the provider's archive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reservelake.functions.measures import NET_LIABILITY
from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.operators.enrichment import IS_ADDITION, EnrichedTable
from reservelake.operators.joins import filter_by_keys
from reservelake.operators.run_totals import (
    TOTALS_KEY,
    get_incremental_totals,
    build_totals_schema,
)
from reservelake.operators.summary import SUMMARY_COLUMNS, combine_summaries
from reservelake.publishing.entitlements import (
    GRANT_SCOPE,
    partition_entitled_rows,
    get_entitled_rows,
    resolve_granted_scopes,
    get_active_grants,
)
from reservelake.publishing.views import (
    COMPARISON_VIEW,
    DETAIL_COLUMNS,
    DETAIL_VIEW,
    SUMMARY_VIEW,
)
from reservelake.reports.movements import (
    COHORT_STANDARD_KEY,
    COMPARISON_MEASURES,
    compute_run_deltas_from_totals,
)
from reservelake.schemas import COHORT_KEY, COUNT, FLAG, TEXT, TIMESTAMP, TOTAL, columns
from reservelake.sources.filesystem import FileSystem, escape_glob
from reservelake.sources.tables import ROWS, Draft, SnapshotTable

SHARE_NAME = "ACTUARIAL_RESULTS_SHARE"
# Maps each shareable view to its net liability column.
AMOUNT_COLUMN_BY_VIEW = {
    SUMMARY_VIEW: "total_net_liability",
    DETAIL_VIEW: "net_liability",
    COMPARISON_VIEW: "delta_net_liability",
}
MANIFEST_SCHEMA = columns(
    share_name=TEXT,
    consumer_id=TEXT,
    view_name=TEXT,
    row_count=COUNT,
    total_net_liability=TOTAL,
    delivered_at=TIMESTAMP,
)
# Datasets stored alongside the manifest in each delivery.
TOTALS = "totals"
HELD = "held"
WITHDRAWN = "withdrawn"
OUTBOX = "outbox"
CONSUMER_SCOPE_KEY = ["consumer_id", *GRANT_SCOPE]


class Share:
    """Keeps each consumer's copy of ``views`` in sync with the ``silver`` table.

    A refresh is first committed on the provider side, then published by renaming directories.
    If publishing is interrupted, the next refresh completes it.
    """

    def __init__(
        self,
        silver: EnrichedTable,
        path: str,
        views: Sequence[str] = (SUMMARY_VIEW, DETAIL_VIEW),
        name: str = SHARE_NAME,
    ):
        self.silver = silver
        self.views = views
        self.name = name
        self._file_system = FileSystem(silver.spark, path)
        self.path = self._file_system.qualified(path)
        self.live = f"{self.path}/live"
        self._file_system.make_folder(self.live)
        self._file_system.make_private_folder(f"{self.path}/provider")
        part_schemas = {
            TOTALS: columns(build_totals_schema(silver), new_count=COUNT),
            HELD: columns(
                **dict.fromkeys(CONSUMER_SCOPE_KEY, TEXT), lot=LongType(), is_fresh=FLAG
            ),
            WITHDRAWN: columns(lot=LongType()),
        }
        deliveries_path = f"{self.path}/provider/deliveries"
        self.deliveries = SnapshotTable(
            silver.spark, deliveries_path, MANIFEST_SCHEMA, **part_schemas
        )

    def refresh(self, entitlements_df: DataFrame) -> DataFrame:
        """Deliver new rows, apply grant changes and return the manifest."""
        self._hand_over()
        last_processed = self.deliveries.followed("silver")
        latest_commit = self.silver.last_commit()
        with self.deliveries.committing(
            f"silver@{latest_commit}"
        ) as draft, draft.workspace() as workspace:
            new_commits = range(last_processed + 1, latest_commit + 1)
            totals_df = self._update_totals(draft, new_commits)
            scopes_df = workspace.hold(_aggregate_by_scope(totals_df), "scopes")
            consumer_scopes_df = self._settle_scopes(
                draft, resolve_granted_scopes(scopes_df, entitlements_df)
            )

            self._file_system.make_folder(draft.folder(OUTBOX))
            metric_specs = []
            for view in self.views:
                if view == DETAIL_VIEW:
                    view_df = self._detail(
                        new_commits,
                        range(last_processed + 1),
                        scopes_df,
                        consumer_scopes_df,
                    )
                    entitled_totals_df = get_entitled_rows(
                        scopes_df, consumer_scopes_df
                    )
                    metric_specs.append(
                        (
                            view,
                            entitled_totals_df,
                            "model_point_count",
                            "total_net_liability",
                        )
                    )
                else:
                    view_df = get_entitled_rows(
                        workspace.hold(_build_view_from_totals(view, totals_df), view),
                        consumer_scopes_df,
                    )
                    view_df = view_df.withColumn("lot", F.lit(0))
                    metric_specs.append(
                        (view, view_df, "1", AMOUNT_COLUMN_BY_VIEW[view])
                    )
                writer = view_df.withColumn("view_name", F.lit(view)).write.mode(
                    "append"
                )
                writer.partitionBy("consumer_id", "view_name", "lot").parquet(
                    draft.folder(OUTBOX)
                )
            metadata_columns = {
                "share_name": F.lit(self.name),
                "delivered_at": timestamp_ntz_literal(utc_now()),
            }
            metric_dfs = [_select_manifest_metrics(*spec) for spec in metric_specs]
            draft.write(
                self._per_view(
                    get_active_grants(entitlements_df), *metric_dfs
                ).withColumns(metadata_columns)
            )
        self._hand_over()
        return self.manifest()

    def manifest(self) -> DataFrame:
        """Return the expected totals, with one row per view and consumer with an active grant."""
        return self.deliveries.read()

    def audit(self, consumers_df: DataFrame) -> DataFrame:
        """Aggregate delivered data by consumer and view, with zeros for listed consumers with none."""
        amount_types = dict.fromkeys(AMOUNT_COLUMN_BY_VIEW.values(), TOTAL) | {
            "net_liability": NET_LIABILITY
        }
        schema = columns(**amount_types, consumer_id=TEXT, view_name=TEXT)
        delivered_df = self.silver.spark.read.schema(schema).parquet(
            escape_glob(self.live)
        )
        # Empty partition values are read back as null. Consumer IDs are never null, so restore ''.
        select_exprs = (
            "coalesce(consumer_id, '')",
            "view_name",
            "1",
            f"coalesce({', '.join(amount_types)})",
        )
        return self._per_view(consumers_df, delivered_df.selectExpr(*select_exprs))

    def _latest(self, part: str) -> DataFrame:
        return self.deliveries.read_part(part, self.deliveries.last_commit())

    def _additions(self, commits: range) -> DataFrame:
        """Return rows added in ``commits``. Late metadata only adds rows, as the views omit it."""
        return self.silver.history(ROWS, commits).filter(IS_ADDITION)

    def _update_totals(self, draft: Draft, commits: range) -> DataFrame:
        """Write and return the totals after ``commits``; ``new_count`` counts the rows they added."""
        previous_df = self._latest(TOTALS).withColumn("new_count", F.lit(0))
        incremental_df = get_incremental_totals(self.silver, commits, TOTALS_KEY)
        combined_df = previous_df.unionByName(
            incremental_df.withColumn("new_count", F.col("model_point_count"))
        )
        draft.write(
            combine_summaries(
                combined_df, TOTALS_KEY, F.sum("new_count").alias("new_count")
            ),
            TOTALS,
        )
        return draft.read(TOTALS)

    def _settle_scopes(self, draft: Draft, granted_df: DataFrame) -> DataFrame:
        """Write and return each consumer's scopes, flagging those that need a backfill.

        Revoking any scope withdraws its entire ``lot`` partition. Scopes in a lot were granted
        together, so this rarely affects scopes that are still granted; those are redelivered.
        """
        previous_df = self._latest(HELD)
        draft.write(
            previous_df.join(granted_df, CONSUMER_SCOPE_KEY, "left_anti")
            .select("lot")
            .distinct(),
            WITHDRAWN,
        )
        retained_df = previous_df.join(draft.read(WITHDRAWN), "lot", "left_anti")
        consumer_scopes_df = granted_df.join(
            retained_df.selectExpr(*CONSUMER_SCOPE_KEY, "lot AS kept_in"),
            CONSUMER_SCOPE_KEY,
            "left",
        )
        column_updates = {
            "lot": F.coalesce("kept_in", "lot"),
            "is_fresh": F.isnull("kept_in"),
        }
        draft.write(consumer_scopes_df.withColumns(column_updates), HELD)
        return draft.read(HELD)

    def _detail(
        self,
        new_commits: range,
        previous_commits: range,
        scopes_df: DataFrame,
        consumer_scopes_df: DataFrame,
    ) -> DataFrame:
        """Return new rows for all granted scopes, plus a backfill for newly assigned ones."""
        new_rows_df = self._additions(new_commits).select(*DETAIL_COLUMNS)
        detail_df = partition_entitled_rows(
            new_rows_df,
            _get_scope_row_counts(scopes_df, "new_count"),
            consumer_scopes_df,
            "lot",
        )
        history_counts_df = _get_scope_row_counts(
            scopes_df, "model_point_count - new_count"
        )
        backfill_scopes_df = consumer_scopes_df.filter("is_fresh").join(
            history_counts_df, list(GRANT_SCOPE), "left_semi"
        )
        if previous_commits and not backfill_scopes_df.isEmpty():
            history_df = self._additions(previous_commits).select(*DETAIL_COLUMNS)
            cohorts_df = backfill_scopes_df.select("cohort_id").distinct()
            history_df = filter_by_keys(
                history_df, cohorts_df, "cohort_id", spread_by=DETAIL_COLUMNS
            )
            detail_df = detail_df.union(
                partition_entitled_rows(
                    history_df,
                    history_counts_df,
                    consumer_scopes_df.filter("is_fresh"),
                    "lot",
                )
            )
        return detail_df

    def _per_view(self, consumers_df: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
        column_names = ("consumer_id", "view_name", "row_count", "total_net_liability")
        view_names = F.explode(F.lit(list(self.views)))
        combined_df = consumers_df.select("consumer_id", view_names, F.lit(0), F.lit(0))
        for metric_df in metric_dfs:
            combined_df = combined_df.toDF(*column_names).union(metric_df)
        return combined_df.groupBy(*column_names[:2]).agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_net_liability").cast(TOTAL).alias("total_net_liability"),
        )

    def _hand_over(self) -> None:
        """Publish the latest delivery to the consumer directories. Each step is idempotent."""
        fs = self._file_system
        refresh_id = self.deliveries.last_commit()
        outbox = self.deliveries.folder(refresh_id, OUTBOX)
        consumer_glob = f"{escape_glob(self.live)}/*"
        if not fs.exists(outbox):
            return
        if withdrawn_lots := ",".join(
            str(row.lot) for row in self._latest(WITHDRAWN).collect()
        ):
            for directory in fs.paths(
                f"{consumer_glob}/*/view_name={DETAIL_VIEW}/lot={{{withdrawn_lots}}}"
            ):
                if directory.split("/")[-3] != f"refresh={refresh_id}":
                    self._archive(directory)
        for consumer_dir in fs.names(f"{escape_glob(outbox)}/consumer_id=*"):
            fs.make_private_folder(f"{self.live}/{consumer_dir}")
            fs.rename(
                f"{outbox}/{consumer_dir}",
                f"{self.live}/{consumer_dir}/refresh={refresh_id}",
            )
        for directory in fs.paths(
            f"{consumer_glob}/refresh={refresh_id - 1}/view_name=*"
        ):
            if not directory.endswith(DETAIL_VIEW):
                self._archive(directory)
        fs.rename(outbox, self.deliveries.folder(refresh_id, "handed_over"))

    def _archive(self, directory: str) -> None:
        archive_path = (
            f"{self.path}/provider/archive{directory.removeprefix(self.live)}"
        )
        self._file_system.rename(directory, archive_path)


def _aggregate_by_scope(totals_df: DataFrame) -> DataFrame:
    metric_columns = ("model_point_count", "new_count", "total_net_liability")
    return totals_df.groupBy(*GRANT_SCOPE).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def _get_scope_row_counts(scopes_df: DataFrame, count_expr: str) -> DataFrame:
    return scopes_df.selectExpr(*GRANT_SCOPE, f"{count_expr} AS row_count").filter(
        "row_count > 0"
    )


def _build_view_from_totals(view: str, totals_df: DataFrame) -> DataFrame:
    if view == SUMMARY_VIEW:
        return combine_summaries(totals_df, COHORT_KEY).select(*SUMMARY_COLUMNS)
    # Count each result once when comparing runs, even if the metadata join duplicated it.
    run_totals_df = combine_summaries(
        totals_df.filter("is_primary"), (*COHORT_STANDARD_KEY, "run_id")
    )
    measure_exprs = (f"total_{name} AS {name}" for name in COMPARISON_MEASURES)
    return compute_run_deltas_from_totals(
        run_totals_df.selectExpr(*COHORT_STANDARD_KEY, "run_id", *measure_exprs)
    )


def _select_manifest_metrics(
    view: str, df: DataFrame, count_expr: str, amount_expr: str
) -> DataFrame:
    return df.selectExpr("consumer_id", f"'{view}'", count_expr, amount_expr)
