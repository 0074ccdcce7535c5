"""The derived path: incrementally maintained tables that always match a full recomputation."""

from pyspark.sql import DataFrame, Row, SparkSession

from reservelake.operators.enrichment import (
    EnrichedTable,
    enrich,
    join_late_metadata,
    prepare_run_metadata,
)
from reservelake.operators.joins import filter_by_keys
from reservelake.operators.run_totals import get_incremental_totals, write_run_totals
from reservelake.operators.summary import SummaryTable
from reservelake.schemas import (
    COHORT_KEY,
    RESULTS_SCHEMA,
    RUN_METADATA_SCHEMA,
    TIMESTAMP,
    columns,
)
from reservelake.sources.datasets import AppendOnlySource, read_files
from reservelake.streaming.job import BatchInputStats, StreamJob
from reservelake.streaming.job_log import (
    ENRICHED_REFRESH,
    REFRESH,
    SUMMARY_REFRESH,
    TARGET_LAG_SEC,
    JobLog,
)

METADATA = "metadata"


class DerivedEnrichedTable(EnrichedTable):
    """Stores enriched results along with the metadata used to enrich them."""

    def __init__(self, spark: SparkSession, path: str):
        side_schemas = {METADATA: columns(RUN_METADATA_SCHEMA, loaded_at=TIMESTAMP)}
        super().__init__(spark, path, rounded=False, **side_schemas)


class EnrichedRefresh(StreamJob):
    """Incrementally joins new results to all metadata, and existing results to new metadata.

    Metadata can arrive months after its results. A stream-stream join would have to keep every
    result in state for that long, whereas the table already stores them.

    ``with_totals`` also commits the totals of the new rows, saving work if several jobs need them.
    """

    interval_sec = TARGET_LAG_SEC[ENRICHED_REFRESH]

    def __init__(
        self,
        results: AppendOnlySource,
        metadata: AppendOnlySource,
        log: JobLog,
        table: DerivedEnrichedTable,
        *,
        with_totals: bool = False,
    ):
        super().__init__(ENRICHED_REFRESH, table)
        self.results = results
        self.metadata = metadata
        self.log = log
        self.with_totals = with_totals

    def source(self) -> DataFrame:
        # Stream file paths, since a stream of rows would be read twice to separate the two inputs.
        result_files_df = self.new_files(self.results).selectExpr(
            "*", "true AS is_result"
        )
        return result_files_df.union(
            self.new_files(self.metadata).selectExpr("*", "false")
        )

    def process(self, batch_df: DataFrame, step: str) -> None:
        table = self.table
        if table.has_step(step):
            return
        # Collects at most ``files_per_batch`` paths per input.
        files = batch_df.collect()
        new_results = read_files(
            self.results, [file.path for file in files if file.is_result]
        )
        metadata_files = [file.path for file in files if not file.is_result]
        new_metadata = read_files(self.metadata, metadata_files).select(
            table.parts[METADATA].names
        )

        with self.log.execution(REFRESH, self.name, "SILVER"), table.committing(
            step
        ) as draft:
            all_metadata = table.read_part(METADATA).union(new_metadata)
            enriched_df = enrich(
                new_results.select(*RESULTS_SCHEMA.names, "loaded_at"), all_metadata
            )
            if metadata_files:
                draft.write(new_metadata, METADATA)
            if metadata_files and not table.is_new():
                run_ids = table.supersede(draft, new_metadata)
                existing_df = filter_by_keys(
                    table.results(run_ids), run_ids, "run_id", spread_by=table.spread_by
                )
                enriched_df = enriched_df.unionByName(
                    join_late_metadata(existing_df, prepare_run_metadata(new_metadata))
                )
            draft.write(enriched_df)
            if self.with_totals:
                write_run_totals(table, draft)

    def intake(self, batch_df: DataFrame, previous_commit: int) -> BatchInputStats:
        return _compute_input_stats(batch_df.collect(), self.results)


class SummaryRefresh(StreamJob):
    """Incrementally updates the cohort summary from new commits to the enriched table."""

    interval_sec = TARGET_LAG_SEC[SUMMARY_REFRESH]
    # No limit, so a refresh of the enriched table is never split across batches.
    files_per_batch = None

    def __init__(
        self, enriched: DerivedEnrichedTable, log: JobLog, table: SummaryTable
    ):
        super().__init__(SUMMARY_REFRESH, table)
        self.enriched = enriched
        self.log = log

    def source(self) -> DataFrame:
        return self.new_files(self.enriched)

    def process(self, batch_df: DataFrame, step: str) -> None:
        with self.log.execution(REFRESH, self.name, "CURATED"):
            commits = sorted(
                {self.enriched.commit_of(file.path) for file in batch_df.collect()}
            )
            self.table.add_increment(
                get_incremental_totals(self.enriched, commits, COHORT_KEY), step
            )

    def intake(self, batch_df: DataFrame, previous_commit: int) -> BatchInputStats:
        return _compute_input_stats(batch_df.collect(), self.enriched)


def _compute_input_stats(files: list[Row], source: AppendOnlySource) -> BatchInputStats:
    """Compute batch input stats. Counting only reads footers, so files can be from any table."""
    row_count = read_files(source, [file.path for file in files]).count()
    return BatchInputStats(
        len(files), row_count, min((file.arrived_at for file in files), default=None)
    )
