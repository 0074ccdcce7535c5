"""Task-based pipeline that enriches each raw result once, using metadata as of its load time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.times import to_utc_ntz
from reservelake.operators.enrichment import EnrichedTable, enrich
from reservelake.operators.summary import SummaryTable
from reservelake.sources.datasets import AppendOnlySource
from reservelake.streaming.job import BatchInputStats, StreamJob
from reservelake.streaming.job_log import AGGREGATE_TASK, ENRICH_TASK, TASK, JobLog


class EnrichmentTasks(StreamJob):
    """Appends each enriched batch to ``silver``, then aggregates it into ``gold`` if provided.

    Each task commits independently, so after an interruption between them only the second has to
    be recovered. Late-arriving metadata does not update existing rows; use
    ``operators.enrichment.backfill_late_metadata`` for that.
    """

    def __init__(
        self,
        results: AppendOnlySource,
        metadata: AppendOnlySource,
        log: JobLog,
        silver: EnrichedTable,
        gold: SummaryTable | None = None,
    ):
        super().__init__(ENRICH_TASK, silver)
        silver.reserve_for(self.name)
        self.results = results
        self.metadata = metadata
        self.log = log
        self.gold = gold

    def source(self) -> DataFrame:
        arrived_at = to_utc_ntz("_metadata.file_modification_time")
        first_row_arrived_at = F.when(F.col("_metadata.row_index") == 0, arrived_at)
        return self.new_rows(self.results).withColumn(
            "arrived_at", first_row_arrived_at
        )

    def process(self, batch_df: DataFrame, step: str) -> None:
        silver = self.table
        with self.log.execution(TASK, ENRICH_TASK, "SILVER") as enrich_job_id:
            metadata_df = self.metadata.read()
            silver.write(
                enrich(
                    batch_df, metadata_df, rounded=silver.rounded, point_in_time=True
                ),
                step,
            )
        if self.gold is not None:
            with self.log.execution(
                TASK, AGGREGATE_TASK, "CURATED", parent=enrich_job_id
            ):
                self.gold.follow(silver)

    def intake(self, batch_df: DataFrame, previous_commit: int) -> BatchInputStats:
        return BatchInputStats(
            *batch_df.selectExpr(
                "count(arrived_at)", "count(*)", "min(arrived_at)"
            ).first()
        )
