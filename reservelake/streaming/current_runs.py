"""Maintain the latest metadata record for each run from the append-only raw table."""

from pyspark.sql import DataFrame

from reservelake.operators.deduplication import get_latest_run_metadata
from reservelake.schemas import COUNT, RUN_METADATA_SCHEMA, TIMESTAMP, columns
from reservelake.sources.datasets import AppendOnlySource
from reservelake.sources.tables import RevisableTable
from reservelake.streaming.job import StreamJob


class CurrentRuns(StreamJob):
    """Keeps each run's latest record in streaming state and upserts the runs in each batch.

    There is no watermark: records can arrive arbitrarily late, and the state is one row per run.
    """

    output_mode = "update"

    def __init__(self, metadata: AppendOnlySource, path: str):
        schema = columns(RUN_METADATA_SCHEMA, loaded_at=TIMESTAMP, versions=COUNT)
        super().__init__(
            "CURRENT_RUNS", RevisableTable(metadata.spark, path, schema, "run_id")
        )
        self.metadata = metadata

    def source(self) -> DataFrame:
        return get_latest_run_metadata(self.new_rows(self.metadata))

    def process(self, batch_df: DataFrame, step: str) -> None:
        if self.table.has_step(step):
            # The batch is already committed, but must be consumed to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.table.committing(step) as draft:
            draft.write(batch_df)
            if not self.table.is_new():
                self.table.supersede(draft, draft.read())
