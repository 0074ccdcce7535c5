"""Base classes for starting, suspending and catching up Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reservelake.functions.times import to_utc_ntz, utc_now
from reservelake.session import scratch_area
from reservelake.sources.datasets import AppendOnlySource
from reservelake.sources.stage import FILES_PER_GROUP
from reservelake.sources.tables import Table

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Internal tables add files in commit order, so old entries can expire from the seen-files cache.
# External files can arrive with any modification time and must be tracked indefinitely.
INTERNAL_MAX_FILE_AGE = "30d"
EXTERNAL_MAX_FILE_AGE = "36500d"


class BatchInputStats(NamedTuple):
    """A micro-batch's file count, row count and earliest file arrival time, where available."""

    files: int | None
    rows: int
    arrived_at: datetime | None


class FinishedBatch(NamedTuple):
    """Timing and input statistics for a micro-batch committed to its target table."""

    batch_id: int
    started_at: datetime
    finished_at: datetime
    intake: BatchInputStats


class StreamJob(ABC):
    """A streaming query that writes to ``table``.

    The checkpoint is stored under the table path to keep the two in sync. Spark may replay a batch
    after a restart, so ``process`` receives ``step`` as an idempotency key to commit it only once.
    """

    interval_sec = 60
    files_per_batch: int | None = FILES_PER_GROUP
    output_mode = "append"

    def __init__(self, name: str, table: Table):
        self.name = name
        self.table = table
        self.query: StreamingQuery | None = None
        self.on_batch: Callable[[FinishedBatch], None] | None = None

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame to consume."""

    @abstractmethod
    def process(self, batch_df: DataFrame, step: str) -> None:
        """Process one micro-batch. No batch is triggered without new input."""

    def intake(self, batch_df: DataFrame, previous_commit: int) -> BatchInputStats:
        """Compute input statistics for a processed batch. Only called if ``on_batch`` is set."""
        return BatchInputStats(None, batch_df.count(), None)

    def resume(self, interval_sec: float | None = None) -> None:
        """Resume from the checkpoint in the background, by default at the job's own interval."""
        self._start(processingTime=f"{interval_sec or self.interval_sec} seconds")

    def suspend(self) -> None:
        """Stop the background query and raise its exception if it failed."""
        if self.query is not None:
            self.query.stop()
            self.query.awaitTermination()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True)
        self.query.awaitTermination()

    def wait_until_current(self) -> None:
        """Block until the running query has committed all available input."""
        self.query.processAllAvailable()

    def error(self) -> Exception | None:
        """Return the exception that terminated the query, if any."""
        return self.query and self.query.exception()

    def state(self) -> str:
        """Return the job state: FAILED, RUNNING or SUSPENDED."""
        if self.error():
            return "FAILED"
        return (
            "RUNNING" if self.query is not None and self.query.isActive else "SUSPENDED"
        )

    def new_rows(self, table: AppendOnlySource) -> DataFrame:
        """Stream the rows of an append-only table from the beginning."""
        return self._reader(table).schema(table.schema).parquet(table.data_glob)

    def new_files(self, table: AppendOnlySource) -> DataFrame:
        """Stream the ``path`` and ``arrived_at`` of a table's files without opening them."""
        reader = (
            self._reader(table).format("binaryFile").option("recursiveFileLookup", True)
        )
        files_df = reader.schema(BINARY_FILE_SCHEMA).load(table.data_glob)
        return files_df.select(
            "path", to_utc_ntz("modificationTime").alias("arrived_at")
        )

    def _reader(self, table: AppendOnlySource) -> DataStreamReader:
        max_file_age = (
            INTERNAL_MAX_FILE_AGE if isinstance(table, Table) else EXTERNAL_MAX_FILE_AGE
        )
        reader = self.table.spark.readStream.option("maxFileAge", max_file_age)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = utc_now()
        previous_commit = self.table.last_commit()
        with scratch_area(self.table.spark):
            self.process(batch_df, f"{self.name}@{batch_id}")
        if self.on_batch:
            times = started_at, utc_now()
            self.on_batch(
                FinishedBatch(batch_id, *times, self.intake(batch_df, previous_commit))
            )

    def _start(self, **trigger_options: object) -> None:
        self.query = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/_checkpoints/{self.name}")
            .foreachBatch(self._run_batch)
            .trigger(**trigger_options)
            .start()
        )


class Flow:
    """A pipeline of streaming jobs in dependency order, upstream first."""

    def __init__(self, *jobs: StreamJob):
        self.jobs = jobs

    def __iter__(self) -> Iterator[StreamJob]:
        return iter(self.jobs)

    def catch_up(self) -> None:
        """Process each job's available input in dependency order, then stop."""
        for job in self.jobs:
            job.catch_up()

    @contextmanager
    def running(self, interval_sec: float | None = None) -> Iterator[None]:
        """Run all jobs in the background and suspend them when the context exits, even on error."""
        with ExitStack() as stack:
            for job in self.jobs:
                job.resume(interval_sec)
                stack.callback(job.suspend)
            yield

    def wait_until_current(self) -> None:
        """Block until all available input has reached the last table. Call inside ``running``."""
        for job in self.jobs:
            job.wait_until_current()
