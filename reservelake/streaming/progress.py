"""Persistent log of streaming job progress and state."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType

from reservelake.functions.times import utc_now
from reservelake.schemas import COUNT, TEXT, TIMESTAMP, columns
from reservelake.streaming.job import FinishedBatch, StreamJob
from reservelake.streaming.job_log import EntryLog

BATCH = "BATCH"
STATE = "STATE"
SCHEMA = columns(
    stream_name=TEXT,
    entry_kind=TEXT,
    state=TEXT,
    error_message=TEXT,
    batch_id=COUNT,
    started_at=TIMESTAMP,
    duration_sec=DoubleType(),
    input_files=COUNT,
    input_rows=COUNT,
    rows_per_sec=DoubleType(),
    lag_sec=DoubleType(),
    target_lag_sec=COUNT,
    recorded_at=TIMESTAMP,
)


class ProgressLog(EntryLog):
    """Logs metrics for each batch of the monitored streams, and each stream's state per poll.

    ``lag_sec`` is the time from the arrival of a batch's earliest file until the batch is committed.
    For a pipe, ``input_rows`` is the number of rows loaded. A batch replayed after a restart is
    logged again.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMA)

    def watch(self, jobs: Iterable[StreamJob]) -> None:
        """Log each subsequent batch of ``jobs`` before Spark marks it as complete."""
        for job in jobs:
            job.on_batch = partial(self._enter_batch, job)

    def record(self, jobs: Iterable[StreamJob]) -> None:
        """Log the current state of each job, including its error if it failed."""
        for job in jobs:
            error = job.error()
            self._enter(
                job, STATE, state=job.state(), error_message=error and str(error)
            )

    def _enter_batch(self, job: StreamJob, batch: FinishedBatch) -> None:
        num_files, num_rows, arrived_at = batch.intake
        duration_sec = (batch.finished_at - batch.started_at).total_seconds()
        self._enter(
            job,
            BATCH,
            state="RUNNING",
            batch_id=batch.batch_id,
            started_at=batch.started_at,
            duration_sec=duration_sec,
            input_files=num_files,
            input_rows=num_rows,
            rows_per_sec=num_rows / duration_sec if duration_sec else None,
            lag_sec=arrived_at and (batch.finished_at - arrived_at).total_seconds(),
        )

    def _enter(self, job: StreamJob, kind: str, **fields: object) -> None:
        entry = {
            "stream_name": job.name,
            "entry_kind": kind,
            "target_lag_sec": job.interval_sec,
        }
        self.add(entry | fields | {"recorded_at": utc_now()}, job.name)
