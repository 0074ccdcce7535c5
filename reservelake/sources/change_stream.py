"""Change data capture for batch jobs: incremental reads of append-only tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.times import timestamp_ntz_literal
from reservelake.sources.datasets import AppendOnlySource, read_files
from reservelake.sources.filesystem import escape_glob
from reservelake.sources.tables import Table

RESULTS_STREAM = "ACTUARIAL_RESULTS_STREAM"
RUN_METADATA_STREAM = "RUN_METADATA_STREAM"


@dataclass(frozen=True)
class ChangeStream:
    """Tracks new rows in ``source``: by commit for a ``Table``, otherwise by file.

    The offset is stored in the same ``consumer`` commit as the output rows, so both are committed
    atomically. On the first consumption, existing rows loaded before ``start`` are treated as
    already consumed. Rows that arrive later are pending regardless of their load time.
    """

    name: str
    source: AppendOnlySource
    consumer: Table
    start: datetime | None = None

    def pending(self) -> DataFrame:
        """Return the unconsumed rows without advancing the offset."""
        return self._changes()[0]

    def has_data(self) -> bool:
        """Return whether any rows are pending."""
        return not self.pending().isEmpty()

    def backlog(self) -> DataFrame:
        """Return one row with the pending row and run counts and the oldest pending load time."""
        return self.pending().select(
            F.lit(self.name).alias("stream_name"),
            F.expr("count(*) > 0 AS has_data"),
            F.count("*").alias("pending_rows"),
            F.count_distinct("run_id").alias("pending_runs"),
            F.min("loaded_at").alias("oldest_pending"),
        )

    def consume(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the pending rows, if any, and commit the result."""
        pending_df, offset, files = self._changes()
        if offset is None:
            return
        with self.consumer.committing(f"{self.name}@{offset}") as transaction:
            transaction.write(transform(pending_df))
            if files:
                paths_df = self.source.spark.createDataFrame(pa.table({"path": files}))
                paths_df.coalesce(1).write.parquet(transaction.folder(self._files_part))

    @property
    def _files_part(self) -> str:
        return f"consumed-{self.name}"

    def _changes(self) -> tuple[DataFrame, int | None, list[str]]:
        """Return the pending rows, the next offset (``None`` if up to date) and the new files."""
        stored_offset = self.consumer.position(self.name)
        last_offset = None if stored_offset is None else int(stored_offset)
        files = []
        if isinstance(self.source, Table):
            latest_commit = self.source.last_commit()
            pending_df = self.source.appended(last_offset, latest_commit)
            is_current = (
                latest_commit == last_offset
                or self.source.is_new()
                and pending_df.isEmpty()
            )
            next_offset = None if is_current else latest_commit
        else:
            files = sorted(
                set(map(unquote, self.source.read().inputFiles())) - self._consumed()
            )
            pending_df = read_files(self.source, files)
            next_offset = (last_offset or 0) + 1 if files else None
        if last_offset is None and self.start is not None:
            pending_df = pending_df.filter(
                F.col("loaded_at") >= timestamp_ntz_literal(self.start)
            )
        return pending_df, next_offset, files

    def _consumed(self) -> set[str]:
        pattern = (
            f"{escape_glob(self.consumer.path)}/commit_no=*/part={self._files_part}"
        )
        directories = map(escape_glob, self.consumer.file_system.paths(pattern))
        paths_df = self.source.spark.read.schema("path string").parquet(*directories)
        return {row.path for row in paths_df.collect()}
