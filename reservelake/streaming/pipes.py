"""Continuous ingestion of staged files.

A watcher lists the stage once for all its pipes and enqueues new file versions for each matching
pipe. A pipe streams from its arrivals table, so it does not track staged file names in memory, and
arrivals can also be enqueued from object store event notifications.
"""

import math
from collections.abc import Sequence
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reservelake.functions.paths import path_matches
from reservelake.loading.feeds import Feed
from reservelake.loading.loader import Loader, OnError
from reservelake.loading.planning import get_loadable_files
from reservelake.loading.raw_table import LEDGER, RawTable
from reservelake.schemas import STAGE_LISTING_SCHEMA
from reservelake.session import cached, make_scratch_path
from reservelake.sources.stage import Stage
from reservelake.sources.tables import Table
from reservelake.streaming.job import BatchInputStats, StreamJob


class StageWatcher:
    """Polls a stage for new files, on demand or while any of its pipes is running."""

    def __init__(self, stage: Stage):
        self.stage = stage
        self.clock: StreamingQuery | None = None
        self._running: list[Pipe] = []
        self._digests: dict[Pipe, int | None] = {}
        self._lock = RLock()

    def look(self, pipes: Sequence["Pipe"]) -> None:
        """List the stage and notify each of ``pipes`` whose matching files have changed."""
        feeds = [pipe.loader.feed for pipe in pipes]
        version_hash = F.xxhash64("file_path", "checksum")
        digests = [
            F.bit_xor(F.when(path_matches(feed.pattern), version_hash))
            for feed in feeds
        ]
        with self._lock, cached(
            get_loadable_files(self.stage.files(), feeds)
        ) as listing_df:
            for pipe, digest in zip(pipes, listing_df.select(*digests).first()):
                if digest != self._digests.get(pipe):
                    pipe.announce(listing_df)
                    self._digests[pipe] = digest

    def serve(self, pipe: "Pipe", interval_sec: float) -> None:
        """Register ``pipe`` for polling. The first pipe sets the polling interval."""
        self._running.append(pipe)
        if self.clock is None or not self.clock.isActive:
            ticks = self.stage.spark.readStream.format("rate-micro-batch").option(
                "rowsPerBatch", 1
            )
            self.clock = (
                ticks.load()
                .writeStream.foreachBatch(lambda *_: self._tick())
                .option(
                    "checkpointLocation",
                    make_scratch_path(self.stage.spark, "stage-watcher"),
                )
                .trigger(processingTime=f"{interval_sec} seconds")
                .start()
            )

    def release(self, pipe: "Pipe") -> None:
        """Unregister ``pipe``. If no pipes remain, stop polling and raise any polling error."""
        with self._lock:
            self._running = [other for other in self._running if other is not pipe]
            if self.clock is not None and not self._running:
                self.clock.stop()
                self.clock.awaitTermination()

    def _tick(self) -> None:
        # Don't block: a poll in progress makes this one redundant, and shutdown must not wait on it.
        if self._lock.acquire(blocking=False):
            try:
                self.look(list(self._running))
            finally:
                self._lock.release()


class Pipe(StreamJob):
    """Loads a feed's existing files, then new or replaced files as they arrive.

    Reads are delegated to the bulk loader, so both apply the same rules and share a ledger, which
    also makes batch replays idempotent. Pipes on the same stage should share a ``watcher``.
    """

    interval_sec = 10

    def __init__(
        self,
        stage: Stage,
        feed: Feed,
        table: RawTable,
        on_error: OnError = OnError.SKIP_FILE,
        *,
        watcher: StageWatcher | None = None,
        skip_unfinished: bool = False,
    ):
        super().__init__(feed.pipe_name, table)
        self.watcher = watcher or StageWatcher(stage)
        self.arrivals = Table(
            stage.spark, f"{table.path}/_arrivals/{self.name}", STAGE_LISTING_SCHEMA
        )
        options = {"pipe_name": self.name, "skip_unfinished": skip_unfinished}
        self.loader = Loader(
            stage, feed, table, on_error, retry_failed=False, **options
        )
        self._refreshing_loader = Loader(stage, feed, table, on_error, **options)
        self._announcing, self._loading = RLock(), RLock()

    def announce(self, listing_df: DataFrame) -> None:
        """Enqueue the listed file versions that match the feed and have not been queued before."""
        feed_files_df = listing_df.filter(
            path_matches(self.loader.feed.pattern)
        ).select(*STAGE_LISTING_SCHEMA.names)
        with self._announcing:
            new_df = feed_files_df.join(
                self.arrivals.read(), ["file_path", "checksum"], "left_anti"
            )
            if num_batches := math.ceil(new_df.count() / self.files_per_batch):
                with self.arrivals.committing() as txn:
                    writer = new_df.repartitionByRange(num_batches, "file_path").write
                    writer.option("maxRecordsPerFile", self.files_per_batch).parquet(
                        txn.folder()
                    )

    def refresh(self) -> DataFrame:
        """Immediately load missed, failed or replaced files and return their ledger entries."""
        with self._loading:
            return self._refreshing_loader.load()

    def source(self) -> DataFrame:
        reader = self._reader(self.arrivals).option("maxFilesPerTrigger", 1)
        return reader.schema(STAGE_LISTING_SCHEMA).parquet(self.arrivals.data_glob)

    def process(self, batch_df: DataFrame, step: str) -> None:
        # Safe to collect: each arrivals file holds at most ``files_per_batch`` paths.
        files_df = self.table.spark.createDataFrame(
            batch_df.toArrow(), STAGE_LISTING_SCHEMA
        )
        with self._loading:
            self.loader.load(files_df)

    def intake(self, batch_df: DataFrame, previous_commit: int) -> BatchInputStats:
        ledger_df = self.table.committed_after(previous_commit, LEDGER)
        num_files, num_rows = ledger_df.selectExpr(
            "count(*)", "coalesce(sum(row_count), 0)"
        ).first()
        return BatchInputStats(
            num_files, num_rows, batch_df.agg(F.min("last_modified")).first()[0]
        )

    def resume(self, interval_sec: float | None = None) -> None:
        super().resume(interval_sec)
        self.watcher.serve(self, interval_sec or self.interval_sec)

    def suspend(self) -> None:
        try:
            self.watcher.release(self)
        finally:
            super().suspend()

    def catch_up(self) -> None:
        self.watcher.look([self])
        super().catch_up()

    def wait_until_current(self) -> None:
        self.watcher.look([self])
        super().wait_until_current()

    def error(self) -> Exception | None:
        return super().error() or self.watcher.clock and self.watcher.clock.exception()
