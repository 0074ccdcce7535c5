"""Streaming job that refreshes a share automatically."""

from pyspark.sql import DataFrame

from reservelake.publishing.shares import Share
from reservelake.sources.datasets import AppendOnlySource
from reservelake.streaming.job import StreamJob
from reservelake.streaming.job_log import (
    REFRESH,
    SUMMARY_REFRESH,
    TARGET_LAG_SEC,
    JobLog,
)


class ShareRefresh(StreamJob):
    """Refreshes ``share`` whenever a file is added to its silver table or to ``entitlements``.

    The share tracks its progress in both sources, so a replayed batch delivers no duplicates.
    """

    interval_sec = TARGET_LAG_SEC[SUMMARY_REFRESH]
    files_per_batch = None

    def __init__(self, share: Share, entitlements: AppendOnlySource, log: JobLog):
        super().__init__(share.name, share.deliveries)
        self.share = share
        self.entitlements = entitlements
        self.log = log

    def source(self) -> DataFrame:
        return self.new_files(self.share.silver).union(
            self.new_files(self.entitlements)
        )

    def process(self, batch_df: DataFrame, step: str) -> None:
        with self.log.execution(REFRESH, self.name, "ANALYTICS"):
            self.share.refresh(self.entitlements.read())
