"""Incremental tracking of monthly credit usage against the quota."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.reports.credits import CREDITS_TYPE, CreditQuota
from reservelake.schemas import COUNT, TEXT, TIMESTAMP, columns
from reservelake.sources.datasets import AppendOnlySource
from reservelake.sources.tables import SnapshotTable
from reservelake.streaming.job import StreamJob

NOTICES = "notices"
STATE_SCHEMA = columns(
    month_start=DateType(),
    record_count=COUNT,
    credits_used=CREDITS_TYPE,
    credits_left=CREDITS_TYPE,
    threshold_percent=IntegerType(),
    quota_action=TEXT,
)
NOTICE_SCHEMA = columns(
    month_start=DateType(),
    threshold_percent=IntegerType(),
    quota_action=TEXT,
    credits_used=CREDITS_TYPE,
    noticed_at=TIMESTAMP,
)


class QuotaMonitor(StreamJob):
    """Merges each batch into stored monthly totals, so late records count in their usage month."""

    def __init__(
        self, metering: AppendOnlySource, path: str, quota: CreditQuota = CreditQuota()
    ):
        table = SnapshotTable(
            metering.spark, path, STATE_SCHEMA, **{NOTICES: NOTICE_SCHEMA}
        )
        super().__init__("CREDIT_QUOTA", table)
        self.metering = metering
        self.quota = quota

    def notices(self) -> DataFrame:
        """Return one notice per month and threshold, from the batch that first reached it."""
        return self.table.read_part(NOTICES)

    def source(self) -> DataFrame:
        usage_df = self.quota.usage(self.new_rows(self.metering))
        return usage_df.select(
            "month_start", F.lit(1).alias("record_count"), "credits_used"
        )

    def process(self, batch_df: DataFrame, step: str) -> None:
        if self.table.has_step(step):
            return
        reached_thresholds = self.quota.reached_by(F.col("credits_used"))
        max_threshold = F.array_max(reached_thresholds)
        monthly_totals_df = (
            batch_df.union(self.table.read().select(*batch_df.columns))
            .groupBy("month_start")
            .agg(
                *(F.sum(name).alias(name) for name in ("record_count", "credits_used"))
            )
            .withColumns(
                {
                    "credits_left": self.quota.credits - F.col("credits_used"),
                    "threshold_percent": F.zeroifnull(
                        max_threshold["threshold_percent"]
                    ),
                    "quota_action": F.coalesce(
                        max_threshold["quota_action"], F.lit("NONE")
                    ),
                }
            )
        )
        with self.table.committing(step) as txn:
            txn.write(monthly_totals_df)
            reached_df = txn.read().select(
                "month_start", "credits_used", F.inline(reached_thresholds)
            )
            new_notices_df = reached_df.join(
                self.notices(), ["month_start", "threshold_percent"], "left_anti"
            )
            txn.write(
                new_notices_df.withColumn(
                    "noticed_at", timestamp_ntz_literal(utc_now())
                ),
                NOTICES,
            )
