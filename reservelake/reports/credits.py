"""Compute usage and cost reports based on the metering log."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reservelake.functions.arithmetic import rounded_quotient
from reservelake.functions.times import (
    truncate_to_date,
    truncate_to_hour,
    epoch_minutes,
    timestamp_ntz_literal,
    month_start,
)
from reservelake.operators.ordered import with_running_totals
from reservelake.schemas import TOTAL

CREDITS_TYPE = DecimalType(38, 6)
# The metering log includes other teams' warehouses, so filter to ours by name prefix.
WAREHOUSE_PREFIX = "ACTUARIAL"
# Assumptions for the monthly cost estimate.
DAYS_PER_MONTH = 30
USD_PER_CREDIT = 3


@dataclass(frozen=True)
class CreditQuota:
    """A credit quota per calendar month, shared across multiple warehouses."""

    credits: int = 100
    warehouses: Sequence[str] = (
        "ACTUARIAL_INGEST_WH",
        "ACTUARIAL_TRANSFORM_WH",
        "ACTUARIAL_ANALYTICS_WH",
    )
    # Pairs of (percent of quota, action triggered at or above that threshold).
    thresholds: Sequence[tuple[int, str]] = (
        (50, "NOTIFY"),
        (75, "NOTIFY"),
        (90, "NOTIFY"),
        (100, "SUSPEND"),
        (110, "SUSPEND_IMMEDIATE"),
    )

    def usage(self, metering_df: DataFrame) -> DataFrame:
        """Return the records that count toward the quota, replacing null credits with 0."""
        return metering_df.filter(
            (F.col("service_type") == "WAREHOUSE")
            & F.col("service_name").isin(*self.warehouses)
        ).select(
            month_start("start_time").alias("month_start"),
            "start_time",
            F.zeroifnull("credits_used").alias("credits_used"),
        )

    def reached_by(self, credits_used: Column) -> Column:
        """Return the thresholds reached as an array of (``threshold_percent``, ``quota_action``)."""
        thresholds = [
            F.struct(
                F.lit(percent).alias("threshold_percent"),
                F.lit(action).alias("quota_action"),
            )
            for percent, action in self.thresholds
        ]
        return F.filter(
            F.array(*thresholds),
            lambda t: credits_used * 100 >= t["threshold_percent"] * self.credits,
        )


def summarize_hourly_credits(
    metering_df: DataFrame, now: datetime, lookback_days: int = 7
) -> DataFrame:
    """Aggregate credits by warehouse and hour, split into compute and cloud services."""
    return (
        _get_recent_warehouse_usage(metering_df, now, lookback_days)
        .groupBy("warehouse_name", truncate_to_hour("start_time").alias("hour_start"))
        .agg(
            F.sum("credits_used").cast(CREDITS_TYPE).alias("credits_used"),
            F.sum("credits_used_compute").cast(CREDITS_TYPE).alias("compute_credits"),
            F.sum("credits_used_cloud_services")
            .cast(CREDITS_TYPE)
            .alias("cloud_services_credits"),
        )
    )


def summarize_daily_credits(
    metering_df: DataFrame, now: datetime, lookback_days: int = 30
) -> DataFrame:
    """Aggregate credits and count hours with any usage, by warehouse and day."""
    active_hours_bitmask = F.expr("bit_or(shiftleft(1, hour(start_time)))")
    return (
        _get_recent_warehouse_usage(metering_df, now, lookback_days)
        .groupBy("warehouse_name", truncate_to_date("start_time").alias("usage_day"))
        .agg(
            F.sum("credits_used").cast("decimal(38,4)").alias("total_credits"),
            F.bit_count(active_hours_bitmask).cast("bigint").alias("active_hours"),
        )
    )


def estimate_monthly_cost(
    metering_df: DataFrame, now: datetime, lookback_days: int = 7
) -> DataFrame:
    """Estimate monthly credits and cost from the recent daily average, ignoring days with no usage."""
    daily_df = (
        _get_recent_warehouse_usage(metering_df, now, lookback_days)
        .groupBy(truncate_to_date("start_time"))
        .agg(F.sum("credits_used").alias("credits"))
    )

    def scale_daily_average(factor: int, decimal_places: int) -> Column:
        return rounded_quotient(
            f"sum(credits) * {factor}", "count(credits)", decimal_places
        )

    return daily_df.agg(
        scale_daily_average(1, 4).cast("decimal(38,4)").alias("avg_daily_credits"),
        scale_daily_average(DAYS_PER_MONTH, 2).cast(TOTAL).alias("est_monthly_credits"),
        scale_daily_average(DAYS_PER_MONTH * USD_PER_CREDIT, 2)
        .cast(TOTAL)
        .alias("est_monthly_cost_usd"),
    )


def find_quota_crossings(
    metering_df: DataFrame, quota: CreditQuota = CreditQuota()
) -> DataFrame:
    """Find when each month's running total first reached each threshold, even if it later dropped."""
    credits_by_time_df = (
        quota.usage(metering_df)
        .groupBy("month_start", "start_time")
        .agg(F.sum("credits_used").alias("credits"))
    )
    running_totals_df = with_running_totals(
        credits_by_time_df,
        ["month_start"],
        "start_time",
        epoch_minutes("start_time"),
        {"used": F.col("credits")},
    )
    return (
        running_totals_df.select("*", F.inline(quota.reached_by(F.col("used"))))
        .groupBy("month_start", "threshold_percent", "quota_action")
        .agg(
            F.min("start_time").alias("reached_at"),
            F.min_by("used", "start_time").cast(CREDITS_TYPE).alias("credits_at"),
        )
    )


def _get_recent_warehouse_usage(
    metering_df: DataFrame, now: datetime, lookback_days: int
) -> DataFrame:
    return metering_df.filter(
        (F.col("service_type") == "WAREHOUSE")
        & F.col("service_name").startswith(WAREHOUSE_PREFIX)
        & (
            F.col("start_time")
            >= timestamp_ntz_literal(now - timedelta(days=lookback_days))
        )
    ).withColumnRenamed("service_name", "warehouse_name")
