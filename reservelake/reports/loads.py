"""Monitoring reports for bulk loads and pipes."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import MB
from reservelake.functions.times import (
    truncate_to_hour,
    timestamp_ntz_literal,
    month_start,
    seconds_between,
)
from reservelake.loading.feeds import PIPE_FEEDS
from reservelake.loading.ledger import WAS_LOADED, LoadStatus
from reservelake.loading.planning import pending_files
from reservelake.operators.ordered import with_running_totals
from reservelake.reports.credits import CREDITS_TYPE

PIPE_NAMES = tuple(feed.pipe_name for feed in PIPE_FEEDS)
# Name prefixes that identify our current and legacy pipes in the metering log.
PIPE_PREFIXES = ("ACTUARIAL", "CASHFLOW", "RUN_METADATA")
LATENCY_TARGET_SEC = 60


def get_recent_loads(
    ledger_df: DataFrame,
    table_names: Sequence[str],
    now: datetime,
    lookback_hours: int = 24,
    limit: int = 20,
) -> DataFrame:
    """Return the latest ``limit`` ledger entries per table within the last ``lookback_hours``."""
    recency_window = Window.partitionBy("table_name").orderBy(
        F.desc("last_load_time"), F.desc("load_id"), "file_path"
    )
    return (
        ledger_df.filter(F.col("table_name").isin(*table_names))
        .filter(
            F.col("last_load_time")
            >= timestamp_ntz_literal(now - timedelta(hours=lookback_hours))
        )
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= limit)
        .drop("place")
    )


def summarize_pipe_status(stage_files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the backlog, failed load count and most recent load for each pipe."""
    pipe_values_sql = ", ".join(
        f"('{feed.table_name}', '{feed.pipe_name}')" for feed in PIPE_FEEDS
    )
    pipes_df = stage_files_df.sparkSession.sql(
        f"VALUES {pipe_values_sql} AS pipes(table_name, pipe_name)"
    )
    backlog_df = (
        pending_files(stage_files_df, ledger_df)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("pending_files"),
            F.sum("size_bytes").alias("pending_bytes"),
            F.min("last_modified").alias("oldest_pending"),
        )
    )
    load_stats_df = (
        ledger_df.filter(F.col("pipe_name").isin(*PIPE_NAMES))
        .groupBy("pipe_name")
        .agg(
            F.count_if(F.col("status") == LoadStatus.LOAD_FAILED).alias("failed_loads"),
            F.expr(
                f"max(struct(last_load_time, file_path)) FILTER (WHERE {WAS_LOADED}) AS last"
            ),
        )
    )
    return (
        pipes_df.join(backlog_df, "table_name", "left")
        .join(load_stats_df, "pipe_name", "left")
        .selectExpr(
            "pipe_name",
            "coalesce(pending_files, 0) AS pending_files",
            "coalesce(pending_bytes, 0) AS pending_bytes",
            "oldest_pending",
            "coalesce(failed_loads, 0) AS failed_loads",
            "last.last_load_time AS last_ingested_at",
            "last.file_path AS last_ingested_file",
        )
    )


def compute_pipe_latency(ledger_df: DataFrame, stage_files_df: DataFrame) -> DataFrame:
    """Compute ingestion latency, from file arrival to load, by pipe and month.

    The exact median is derived from cumulative counts, so no task holds a full month of values.
    """
    loads_df = ledger_df.filter(
        F.isnotnull("pipe_name") & (F.col("status") == LoadStatus.LOADED)
    )
    arrivals_df = stage_files_df.select("file_path", "checksum", "last_modified")
    group_cols = ("pipe_name", "month_start")
    histogram_df = (
        loads_df.join(arrivals_df, ["file_path", "checksum"])
        .groupBy(
            "pipe_name",
            month_start("last_load_time").alias("month_start"),
            seconds_between(F.col("last_modified"), F.col("last_load_time")).alias(
                "latency"
            ),
        )
        .agg(F.count("*").alias("loads"))
    )
    latency_bucket = F.expr("floor(signum(latency) * log1p(abs(latency)) * 64)")
    ranked_df = with_running_totals(
        histogram_df, group_cols, "latency", latency_bucket, {"rank": F.col("loads")}
    )
    lower_median = F.min(F.when(F.expr("2 * rank >= rank_overall"), F.col("latency")))
    upper_median = F.min(F.when(F.expr("2 * rank > rank_overall"), F.col("latency")))
    return ranked_df.groupBy(*group_cols).agg(
        F.sum("loads").alias("load_count"),
        F.sum(F.expr(f"IF(latency < {LATENCY_TARGET_SEC}, loads, 0)")).alias(
            "within_minute"
        ),
        ((lower_median + upper_median).cast("double") / 2).alias("median_sec"),
        F.max("latency").cast("double").alias("max_sec"),
    )


def summarize_hourly_pipe_credits(metering_df: DataFrame, limit: int = 50) -> DataFrame:
    """Aggregate credits, files and megabytes by pipe and hour, returning the latest ``limit`` rows."""
    matches_prefix = F.expr(
        " OR ".join(f"startswith(pipe_name, '{prefix}')" for prefix in PIPE_PREFIXES)
    )
    return (
        _filter_pipe_usage(metering_df)
        .filter(matches_prefix)
        .groupBy("pipe_name", truncate_to_hour("start_time").alias("hour_start"))
        .agg(
            F.sum("credits_used").cast(CREDITS_TYPE).alias("pipe_credits"),
            F.sum("files_inserted").alias("files_loaded"),
            (F.sum("bytes_inserted") / MB).alias("mb_loaded"),
        )
        .orderBy(F.desc("hour_start"), "pipe_name")
        .limit(limit)
    )


def get_recent_pipe_usage(metering_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` usage records for the pipes in ``PIPE_NAMES``."""
    detail_cols = ("end_time", "credits_used", "files_inserted", "bytes_inserted")
    return (
        _filter_pipe_usage(metering_df)
        .filter(F.col("pipe_name").isin(*PIPE_NAMES))
        .select("pipe_name", "start_time", *detail_cols)
        .orderBy(F.desc("start_time"), "pipe_name", *map(F.asc_nulls_last, detail_cols))
        .limit(limit)
    )


def _filter_pipe_usage(metering_df: DataFrame) -> DataFrame:
    return metering_df.filter("service_type = 'PIPE'").withColumnRenamed(
        "service_name", "pipe_name"
    )
