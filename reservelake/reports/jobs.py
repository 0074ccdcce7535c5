"""Monitoring reports for tasks and table refreshes, based on the job log."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.times import (
    truncate_to_date,
    epoch_minutes,
    timestamp_ntz_literal,
    truncate_to_second,
    seconds_between,
)
from reservelake.operators.ordered import with_previous_row
from reservelake.streaming.job_log import (
    AGGREGATE_TASK,
    ENRICH_TASK,
    REFRESH,
    TARGET_LAG_SEC,
    TASK,
)


def get_recent_refreshes(jobs_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` refreshes of the derived tables, sorting unfinished ones last."""
    return (
        _filter_job_executions(jobs_df, REFRESH, *TARGET_LAG_SEC)
        .drop("parent_job_id", "job_kind")
        .orderBy(F.desc_nulls_last("completed_time"), F.desc("job_id"))
        .limit(limit)
    )


def get_recent_tasks(
    jobs_df: DataFrame, database: str, now: datetime, limit: int = 100
) -> DataFrame:
    """Take the latest ``limit`` task executions in the last 24 hours, then filter to ``database``."""
    duration = seconds_between(
        truncate_to_second("scheduled_time"), truncate_to_second("completed_time")
    )
    return (
        jobs_df.filter(F.col("job_kind") == TASK)
        .filter(
            F.col("scheduled_time") >= timestamp_ntz_literal(now - timedelta(days=1))
        )
        .orderBy(F.desc("scheduled_time"), F.desc("job_id"))
        .limit(limit)
        .filter(F.col("database_name") == database)
        .select(
            "job_id",
            F.col("job_name").alias("task_name"),
            "database_name",
            "schema_name",
            "job_state",
            "scheduled_time",
            "completed_time",
            duration.cast("bigint").alias("duration_sec"),
            "error_code",
            "error_message",
        )
    )


def compute_refresh_lag(
    jobs_df: DataFrame, target_lags: Mapping[str, int] = TARGET_LAG_SEC
) -> DataFrame:
    """Compare the intervals between successful refreshes with each derived table's target lag."""
    table_key = ("database_name", "job_name")
    succeeded_at = F.when(F.col("job_state") == "SUCCEEDED", F.col("completed_time"))
    refresh_counts_df = (
        _filter_job_executions(jobs_df, REFRESH, *target_lags)
        .groupBy(*table_key, succeeded_at.alias("succeeded_at"))
        .agg(
            F.count("*").alias("executions"),
            F.count_if(F.col("job_state") == "FAILED").alias("failures"),
        )
    )
    target_lag = F.coalesce(
        *(F.when(F.col("job_name") == name, lag) for name, lag in target_lags.items())
    )
    gap = F.coalesce(
        seconds_between(F.col("previous.succeeded_at"), F.col("succeeded_at")),
        F.expr("IF(succeeded_at IS NOT NULL AND executions > 1, 0, NULL)"),
    )
    return (
        with_previous_row(
            refresh_counts_df, table_key, "succeeded_at", epoch_minutes("succeeded_at")
        )
        .withColumns({"target_lag_sec": target_lag, "gap": gap})
        .groupBy(*table_key, "target_lag_sec")
        .agg(
            F.expr("sum(IF(succeeded_at IS NULL, 0, executions)) AS successes"),
            F.sum("failures").alias("failures"),
            F.expr("count_if(gap > target_lag_sec) AS late_gaps"),
            F.max("gap").cast("double").alias("longest_gap_sec"),
            F.max("succeeded_at").alias("last_success"),
        )
    )


def summarize_chain_outcomes(jobs_df: DataFrame) -> DataFrame:
    """Summarize outcomes of the enrichment and aggregation task chain by database and day.

    A chain is ``stalled`` if enrichment succeeded but none of its downstream aggregation tasks did.
    """
    state = F.col("job_state")
    downstream_df = (
        _filter_job_executions(jobs_df, TASK, AGGREGATE_TASK)
        .filter(state == "SUCCEEDED")
        .groupBy(F.col("parent_job_id").alias("job_id"))
        .agg(
            F.count("*").alias("followers"), F.max("completed_time").alias("chain_end")
        )
    )
    is_complete = (state == "SUCCEEDED") & F.isnotnull("followers")
    duration = seconds_between(F.col("scheduled_time"), F.col("chain_end"))
    return (
        _filter_job_executions(jobs_df, TASK, ENRICH_TASK)
        .join(downstream_df, "job_id", "left")
        .groupBy("database_name", truncate_to_date("scheduled_time").alias("run_day"))
        .agg(
            F.count("*").alias("root_runs"),
            F.count_if(state == "SKIPPED").alias("skipped"),
            F.count_if(state == "FAILED").alias("failed"),
            F.count_if(is_complete).alias("completed"),
            F.count_if((state == "SUCCEEDED") & F.isnull("followers")).alias("stalled"),
            F.max(F.when(is_complete, duration))
            .cast("double")
            .alias("longest_chain_sec"),
        )
    )


def _filter_job_executions(
    jobs_df: DataFrame, job_kind: str, *job_names: str
) -> DataFrame:
    return jobs_df.filter(
        (F.col("job_kind") == job_kind) & F.col("job_name").isin(*job_names)
    )
