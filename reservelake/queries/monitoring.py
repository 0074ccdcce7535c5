"""Monitoring queries for usage, cost, jobs and storage."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reservelake.plans.lake import Lake
from reservelake.queries.inputs import REPORT_TIME, get_dataset, read_table
from reservelake.queries.shared_sql import ROUNDED_QUOTIENT_SQL
from reservelake.reports import credits, freshness, jobs, loads, storage
from reservelake.schemas import RESULTS_RAW, RUN_METADATA_RAW
from reservelake.sources.change_stream import (
    RESULTS_STREAM,
    RUN_METADATA_STREAM,
    ChangeStream,
)
from reservelake.streaming.job_log import DATABASE

CHANGE_STREAMS = {
    RESULTS_STREAM: "actuarial_results",
    RUN_METADATA_STREAM: "run_metadata",
}
# Change stream consumers have committed all rows loaded before this time.
CONSUMED_BEFORE = datetime(2026, 1, 1)

QUOTA_USAGE_SQL = """
    SELECT date_trunc('month', start_time)::DATE AS month_start, start_time,
        coalesce(credits_used, 0) AS credits
    FROM metering_history WHERE service_type = 'WAREHOUSE' AND service_name
        IN ('ACTUARIAL_INGEST_WH', 'ACTUARIAL_TRANSFORM_WH', 'ACTUARIAL_ANALYTICS_WH')
"""
QUOTA_THRESHOLDS_SQL = """
    FROM (VALUES (50, 'NOTIFY'), (75, 'NOTIFY'), (90, 'NOTIFY'), (100, 'SUSPEND'),
        (110, 'SUSPEND_IMMEDIATE')) thresholds(threshold_percent, quota_action)
"""
_WAREHOUSE_USAGE_SQL = f"""
    metering_history WHERE service_type = 'WAREHOUSE' AND starts_with(service_name, 'ACTUARIAL')
        AND start_time >= TIMESTAMP '{REPORT_TIME}' - INTERVAL {{days}} DAYS
"""


def warehouse_credits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly credit usage per warehouse for the last seven days."""
    return credits.summarize_hourly_credits(
        read_table(spark, data_dir, "metering_history"), REPORT_TIME
    )


WAREHOUSE_CREDITS_HOURLY_SQL = f"""
    SELECT service_name AS warehouse_name, date_trunc('hour', start_time) AS hour_start,
        sum(credits_used) AS credits_used, sum(credits_used_compute) AS compute_credits,
        sum(credits_used_cloud_services) AS cloud_services_credits
    FROM {_WAREHOUSE_USAGE_SQL.format(days=7)} GROUP BY ALL
"""


def warehouse_credits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit usage and active hours per warehouse for the last 30 days."""
    return credits.summarize_daily_credits(
        read_table(spark, data_dir, "metering_history"), REPORT_TIME
    )


WAREHOUSE_CREDITS_DAILY_SQL = f"""
    SELECT service_name AS warehouse_name, start_time::DATE AS usage_day,
        round(sum(credits_used), 4) AS total_credits,
        count(DISTINCT hour(start_time)) AS active_hours
    FROM {_WAREHOUSE_USAGE_SQL.format(days=30)} GROUP BY ALL
"""


def monthly_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly credits and cost from the last seven days of usage."""
    return credits.estimate_monthly_cost(
        read_table(spark, data_dir, "metering_history"), REPORT_TIME
    )


MONTHLY_COST_ESTIMATE_SQL = f"""
    SELECT {ROUNDED_QUOTIENT_SQL.format(a="micro", b="days * 100")} * 0.0001 AS avg_daily_credits,
        {ROUNDED_QUOTIENT_SQL.format(a="micro * 30", b="days * 10000")} * 0.01
            AS est_monthly_credits,
        {ROUNDED_QUOTIENT_SQL.format(a="micro * 90", b="days * 10000")} * 0.01
            AS est_monthly_cost_usd
    FROM (SELECT sum(credits_used) * 1000000 AS micro, count(DISTINCT start_time::DATE) AS days
          FROM {_WAREHOUSE_USAGE_SQL.format(days=7)} AND credits_used IS NOT NULL)
"""


def credit_quota_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each month's usage reached the quota's notify and suspend thresholds."""
    return credits.find_quota_crossings(read_table(spark, data_dir, "metering_history"))


CREDIT_QUOTA_THRESHOLDS_SQL = f"""
    SELECT month_start, threshold_percent, quota_action, min(start_time) AS reached_at,
        arg_min(used, start_time) AS credits_at
    FROM (SELECT *, sum(credits) OVER (PARTITION BY month_start ORDER BY start_time) AS used
          FROM ({QUOTA_USAGE_SQL}))
    JOIN ({QUOTA_THRESHOLDS_SQL}) ON used >= threshold_percent
    GROUP BY ALL
"""


def pipe_credits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits, files and megabytes by pipe and hour, and return the latest 50 rows."""
    return loads.summarize_hourly_pipe_credits(
        read_table(spark, data_dir, "metering_history")
    )


PIPE_CREDITS_HOURLY_SQL = """
    SELECT service_name AS pipe_name, date_trunc('hour', start_time) AS hour_start,
        sum(credits_used) AS pipe_credits, sum(files_inserted)::BIGINT AS files_loaded,
        sum(bytes_inserted) / 1048576 AS mb_loaded
    FROM metering_history WHERE service_type = 'PIPE'
        AND regexp_matches(service_name, '^(ACTUARIAL|CASHFLOW|RUN_METADATA)')
    GROUP BY ALL ORDER BY hour_start DESC, pipe_name LIMIT 50
"""


def recent_pipe_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 usage records across the three pipes."""
    return loads.get_recent_pipe_usage(read_table(spark, data_dir, "metering_history"))


RECENT_PIPE_USAGE_SQL = f"""
    SELECT service_name AS pipe_name, start_time, end_time, credits_used, files_inserted,
        bytes_inserted
    FROM metering_history WHERE service_type = 'PIPE' AND service_name IN {loads.PIPE_NAMES}
    ORDER BY 2 DESC, 1, 3, 4 NULLS LAST, 5 NULLS LAST, 6 NULLS LAST LIMIT 50
"""


def recent_copy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 ledger entries each for results and metadata in the last 24 hours."""
    ledger = read_table(spark, data_dir, "copy_history")
    return loads.get_recent_loads(ledger, [RESULTS_RAW, RUN_METADATA_RAW], REPORT_TIME)


RECENT_COPY_HISTORY_SQL = f"""
    FROM copy_history WHERE table_name IN ('{RESULTS_RAW}', '{RUN_METADATA_RAW}')
        AND last_load_time >= TIMESTAMP '{REPORT_TIME}' - INTERVAL 1 DAY
    QUALIFY row_number()
        OVER (PARTITION BY table_name ORDER BY last_load_time DESC, load_id DESC, file_path) <= 20
"""


def pipe_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pipe's latency from file arrival to load against the one-minute target."""
    return loads.compute_pipe_latency(
        read_table(spark, data_dir, "copy_history"),
        read_table(spark, data_dir, "stage_files"),
    )


PIPE_LATENCY_REPORT_SQL = """
    SELECT pipe_name, date_trunc('month', last_load_time)::DATE AS month_start,
        count(*) AS load_count, count(*) FILTER (latency < 60) AS within_minute,
        median(latency) AS median_sec, max(latency) AS max_sec
    FROM (SELECT *, (epoch_us(last_load_time) - epoch_us(last_modified)) / 1e6 AS latency
          FROM copy_history JOIN stage_files USING (file_path, checksum))
    WHERE pipe_name IS NOT NULL AND status = 'LOADED' GROUP BY ALL
"""


def trace_load_to_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's lag from load to summary publication against the five-minute target."""
    ledger, job_history = (
        read_table(spark, data_dir, name) for name in ("copy_history", "job_history")
    )
    return freshness.trace_loads(ledger, job_history, DATABASE)


TRACE_LOAD_TO_PUBLICATION_SQL = f"""
    WITH refreshes AS (
        FROM job_history
        WHERE job_kind = 'REFRESH' AND database_name = '{DATABASE}' AND job_state = 'SUCCEEDED'),
    loads AS (
        SELECT load_id, file_path, table_name, last_load_time,
            EXISTS (FROM job_history WHERE scheduled_time <= last_load_time) AS is_traceable
        FROM copy_history WHERE table_name IN ('ACTUARIAL_RESULTS_RAW', 'RUN_METADATA_RAW')
            AND status IN ('LOADED', 'PARTIALLY_LOADED')),
    enriched AS (
        SELECT *, (SELECT min(completed_time) FROM refreshes WHERE job_name = 'RESULTS_ENRICHED_DT'
                   AND is_traceable AND scheduled_time >= last_load_time) AS enriched_at
        FROM loads),
    published AS (
        SELECT *, (SELECT min(completed_time) FROM refreshes WHERE job_name = 'COHORT_SUMMARY_DT'
                   AND scheduled_time >= enriched_at) AS published_at
        FROM enriched)
    SELECT * EXCLUDE (is_traceable),
        (epoch_us(published_at) - epoch_us(last_load_time)) / 1e6 AS lag_sec,
        CASE WHEN NOT is_traceable THEN 'UNTRACEABLE' WHEN published_at IS NULL THEN 'WAITING'
            WHEN lag_sec <= 300 THEN 'ON_TIME' ELSE 'LATE' END AS verdict
    FROM published
"""


def change_stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of unconsumed rows for each change stream on the raw tables."""
    silver = Lake.scratch(spark).enriched
    backlogs = [
        ChangeStream(
            stream, get_dataset(spark, data_dir, table), silver, CONSUMED_BEFORE
        ).backlog()
        for stream, table in CHANGE_STREAMS.items()
    ]
    return reduce(DataFrame.unionByName, backlogs)


CHANGE_STREAM_BACKLOG_SQL = " UNION ALL ".join(
    f"""SELECT '{stream}' AS stream_name, count(*) > 0 AS has_data, count(*) AS pending_rows,
            count(DISTINCT run_id) AS pending_runs, min(loaded_at) AS oldest_pending
        FROM {table} WHERE loaded_at >= TIMESTAMP '{CONSUMED_BEFORE}'"""
    for stream, table in CHANGE_STREAMS.items()
)


def recent_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 refreshes across the two derived tables."""
    return jobs.get_recent_refreshes(read_table(spark, data_dir, "job_history"))


_REFRESHES_SQL = """
    job_history
    WHERE job_kind = 'REFRESH' AND job_name IN ('RESULTS_ENRICHED_DT', 'COHORT_SUMMARY_DT')
"""
RECENT_REFRESH_HISTORY_SQL = f"""
    SELECT * EXCLUDE (parent_job_id, job_kind) FROM {_REFRESHES_SQL}
    ORDER BY completed_time DESC NULLS LAST, job_id DESC LIMIT 50
"""


def refresh_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each derived table's refresh lag against its freshness target."""
    return jobs.compute_refresh_lag(read_table(spark, data_dir, "job_history"))


REFRESH_LAG_REPORT_SQL = f"""
    WITH refreshes AS (
        SELECT *, if(job_name = 'RESULTS_ENRICHED_DT', 60, 300) AS target_lag_sec,
            if(job_state = 'SUCCEEDED', completed_time, NULL) AS success
        FROM {_REFRESHES_SQL})
    SELECT database_name, job_name, target_lag_sec, count(success) AS successes,
        count(*) FILTER (job_state = 'FAILED') AS failures,
        count(*) FILTER (gap > target_lag_sec) AS late_gaps, max(gap) AS longest_gap_sec,
        max(success) AS last_success
    FROM (SELECT *, (epoch_us(success) - lag(epoch_us(success))
              OVER (PARTITION BY database_name, job_name ORDER BY success)) / 1e6 AS gap
          FROM refreshes)
    GROUP BY ALL
"""


def recent_task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task runs from the last 24 hours with their durations and errors."""
    return jobs.get_recent_tasks(
        read_table(spark, data_dir, "job_history"), DATABASE, REPORT_TIME
    )


RECENT_TASK_HISTORY_SQL = f"""
    SELECT * EXCLUDE (parent_job_id, job_kind, job_name), job_name AS task_name,
        date_diff('second', scheduled_time, completed_time) AS duration_sec
    FROM (FROM job_history
          WHERE job_kind = 'TASK' AND scheduled_time >= TIMESTAMP '{REPORT_TIME}' - INTERVAL 1 DAY
          ORDER BY scheduled_time DESC, job_id DESC LIMIT 100)
    WHERE database_name = '{DATABASE}'
"""


def task_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, skipped, failed and stalled task chain runs per day."""
    return jobs.summarize_chain_outcomes(read_table(spark, data_dir, "job_history"))


TASK_CHAIN_OUTCOMES_SQL = """
    SELECT r.database_name, r.scheduled_time::DATE AS run_day,
        count(DISTINCT r.job_id) AS root_runs,
        count(*) FILTER (r.job_state = 'SKIPPED') AS skipped,
        count(*) FILTER (r.job_state = 'FAILED') AS failed,
        count(DISTINCT f.parent_job_id) AS completed,
        count(*) FILTER (r.job_state = 'SUCCEEDED' AND f.job_id IS NULL) AS stalled,
        max(epoch_us(f.completed_time) - epoch_us(r.scheduled_time)) / 1e6 AS longest_chain_sec
    FROM job_history r LEFT JOIN job_history f
        ON f.parent_job_id = r.job_id AND r.job_state = 'SUCCEEDED' AND f.job_state = 'SUCCEEDED'
        AND f.job_kind = 'TASK' AND f.job_name = 'TASK_AGGREGATE_COHORTS'
    WHERE r.job_kind = 'TASK' AND r.job_name = 'TASK_ENRICH_RESULTS' GROUP BY ALL
"""


def storage_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage usage per table in megabytes, excluding deleted tables."""
    return storage.get_table_sizes(
        read_table(spark, data_dir, "table_storage"), DATABASE
    )


STORAGE_BY_TABLE_SQL = f"""
    SELECT table_id, table_catalog AS database_name, table_schema, table_name, row_count,
        bytes / 2 ** 20 AS size_mb, active_bytes / 2 ** 20 AS active_mb,
        time_travel_bytes / 2 ** 20 AS time_travel_mb
    FROM table_storage WHERE table_catalog = '{DATABASE}' AND NOT deleted
"""


def storage_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, active, time travel and fail-safe storage per schema in gigabytes."""
    return storage.get_schema_sizes(
        read_table(spark, data_dir, "table_storage"), DATABASE
    )


STORAGE_BY_SCHEMA_SQL = f"""
    SELECT table_schema, sum(bytes) / 2 ** 30 AS total_gb, sum(active_bytes) / 2 ** 30 AS active_gb,
        sum(time_travel_bytes) / 2 ** 30 AS time_travel_gb,
        sum(failsafe_bytes) / 2 ** 30 AS failsafe_gb
    FROM table_storage WHERE table_catalog = '{DATABASE}' AND NOT deleted GROUP BY ALL
"""


def storage_retention_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate storage savings per schema from disabling time travel or fail-safe retention."""
    return storage.estimate_retention_savings(
        read_table(spark, data_dir, "table_storage"), DATABASE
    )


STORAGE_RETENTION_SAVINGS_SQL = f"""
    SELECT table_schema, table_count, active + history + recovery AS held_gb,
        if(upper(table_schema) = 'RAW', history, 0) AS history_gb,
        if(upper(table_schema) IN ('SILVER', 'CURATED', 'ANALYTICS'), recovery, 0) AS recovery_gb,
        (history_gb + recovery_gb) / nullif(held_gb, 0) AS saved_share
    FROM (SELECT table_schema, count(*) AS table_count,
              coalesce(sum(active_bytes), 0) / 2 ** 30 AS active,
              coalesce(sum(time_travel_bytes), 0) / 2 ** 30 AS history,
              coalesce(sum(failsafe_bytes), 0) / 2 ** 30 AS recovery
          FROM table_storage WHERE table_catalog = '{DATABASE}' AND NOT deleted GROUP BY ALL)
"""
