"""Data freshness: end-to-end latency from file load to the client-facing summary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.times import seconds_between
from reservelake.loading.ledger import WAS_LOADED
from reservelake.operators.joins import join_lookup
from reservelake.operators.ordered import assign_range_bucket, with_reverse_running_min
from reservelake.schemas import RESULTS_RAW, RUN_METADATA_RAW
from reservelake.session import materialize
from reservelake.streaming.job_log import (
    ENRICHED_REFRESH,
    REFRESH,
    SUMMARY_REFRESH,
    TARGET_LAG_SEC,
)

LOAD_COLUMNS = ("load_id", "file_path", "table_name", "last_load_time")


def trace_loads(ledger_df: DataFrame, jobs_df: DataFrame, database: str) -> DataFrame:
    """Return the ``enriched_at`` and ``published_at`` timestamps for each results or metadata load.

    A refresh includes all data available at its scheduled time. Refreshes may overlap, so each load
    is attributed to the first successfully completed refresh that includes it. ``verdict`` is
    ON_TIME or LATE relative to the summary's target lag, WAITING if the load isn't published yet,
    or UNTRACEABLE if it predates the job log.
    """
    loads_df = ledger_df.filter(WAS_LOADED).filter(
        F.col("table_name").isin(RESULTS_RAW, RUN_METADATA_RAW)
    )
    log_start = jobs_df.agg(F.min("scheduled_time")).scalar()
    traced_from = F.when(F.col("last_load_time") >= log_start, F.col("last_load_time"))
    loads_df = loads_df.select(*LOAD_COLUMNS, traced_from.alias("traced_from"))
    refreshes_df = jobs_df.filter(
        (F.col("job_kind") == REFRESH)
        & (F.col("database_name") == database)
        & (F.col("job_state") == "SUCCEEDED")
    )
    enriched_df = _find_earliest_refresh_completion(
        loads_df, "traced_from", refreshes_df, ENRICHED_REFRESH, "enriched_at"
    )
    published_df = _find_earliest_refresh_completion(
        enriched_df, "enriched_at", refreshes_df, SUMMARY_REFRESH, "published_at"
    )
    for lookup_df, join_key in (
        (enriched_df, "traced_from"),
        (published_df, "enriched_at"),
    ):
        loads_df = join_lookup(
            loads_df, lookup_df, [join_key], "left", spread_by=["load_id", "file_path"]
        )
    lag = seconds_between(F.col("last_load_time"), F.col("published_at"))
    freshness_status = (
        F.when(F.isnull("traced_from"), "UNTRACEABLE")
        .when(F.isnull("published_at"), "WAITING")
        .when(lag <= TARGET_LAG_SEC[SUMMARY_REFRESH], "ON_TIME")
        .otherwise("LATE")
    )
    metric_cols = lag.cast("double").alias("lag_sec"), freshness_status.alias("verdict")
    return loads_df.select(*LOAD_COLUMNS, "enriched_at", "published_at", *metric_cols)


def _find_earliest_refresh_completion(
    df: DataFrame,
    time_col: str,
    refreshes_df: DataFrame,
    job_name: str,
    output_col: str,
) -> DataFrame:
    """Find the earliest completion among the job's refreshes scheduled at or after each timestamp."""
    job_refreshes_df = refreshes_df.filter(F.col("job_name") == job_name).select(
        "scheduled_time", "completed_time"
    )
    timeline_df = job_refreshes_df.toDF(time_col, output_col).unionByName(
        df.select(time_col).dropna(), allowMissingColumns=True
    )
    timeline_df = materialize(
        timeline_df.groupBy(time_col).agg(F.min(output_col).alias(output_col)),
        "refresh-moments",
    )
    earliest_df = with_reverse_running_min(
        timeline_df, time_col, output_col, assign_range_bucket(timeline_df, time_col)
    )
    return materialize(earliest_df, "first-refreshes")
