"""Queries that run a streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reservelake.operators.enrichment import ENRICHED_COLUMNS
from reservelake.operators.summary import SUMMARY_COLUMNS
from reservelake.plans.lake import Lake
from reservelake.queries.inputs import get_dataset
from reservelake.queries.monitoring import QUOTA_THRESHOLDS_SQL, QUOTA_USAGE_SQL
from reservelake.queries.shared_sql import (
    ENRICHED_SQL,
    ROUNDED_CSM_RATIO_SQL,
    ROUNDED_SUMMARY_SQL_TEMPLATE,
)
from reservelake.sources.datasets import Dataset
from reservelake.streaming.current_runs import CurrentRuns
from reservelake.streaming.quota import QuotaMonitor
from reservelake.streaming.tasks import EnrichmentTasks


def _get_raw_datasets(spark: SparkSession, data_dir: str) -> tuple[Dataset, Dataset]:
    return get_dataset(spark, data_dir, "actuarial_results"), get_dataset(
        spark, data_dir, "run_metadata"
    )


def stream_enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result with the metadata available at load time and return the silver table."""
    lake = Lake.scratch(spark, rounded=True)
    EnrichmentTasks(
        *_get_raw_datasets(spark, data_dir), lake.job_log, lake.enriched
    ).catch_up()
    return lake.enriched.read().select(*ENRICHED_COLUMNS)


STREAM_ENRICH_RESULTS_SQL = f"""
    SELECT * REPLACE ({ROUNDED_CSM_RATIO_SQL} AS csm_ratio)
    FROM ({ENRICHED_SQL} AND m.loaded_at <= r.loaded_at)
"""


def stream_enrich_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment and aggregation tasks and return the gold table."""
    lake = Lake.scratch(spark, rounded=True)
    raw_datasets = _get_raw_datasets(spark, data_dir)
    EnrichmentTasks(*raw_datasets, lake.job_log, lake.enriched, lake.summary).catch_up()
    return lake.summary.read().select(*SUMMARY_COLUMNS)


STREAM_ENRICH_AND_MERGE_SQL = ROUNDED_SUMMARY_SQL_TEMPLATE.format(
    enriched=STREAM_ENRICH_RESULTS_SQL
)


def upsert_current_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded metadata record and the version count for each run."""
    path = Lake.scratch(spark).path("silver", "current_runs")
    job = CurrentRuns(get_dataset(spark, data_dir, "run_metadata"), path)
    job.catch_up()
    return job.table.read()


UPSERT_CURRENT_RUN_METADATA_SQL = """
    SELECT *, count(*) OVER (PARTITION BY run_id) AS versions FROM run_metadata
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loaded_at DESC,
        run_end_ts DESC NULLS LAST, run_start_ts DESC, status DESC, model_version DESC NULLS LAST,
        scenario_count DESC NULLS LAST, model_point_count DESC NULLS LAST,
        node_count DESC NULLS LAST, total_compute_seconds DESC NULLS LAST) = 1
"""


def stream_credit_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly credit usage and the quota action it triggers."""
    path = Lake.scratch(spark).path("analytics", "credit_quota")
    job = QuotaMonitor(get_dataset(spark, data_dir, "metering_history"), path)
    job.catch_up()
    return job.table.read()


STREAM_CREDIT_QUOTA_SQL = f"""
    SELECT month_start, record_count, credits_used, 100 - credits_used AS credits_left,
        coalesce(max(t.threshold_percent), 0) AS threshold_percent,
        coalesce(arg_max(t.quota_action, t.threshold_percent), 'NONE') AS quota_action
    FROM (SELECT month_start, count(*) AS record_count, sum(credits) AS credits_used
          FROM ({QUOTA_USAGE_SQL}) GROUP BY ALL)
    LEFT JOIN ({QUOTA_THRESHOLDS_SQL}) t ON credits_used >= t.threshold_percent
    GROUP BY 1, 2, 3
"""
