"""Queries that publish client-facing views and share them with consumers."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from reservelake.operators.enrichment import enrich
from reservelake.operators.summary import SUMMARY_COLUMNS, summarize_results
from reservelake.plans.lake import Lake
from reservelake.plans.layer_catalog import LayerCatalog
from reservelake.publishing.entitlements import (
    get_entitled_rows,
    resolve_granted_scopes,
)
from reservelake.publishing.shares import SHARE_NAME, Share
from reservelake.publishing.views import COMPARISON_VIEW, DETAIL_COLUMNS, publish_view
from reservelake.queries.analyses import COMPARE_RUNS_SQL
from reservelake.queries.inputs import RAW_TABLES, read_table, read_results_and_metadata
from reservelake.queries.shared_sql import ENRICHED_SQL, SUMMARY_SQL
from reservelake.reports.movements import COMPARISON_COLUMNS, write_run_comparison

# Emit each row of the {view} subquery once per entitled consumer.
_PER_CONSUMER_SQL = """
    SELECT consumer_id, v.* FROM ({view}) v, LATERAL (
        SELECT DISTINCT consumer_id FROM entitlements e
        WHERE consumer_id IS NOT NULL AND NOT revoked
            AND e.reporting_standard IN ('*', v.reporting_standard)
            AND e.cohort_id IN ('*', v.cohort_id))
"""


def publish_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the client-facing cohort summary view with business columns only."""
    lake = Lake.scratch(spark)
    lake.summary.merge(summarize_results(*read_results_and_metadata(spark, data_dir)))
    return lake.publish_summary()


PUBLISH_COHORT_SUMMARY_SQL = SUMMARY_SQL


def publish_results_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the client-facing enriched results view without run metadata or audit columns."""
    lake = Lake.scratch(spark)
    lake.enriched.write(enrich(*read_results_and_metadata(spark, data_dir)))
    return lake.publish_detail()


PUBLISH_RESULTS_DETAIL_SQL = f"""
    SELECT * EXCLUDE (model_version, run_status, run_duration_sec) FROM ({ENRICHED_SQL})
"""


def publish_detail_by_entitlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows each consumer is entitled to read."""
    results, metadata = read_results_and_metadata(spark, data_dir)
    scopes = resolve_granted_scopes(
        results, read_table(spark, data_dir, "entitlements")
    )
    return get_entitled_rows(enrich(results, metadata).select(*DETAIL_COLUMNS), scopes)


PUBLISH_DETAIL_BY_ENTITLEMENT_SQL = _PER_CONSUMER_SQL.format(
    view=PUBLISH_RESULTS_DETAIL_SQL
)


def publish_summary_by_entitlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows each consumer is entitled to read."""
    gold = Lake.scratch(spark).summary
    gold.merge(summarize_results(*read_results_and_metadata(spark, data_dir)))
    view = gold.read().select(*SUMMARY_COLUMNS)
    return get_entitled_rows(
        view, resolve_granted_scopes(view, read_table(spark, data_dir, "entitlements"))
    )


PUBLISH_SUMMARY_BY_ENTITLEMENT_SQL = _PER_CONSUMER_SQL.format(view=SUMMARY_SQL)


def publish_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the run comparison and return the rows each consumer is entitled to read."""
    path = Lake.scratch(spark).path("curated", "run_comparison")
    table = write_run_comparison(read_table(spark, data_dir, "actuarial_results"), path)
    view = publish_view(table, COMPARISON_COLUMNS, COMPARISON_VIEW)
    return get_entitled_rows(
        view, resolve_granted_scopes(view, read_table(spark, data_dir, "entitlements"))
    )


PUBLISH_RUN_COMPARISON_SQL = _PER_CONSUMER_SQL.format(view=COMPARE_RUNS_SQL)


def share_views_with_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail and summary views to per-consumer directories and return the manifest."""
    lake = Lake.scratch(spark)
    lake.enriched.write(enrich(*read_results_and_metadata(spark, data_dir)))
    share = Share(lake.enriched, lake.path("analytics", SHARE_NAME))
    manifest = share.refresh(read_table(spark, data_dir, "entitlements"))
    return manifest.drop("share_name", "delivered_at")


SHARE_VIEWS_WITH_CONSUMERS_SQL = f"""
    WITH consumers AS (
        SELECT DISTINCT consumer_id FROM entitlements WHERE consumer_id IS NOT NULL AND NOT revoked)
    SELECT consumer_id, 'VW_RESULTS_DETAIL' AS view_name, count(cohort_id) AS row_count,
        coalesce(sum(net_liability), 0) AS total_net_liability
    FROM consumers LEFT JOIN ({PUBLISH_DETAIL_BY_ENTITLEMENT_SQL}) USING (consumer_id) GROUP BY ALL
    UNION ALL
    SELECT consumer_id, 'VW_COHORT_SUMMARY', count(cohort_id), coalesce(sum(total_net_liability), 0)
    FROM consumers LEFT JOIN ({PUBLISH_SUMMARY_BY_ENTITLEMENT_SQL}) USING (consumer_id) GROUP BY ALL
"""


def build_layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four layers in the catalog and verify each object by its qualified name.

    Schema names get a unique prefix to avoid modifying the session's existing schemas.
    """
    catalog = LayerCatalog(Lake.scratch(spark), prefix=f"lake_{uuid.uuid4().hex[:8]}_")
    catalog.build(
        {label: read_table(spark, data_dir, name) for label, name in RAW_TABLES.items()}
    )
    return catalog.verify()
