"""Queries that populate the silver and curated layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservelake.functions.times import timestamp_ntz_literal
from reservelake.operators import deduplication, enrichment, summary
from reservelake.operators.enrichment import ENRICHED_COLUMNS, RUN_COLUMNS, enrich
from reservelake.operators.summary import SUMMARY_COLUMNS, summarize_results
from reservelake.plans.lake import Lake
from reservelake.queries.inputs import (
    get_dataset,
    read_table,
    read_results_and_metadata,
)
from reservelake.queries.shared_sql import (
    COHORT_TOTALS_SQL,
    CSM_RATIO_SQL,
    ENRICHED_SQL,
    MEAN_RATIO_SQL,
    NET_LIABILITY_SQL,
    ROUNDED_CSM_RATIO_SQL,
    ROUNDED_SUMMARY_SQL_TEMPLATE,
    SUMMARY_SQL,
)
from reservelake.schemas import RESULT_AMOUNTS, RESULT_DIMENSIONS
from reservelake.sources.tables import SnapshotTable

# Results loaded before this cutoff form the initial batch of the two-step queries.
FIRST_BUILD_TIME = datetime(2025, 8, 1)


def enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and append all raw results to silver, rounding ratios to 4 decimal places."""
    silver = Lake.scratch(spark, rounded=True).enriched
    results = get_dataset(spark, data_dir, "actuarial_results")
    enrichment.append_new_results(
        results, read_table(spark, data_dir, "run_metadata"), silver
    )
    return silver.read().select(*ENRICHED_COLUMNS)


ENRICH_RESULTS_SQL = f"""
    SELECT * REPLACE ({ROUNDED_CSM_RATIO_SQL} AS csm_ratio) FROM ({ENRICHED_SQL})
"""


def merge_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals for the initial batch, then for all results, and return the gold table."""
    gold = Lake.scratch(spark, rounded=True).summary
    results, metadata = read_results_and_metadata(spark, data_dir)
    for source in (
        results.filter(F.col("loaded_at") < timestamp_ntz_literal(FIRST_BUILD_TIME)),
        results,
    ):
        gold.merge(summarize_results(source, metadata, rounded=True))
    return gold.read().select(*SUMMARY_COLUMNS, "last_action")


_KEY_AGES_SQL = f"""
    SELECT cohort_id, valuation_date, reporting_standard,
        min(loaded_at) < TIMESTAMP '{FIRST_BUILD_TIME}' AS has_old,
        max(loaded_at) >= TIMESTAMP '{FIRST_BUILD_TIME}' AS has_new
    FROM actuarial_results GROUP BY ALL
"""
MERGE_COHORT_SUMMARY_SQL = f"""
    SELECT s.*, if(has_old, 'UPDATE', 'INSERT') AS last_action
    FROM ({ROUNDED_SUMMARY_SQL_TEMPLATE.format(enriched=ENRICH_RESULTS_SQL)}) s
    NATURAL JOIN ({_KEY_AGES_SQL})
"""


def update_cohort_summary_incrementally(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the gold table from the initial batch, then apply later results incrementally."""
    gold = Lake.scratch(spark).summary
    results, metadata = read_results_and_metadata(spark, data_dir)
    is_initial_batch = F.col("loaded_at") < timestamp_ntz_literal(FIRST_BUILD_TIME)
    gold.add_increment(
        summarize_results(results.filter(is_initial_batch), metadata), "early"
    )
    gold.add_increment(
        summarize_results(results.filter(~is_initial_batch), metadata), "later"
    )
    return gold.read().select(*SUMMARY_COLUMNS, "last_action")


UPDATE_COHORT_SUMMARY_INCREMENTALLY_SQL = f"""
    SELECT s.*, if(has_old, if(has_new, 'UPDATE', 'KEPT'), 'INSERT') AS last_action
    FROM ({SUMMARY_SQL}) s NATURAL JOIN ({_KEY_AGES_SQL})
"""


def heal_late_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late metadata into a point-in-time silver table and return the added rows."""
    results, metadata = read_results_and_metadata(spark, data_dir)
    silver = Lake.scratch(spark, rounded=True).enriched
    silver.write(enrich(results, metadata, rounded=True, point_in_time=True))
    return enrichment.backfill_late_metadata(silver, metadata).select(
        *RESULT_DIMENSIONS,
        *RUN_COLUMNS,
        "metadata_loaded_at",
        "net_liability",
        "was_unmatched",
    )


HEAL_LATE_METADATA_SQL = f"""
    SELECT r.run_id, scenario_id, model_point_id, cohort_id, valuation_date, reporting_standard,
        model_version, status AS run_status, total_compute_seconds AS run_duration_sec,
        m.loaded_at AS metadata_loaded_at, {NET_LIABILITY_SQL} AS net_liability,
        NOT EXISTS (FROM run_metadata k WHERE k.run_id = r.run_id AND k.loaded_at <= r.loaded_at)
            AS was_unmatched
    FROM actuarial_results r
    JOIN run_metadata m ON m.run_id = r.run_id AND m.loaded_at > r.loaded_at
"""


def latest_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten enriched rows, using load time as the processing time."""
    return enrichment.get_latest_enriched_rows(
        *read_results_and_metadata(spark, data_dir)
    )


LATEST_ENRICHED_ROWS_SQL = f"""
    SELECT r.loaded_at AS processed_at, run_id, scenario_id, model_point_id, cohort_id,
        valuation_date, reporting_standard, status AS run_status,
        {NET_LIABILITY_SQL} AS net_liability
    FROM actuarial_results r LEFT JOIN run_metadata USING (run_id)
    ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8 NULLS LAST, 9 LIMIT 10
"""


def deduplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the raw results, keeping the latest row per key."""
    latest = deduplication.get_latest_results(
        read_table(spark, data_dir, "actuarial_results")
    )
    path = Lake.scratch(spark).path("silver", "latest_results")
    table = SnapshotTable(spark, path, latest.schema)
    table.write(latest)
    return table.read()


DEDUPLICATE_RESULTS_SQL = f"""
    SELECT *, count(*) OVER versions AS copies FROM actuarial_results
    WINDOW versions AS (PARTITION BY run_id, scenario_id, model_point_id, reporting_standard)
    QUALIFY row_number() OVER (versions ORDER BY loaded_at DESC, cohort_id DESC,
        valuation_date DESC, {", ".join(f"{name} DESC NULLS LAST" for name in RESULT_AMOUNTS)}) = 1
"""


def completed_runs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort totals per scenario for completed runs only."""
    return summary.summarize_completed_runs(*read_results_and_metadata(spark, data_dir))


COMPLETED_RUNS_SUMMARY_SQL = f"""
    SELECT {COHORT_TOTALS_SQL}, scenario_id, count(DISTINCT run_id) AS run_count,
        {MEAN_RATIO_SQL} AS avg_csm_ratio
    FROM (SELECT *, {NET_LIABILITY_SQL} AS net_liability, {CSM_RATIO_SQL} AS csm_ratio
          FROM actuarial_results)
    WHERE run_id IN (SELECT run_id FROM run_metadata WHERE status = 'COMPLETED') GROUP BY ALL
"""
