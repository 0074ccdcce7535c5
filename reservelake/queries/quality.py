"""Data quality checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from reservelake import schemas
from reservelake.queries.inputs import RAW_TABLES, read_table, read_results_and_metadata
from reservelake.queries.refining import DEDUPLICATE_RESULTS_SQL
from reservelake.queries.shared_sql import NET_LIABILITY_SQL
from reservelake.reports import quality


def raw_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    tables = {
        label: read_table(spark, data_dir, name) for label, name in RAW_TABLES.items()
    }
    return quality.count_table_rows(tables)


RAW_TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, count(*) AS row_count FROM {name}"
    for label, name in RAW_TABLES.items()
)


def preview_raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw result rows to spot-check a load."""
    return read_table(spark, data_dir, "actuarial_results").limit(10)


def check_run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's result row count with the count declared in its metadata."""
    return quality.reconcile_run_row_counts(*read_results_and_metadata(spark, data_dir))


CHECK_RUN_ROW_COUNTS_SQL = """
    SELECT *, result_rows - declared_rows AS difference,
        CASE WHEN metadata_rows = 0 THEN 'NO_METADATA' WHEN result_rows = 0 THEN 'NO_RESULTS'
            WHEN declared_rows IS NULL THEN 'UNDECLARED' WHEN difference < 0 THEN 'SHORT'
            WHEN difference > 0 THEN 'EXCESS' ELSE 'MATCH' END AS verdict
    FROM (SELECT run_id, count(cohort_id) AS result_rows, count(status) AS metadata_rows,
              max(model_point_count) AS declared_rows
          FROM (FROM actuarial_results UNION ALL BY NAME FROM run_metadata) GROUP BY ALL)
"""


def check_cashflow_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check net cash flows against their components and discount factors against the 4% curve."""
    return quality.validate_cashflow_parity(
        read_table(spark, data_dir, "cashflow_projections")
    )


CHECK_CASHFLOW_PARITY_SQL = """
    SELECT run_id, count(*) AS row_count, count(*) - count(gap) AS net_unchecked,
        count(*) FILTER (gap <> 0) AS net_mismatches, max(abs(gap)) AS max_net_gap,
        count(*) - count(discount_factor) AS discount_unchecked,
        count(*) FILTER (abs(discount_factor - pow(1.04, -projection_month / 12)) > 1e-8)
            AS discount_mismatches
    FROM (SELECT *, net_cashflow::DECIMAL(38,2) - premium_inflow + claim_outflow + expense_outflow
              - investment_income AS gap
          FROM cashflow_projections)
    GROUP BY ALL
"""


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in each raw table."""
    return quality.find_duplicate_raw_keys(
        *(read_table(spark, data_dir, name) for name in RAW_TABLES.values())
    )


CHECK_KEY_UNIQUENESS_SQL = " UNION ALL BY NAME ".join(
    f"""SELECT '{label}' AS table_name, {", ".join(key_columns)}, count(*) AS row_count,
            count(DISTINCT row({", ".join(schema.names)})) AS variants
        FROM {RAW_TABLES[label]} GROUP BY ALL HAVING count(*) > 1"""
    for label, key_columns, schema in (
        (schemas.RESULTS_RAW, schemas.RESULT_KEY, schemas.RESULTS_SCHEMA),
        (schemas.CASHFLOWS_RAW, schemas.CASHFLOW_KEY, schemas.CASHFLOWS_SCHEMA),
        (schemas.RUN_METADATA_RAW, ["run_id"], schemas.RUN_METADATA_SCHEMA),
    )
)


def check_projection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each projection covers all months and has results for its run and model point."""
    return quality.compute_projection_coverage(
        read_table(spark, data_dir, "cashflow_projections"),
        read_table(spark, data_dir, "actuarial_results"),
    )


CHECK_PROJECTION_COVERAGE_SQL = """
    SELECT run_id, model_point_id, row_count, len(list_distinct(months)) AS months_present,
        list_min([m FOR m IN range(1, 361) IF NOT list_contains(months, m)])::INT
            AS first_missing_month,
        row_count - len(months) AS out_of_range_rows,
        len(months) - len(list_distinct(months)) AS repeated_rows,
        EXISTS (FROM actuarial_results r
                WHERE r.run_id = p.run_id AND r.model_point_id = p.model_point_id) AS has_results
    FROM (SELECT run_id, model_point_id, count(*) AS row_count,
              coalesce(list(projection_month) FILTER (projection_month BETWEEN 1 AND 360), [])
                  AS months
          FROM cashflow_projections GROUP BY ALL) p
"""


def check_result_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the margin, loss, reporting standard and cohort rules per run."""
    return quality.count_result_rule_violations(
        read_table(spark, data_dir, "actuarial_results")
    )


CHECK_RESULT_MEASURES_SQL = f"""
    SELECT run_id, count(*) AS row_count,
        count(*) FILTER (contractual_service_margin > 0 AND loss_component > 0) AS margin_and_loss,
        count(*) FILTER (contractual_service_margin < 0 OR loss_component < 0
            OR risk_adjustment < 0) AS negative_measures,
        count(*) FILTER (list_count([{", ".join(schemas.RESULT_AMOUNTS)}]) < 7) AS null_measures,
        count(*) FILTER (reporting_standard NOT IN ('IFRS17', 'USGAAP')) AS unknown_standard,
        count(DISTINCT model_point_id) FILTER (cohorts > 1) AS split_model_points
    FROM (SELECT *, count(DISTINCT cohort_id) OVER (PARTITION BY run_id, model_point_id) AS cohorts
          FROM actuarial_results)
    GROUP BY ALL
"""


def reconcile_summary_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw, task-built and derived totals for mismatches from late or duplicate metadata."""
    return quality.compare_summary_paths(*read_results_and_metadata(spark, data_dir))


RECONCILE_SUMMARY_PATHS_SQL = f"""
    SELECT cohort_id, valuation_date, reporting_standard, count(*) AS raw_count,
        sum(task)::BIGINT AS task_count, sum(derived)::BIGINT AS derived_count, sum(net) AS raw_net,
        sum(net * task) AS task_net, sum(net * derived) AS derived_net,
        count(*) = sum(task) AND sum(task) = sum(derived) AS agrees
    FROM (SELECT *, {NET_LIABILITY_SQL} AS net,
              (SELECT greatest(count(*), 1) FROM run_metadata m
               WHERE m.run_id = r.run_id AND m.loaded_at <= r.loaded_at) AS task,
              (SELECT greatest(count(*), 1) FROM run_metadata m
               WHERE m.run_id = r.run_id) AS derived
          FROM actuarial_results r)
    GROUP BY ALL
"""


def measure_reload_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much reloaded and duplicate results overstate each cohort's net liability."""
    return quality.compute_reload_overstatement(
        read_table(spark, data_dir, "actuarial_results")
    )


MEASURE_RELOAD_OVERSTATEMENT_SQL = f"""
    SELECT cohort_id, valuation_date, reporting_standard,
        count(*) FILTER (copies IS NULL) AS raw_count, count(copies) AS latest_count,
        sum(if(copies IS NULL, {NET_LIABILITY_SQL}, 0)) AS raw_net,
        sum(if(copies IS NULL, 0, {NET_LIABILITY_SQL})) AS latest_net,
        raw_net - latest_net AS overstatement
    FROM (FROM actuarial_results UNION ALL BY NAME FROM ({DEDUPLICATE_RESULTS_SQL}))
    GROUP BY 1, 2, 3
"""
