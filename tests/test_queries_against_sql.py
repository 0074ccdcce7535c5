"""Check every built-in query that has a SQL equivalent against that SQL run in DuckDB."""

import pytest

from reservelake.queries import (
    analyses,
    files,
    monitoring,
    quality,
    refining,
    sharing,
    staging,
    streams,
)
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

SQL_BY_QUERY = {
    analyses.compare_runs: analyses.COMPARE_RUNS_SQL,
    analyses.model_point_run_movers: analyses.MODEL_POINT_RUN_MOVERS_SQL,
    analyses.cohort_movement_by_date: analyses.COHORT_MOVEMENT_BY_DATE_SQL,
    analyses.scenario_sensitivity: analyses.SCENARIO_SENSITIVITY_SQL,
    analyses.compare_reporting_standards: analyses.COMPARE_REPORTING_STANDARDS_SQL,
    analyses.cashflow_present_values: analyses.CASHFLOW_PRESENT_VALUES_SQL,
    analyses.cohort_cashflow_runoff: analyses.COHORT_CASHFLOW_RUNOFF_SQL,
    analyses.run_unit_costs: analyses.RUN_UNIT_COSTS_SQL,
    files.clustering_depth_report: files.CLUSTERING_DEPTH_REPORT_SQL,
    files.rechunk_legacy_results_csv: files.RECHUNK_LEGACY_RESULTS_CSV_SQL,
    monitoring.warehouse_credits_hourly: monitoring.WAREHOUSE_CREDITS_HOURLY_SQL,
    monitoring.warehouse_credits_daily: monitoring.WAREHOUSE_CREDITS_DAILY_SQL,
    monitoring.monthly_cost_estimate: monitoring.MONTHLY_COST_ESTIMATE_SQL,
    monitoring.credit_quota_thresholds: monitoring.CREDIT_QUOTA_THRESHOLDS_SQL,
    monitoring.pipe_credits_hourly: monitoring.PIPE_CREDITS_HOURLY_SQL,
    monitoring.recent_pipe_usage: monitoring.RECENT_PIPE_USAGE_SQL,
    monitoring.recent_copy_history: monitoring.RECENT_COPY_HISTORY_SQL,
    monitoring.pipe_latency_report: monitoring.PIPE_LATENCY_REPORT_SQL,
    monitoring.trace_load_to_publication: monitoring.TRACE_LOAD_TO_PUBLICATION_SQL,
    monitoring.change_stream_backlog: monitoring.CHANGE_STREAM_BACKLOG_SQL,
    monitoring.recent_refresh_history: monitoring.RECENT_REFRESH_HISTORY_SQL,
    monitoring.refresh_lag_report: monitoring.REFRESH_LAG_REPORT_SQL,
    monitoring.recent_task_history: monitoring.RECENT_TASK_HISTORY_SQL,
    monitoring.task_chain_outcomes: monitoring.TASK_CHAIN_OUTCOMES_SQL,
    monitoring.storage_by_table: monitoring.STORAGE_BY_TABLE_SQL,
    monitoring.storage_by_schema: monitoring.STORAGE_BY_SCHEMA_SQL,
    monitoring.storage_retention_savings: monitoring.STORAGE_RETENTION_SAVINGS_SQL,
    quality.raw_table_row_counts: quality.RAW_TABLE_ROW_COUNTS_SQL,
    quality.check_run_row_counts: quality.CHECK_RUN_ROW_COUNTS_SQL,
    quality.check_cashflow_parity: quality.CHECK_CASHFLOW_PARITY_SQL,
    quality.check_key_uniqueness: quality.CHECK_KEY_UNIQUENESS_SQL,
    quality.check_projection_coverage: quality.CHECK_PROJECTION_COVERAGE_SQL,
    quality.check_result_measures: quality.CHECK_RESULT_MEASURES_SQL,
    quality.reconcile_summary_paths: quality.RECONCILE_SUMMARY_PATHS_SQL,
    quality.measure_reload_overstatement: quality.MEASURE_RELOAD_OVERSTATEMENT_SQL,
    refining.enrich_results: refining.ENRICH_RESULTS_SQL,
    refining.merge_cohort_summary: refining.MERGE_COHORT_SUMMARY_SQL,
    refining.update_cohort_summary_incrementally: refining.UPDATE_COHORT_SUMMARY_INCREMENTALLY_SQL,
    refining.heal_late_metadata: refining.HEAL_LATE_METADATA_SQL,
    refining.latest_enriched_rows: refining.LATEST_ENRICHED_ROWS_SQL,
    refining.deduplicate_results: refining.DEDUPLICATE_RESULTS_SQL,
    refining.completed_runs_summary: refining.COMPLETED_RUNS_SUMMARY_SQL,
    sharing.publish_cohort_summary: sharing.PUBLISH_COHORT_SUMMARY_SQL,
    sharing.publish_results_detail: sharing.PUBLISH_RESULTS_DETAIL_SQL,
    sharing.publish_detail_by_entitlement: sharing.PUBLISH_DETAIL_BY_ENTITLEMENT_SQL,
    sharing.publish_summary_by_entitlement: sharing.PUBLISH_SUMMARY_BY_ENTITLEMENT_SQL,
    sharing.publish_run_comparison: sharing.PUBLISH_RUN_COMPARISON_SQL,
    sharing.share_views_with_consumers: sharing.SHARE_VIEWS_WITH_CONSUMERS_SQL,
    staging.list_stage_inventory: staging.LIST_STAGE_INVENTORY_SQL,
    staging.plan_pending_files: staging.PLAN_PENDING_FILES_SQL,
    staging.plan_size_limited_load: staging.PLAN_SIZE_LIMITED_LOAD_SQL,
    staging.pipe_status: staging.PIPE_STATUS_SQL,
    staging.estimate_load_plan: staging.ESTIMATE_LOAD_PLAN_SQL,
    staging.compare_load_costs: staging.COMPARE_LOAD_COSTS_SQL,
    staging.audit_file_sizes: staging.AUDIT_FILE_SIZES_SQL,
    staging.quarantine_parquet_rejects: staging.QUARANTINE_PARQUET_REJECTS_SQL,
    streams.stream_enrich_results: streams.STREAM_ENRICH_RESULTS_SQL,
    streams.stream_enrich_and_merge: streams.STREAM_ENRICH_AND_MERGE_SQL,
    streams.upsert_current_run_metadata: streams.UPSERT_CURRENT_RUN_METADATA_SQL,
    streams.stream_credit_quota: streams.STREAM_CREDIT_QUOTA_SQL,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@parametrize_queries
def test_query_matches_sql_on_realistic_data(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, odd_dir, configure, no_broadcast, query
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
