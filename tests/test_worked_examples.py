"""Test the predefined queries on small datasets against hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from reservelake.queries import analyses, monitoring, quality, sharing
from reservelake.queries.inputs import TABLE_SCHEMAS
from reservelake.schemas import (
    ENTITLEMENTS,
    JOB_HISTORY_SCHEMA,
    LOAD_LEDGER_SCHEMA,
    RESULT_AMOUNTS,
    TABLE_STORAGE_SCHEMA,
)
from tests.building import (
    timestamp_at,
    cashflows,
    create_dataframe,
    metadata,
    results,
    values,
)

YEAR_END = date(2025, 12, 31)
MID_YEAR = date(2025, 6, 30)
YEAR_BEFORE = date(2024, 12, 31)
DATABASE = "ACTUARIAL_LAB_DB"


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its sorted rows.

    The function first asserts that the query returns no rows when all input tables are empty.
    """

    def run_query(query, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                to_arrow_schema(schema).empty_table(), tmp_path / f"{name}.parquet"
            )
        assert query(spark, str(tmp_path)).isEmpty()
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        output_df = query(spark, str(tmp_path))
        return values(output_df, *output_df.columns)

    return run_query


def test_movers_returns_top_ten_by_absolute_change_then_model_point(spark, answer):
    rows = [
        {"run": "R10", "point": "big", "bel": 50},
        {"run": "R9", "point": "big", "bel": 10, "ra": 5},
        {"run": "R9", "point": "big", "bel": 999, "scenario": "UP"},
        *(
            {"run": run_id, "point": f"P{i}"}
            for run_id in ("R1", "R2")
            for i in range(10)
        ),
        *[{"run": "R2", "point": "P9", "csm": 2}] * 2,
    ]
    movers = answer(
        analyses.model_point_run_movers, actuarial_results=results(spark, *rows)
    )
    assert [row[2:] for row in movers] == [
        (1, "big", "R10", "R9", -35),
        (2, "P9", "R1", "R2", 4),
        *((3 + i, f"P{i}", "R1", "R2", 0) for i in range(8)),
    ]


def test_cohort_movement_skips_missing_dates_and_preserves_null_csm(spark, answer):
    df = results(
        spark,
        {"valuation_date": YEAR_BEFORE, "bel": 7},
        *[{"valuation_date": MID_YEAR, "csm": 2}] * 2,
        {"csm": 5, "ra": 1},
        {"csm": 100, "scenario": "base"},
    )
    assert answer(analyses.cohort_movement_by_date, actuarial_results=df) == [
        ("C1", YEAR_BEFORE, "IFRS17", None, 7, None, None, None),
        ("C1", MID_YEAR, "IFRS17", 4, 4, YEAR_BEFORE, None, -3),
        ("C1", YEAR_END, "IFRS17", 5, 6, MID_YEAR, 1, 2),
    ]


def test_sensitivity_is_relative_to_absolute_base_value(spark, answer):
    stressed = [
        {"run": run_id, "scenario": "UP", "bel": -30} for run_id in ("R1", "R2", "R3")
    ]
    df = results(spark, {"bel": -40}, {"run": "R2"}, *stressed)
    assert [
        row[4:] for row in answer(analyses.scenario_sensitivity, actuarial_results=df)
    ] == [
        (-30, -40, 10, 0.25),
        (-30, 0, -30, None),
        (-30, None, None, None),
    ]


def test_standards_are_compared_on_matched_model_points_only(spark, answer):
    ifrs17 = [
        {"point": p, "bel": bel} for p, bel in [("a", 3), ("a", 3), ("b", 1), ("c", 50)]
    ]
    usgaap = [
        {"point": p, "bel": bel, "standard": "USGAAP"}
        for p, bel in [("a", 4), ("b", 8)]
    ]
    unmatched = [
        {"point": "c", "standard": "usgaap"},
        {"cohort": "C2", "standard": "USGAAP"},
    ]
    df = results(spark, *ifrs17, *usgaap, *unmatched)
    assert answer(analyses.compare_reporting_standards, actuarial_results=df) == [
        ("C1", YEAR_END, 2, 1, 0, 7, 12, -5, 7),
        ("C2", YEAR_END, 0, 0, 1, None, None, None, None),
    ]


def test_present_values_are_rounded_only_after_aggregation(spark, answer):
    cashflow = {"premium_inflow": "0.01", "net": "-0.01", "discount_factor": "0.25"}
    df = cashflows(spark, cashflow, cashflow, {"claim_outflow": 9})
    assert answer(analyses.cashflow_present_values, cashflow_projections=df) == [
        ("R1", "P1", 3, Decimal("0.01"), None, None, None, Decimal("-0.01"))
    ]


def test_runoff_uses_min_cohort_and_months_1_to_360(spark, answer):
    net_by_month = {0: 1000, 1: 1, 12: 2, 13: None, 360: 10, 361: 1000}
    projections = ({"month": month, "net": net} for month, net in net_by_month.items())
    cashflows_df = cashflows(spark, *projections, {"point": "x"})
    results_df = results(spark, {"cohort": "a"}, {"cohort": "B"}, {"cohort": "B"})
    tables = {"cashflow_projections": cashflows_df, "actuarial_results": results_df}
    actual = answer(analyses.cohort_cashflow_runoff, **tables)
    assert actual == [
        ("R1", "B", 1, 1, None, None, 3, 3),
        ("R1", "B", 2, 1, None, None, None, 3),
        ("R1", "B", 30, 1, None, None, 10, 13),
        ("R1", "UNASSIGNED", 1, 1, None, None, None, 0),
    ]


def test_unit_costs_use_latest_metadata_row(spark, answer):
    runs_df = metadata(
        spark,
        {
            "total_compute_seconds": 999,
            "node_count": 9,
            "loaded_at": timestamp_at(days=-1),
        },
        {"total_compute_seconds": None, "node_count": 8},
        {"total_compute_seconds": 10, "node_count": 1},
        {"total_compute_seconds": 10, "node_count": 4},
        {"run": "R2", "total_compute_seconds": 7, "node_count": 0},
    )
    results_df = results(spark, {}, {}, {"run": "R3"})
    assert answer(
        analyses.run_unit_costs, run_metadata=runs_df, actuarial_results=results_df
    ) == [
        ("R1", 10, 4, 2, 5.0, 2.5),
        ("R2", 7, 0, 0, None, None),
    ]


def test_task_history_limits_to_100_rows_before_filtering_by_database(spark, answer):
    start = datetime(2026, 2, 27, 12, 0, 0, 900_000)
    task = {"job_kind": "TASK", "scheduled_time": start, "database_name": DATABASE}
    jobs = [
        task | {"job_id": job_id, "database_name": "OTHER"} for job_id in range(10, 108)
    ]
    jobs += [task | {"job_id": 1}, task | {"job_id": 2}]
    jobs.append(task | {"job_id": 200, "job_kind": "REFRESH"})
    jobs.append(task | {"job_id": 3, "completed_time": start + timedelta(seconds=0.2)})
    actual = answer(
        monitoring.recent_task_history,
        job_history=create_dataframe(spark, JOB_HISTORY_SCHEMA, jobs),
    )
    assert [(row[0], row[7]) for row in actual] == [(2, None), (3, 1)]


def test_summary_paths_diverge_on_late_and_duplicate_metadata(spark, answer):
    results_df = results(spark, {"bel": 5}, {"run": "R2", "cohort": "C2", "ra": 1})
    runs_df = metadata(
        spark,
        {},
        {},
        *(
            {"run": run_id, "loaded_at": timestamp_at(days=1)}
            for run_id in ("R1", "R2")
        ),
    )
    actual = answer(
        quality.reconcile_summary_paths,
        actuarial_results=results_df,
        run_metadata=runs_df,
    )
    assert [row[3:] for row in actual] == [
        (1, 2, 3, 5, 10, 15, False),
        (1, 1, 1, 1, 1, 1, True),
    ]


def test_row_count_check_reports_each_status(spark, answer):
    declared_counts = [("b", 1), ("c", None), ("d", 3), ("e", 1), ("f", 2), ("f", 1)]
    runs_df = metadata(
        spark,
        *(
            {"run": run_id, "model_point_count": count}
            for run_id, count in declared_counts
        ),
    )
    results_df = results(spark, *({"run": run_id} for run_id in "aaccddeeff"))
    assert answer(
        quality.check_run_row_counts, actuarial_results=results_df, run_metadata=runs_df
    ) == [
        ("a", 2, 0, None, None, "NO_METADATA"),
        ("b", 0, 1, 1, -1, "NO_RESULTS"),
        ("c", 2, 1, None, None, "UNDECLARED"),
        ("d", 2, 1, 3, -1, "SHORT"),
        ("e", 2, 1, 1, 1, "EXCESS"),
        ("f", 2, 2, 2, 0, "MATCH"),
    ]


def test_cashflow_parity_detects_one_cent_mismatch(spark, answer):
    amounts = {
        "premium_inflow": 10,
        "claim_outflow": 4,
        "expense_outflow": 2,
        "investment_income": 1,
    }
    df = cashflows(
        spark,
        amounts | {"net": 5, "month": 12, "discount_factor": "0.96153846"},
        amounts | {"net": "4.99", "month": 12, "discount_factor": "0.96153848"},
        amounts | {"month": -12, "discount_factor": "1.04"},
        {"run": "R2"},
    )
    assert answer(quality.check_cashflow_parity, cashflow_projections=df) == [
        ("R1", 3, 1, 1, Decimal("0.01"), 0, 1),
        ("R2", 1, 1, 0, None, 1, 0),
    ]


def test_key_uniqueness_check_distinguishes_reloads_from_conflicts(spark, answer):
    reloaded = {"loaded_at": timestamp_at(days=1)}
    tables = {
        "actuarial_results": results(
            spark, {}, reloaded, {"bel": 1}, {"standard": "ifrs17"}
        ),
        "cashflow_projections": cashflows(spark, {}, reloaded, {"month": 2}),
        "run_metadata": metadata(spark, {}, {"status": "RUNNING"}, {"run": "R2"}),
    }
    assert answer(quality.check_key_uniqueness, **tables) == [
        ("ACTUARIAL_RESULTS_RAW", "R1", "BASE", "P1", "IFRS17", None, 3, 2),
        ("CASHFLOW_PROJECTIONS_RAW", "R1", None, "P1", None, 1, 2, 1),
        ("RUN_METADATA_RAW", "R1", None, None, None, None, 2, 2),
    ]


def test_result_measure_check_counts_invalid_rows_once_per_rule(spark, answer):
    zero_amounts = dict.fromkeys(RESULT_AMOUNTS, 0)
    df = results(
        spark,
        zero_amounts | {"contractual_service_margin": 1, "loss_component": 1},
        zero_amounts | {"risk_adjustment": -1, "loss_component": -1, "cohort": "C2"},
        {"csm": 1, "standard": "IFRS17 ", "cohort": "C3"},
        zero_amounts | {"run": "R2", "best_estimate_liability": -1},
    )
    assert answer(quality.check_result_measures, actuarial_results=df) == [
        ("R1", 3, 1, 1, 1, 1, 1),
        ("R2", 1, 0, 0, 0, 0, 0),
    ]


def test_restated_result_counts_in_latest_cohort_only(spark, answer):
    restated = {"bel": 7, "cohort": "C2", "loaded_at": timestamp_at(days=1)}
    df = results(spark, {"bel": 5}, restated, *[{"point": "P2", "ra": 1}] * 2)
    actual = answer(quality.measure_reload_overstatement, actuarial_results=df)
    assert [row[3:] for row in actual] == [(3, 1, 7, 1, 6), (1, 1, 7, 7, 0)]


def test_published_comparison_is_filtered_by_consumer_entitlements(spark, answer):
    df = results(spark, {"bel": 5, "csm": 1}, {"run": "R2", "bel": 3}, {"cohort": "C2"})
    grants = [
        ("all", "*", "*", False),
        ("all", "*", "C1", False),
        ("other", "*", "C2", False),
    ]
    tables = {
        "actuarial_results": df,
        "entitlements": create_dataframe(spark, ENTITLEMENTS, grants),
    }
    assert answer(sharing.publish_run_comparison, **tables) == [
        ("all", "R1", "R2", "C1", "IFRS17", -2, None, -3)
    ]


def test_retention_savings_use_time_travel_for_raw_and_failsafe_for_other_layers(
    spark, answer
):
    sizes = {
        "active_bytes": 5 << 30,
        "time_travel_bytes": 2 << 30,
        "failsafe_bytes": 1 << 30,
    }
    rows = [
        sizes | {"table_catalog": DATABASE, "table_schema": layer, "deleted": deleted}
        for layer, deleted in (("RAW", False), ("RAW", True), ("SILVER", False))
    ]
    storage_df = create_dataframe(spark, TABLE_STORAGE_SCHEMA, rows)
    assert answer(monitoring.storage_retention_savings, table_storage=storage_df) == [
        ("RAW", 1, 8, 2, 0, 0.25),
        ("SILVER", 1, 8, 0, 1, 0.125),
    ]


def test_load_publication_uses_earliest_completed_refreshes(spark, answer):
    refreshes = [("RESULTS_ENRICHED", 0, 900), ("RESULTS_ENRICHED", 60, 70)]
    refreshes += [("RESULTS_ENRICHED", 500, 510)]
    refreshes += [("COHORT_SUMMARY", 69, 80), ("COHORT_SUMMARY", 70, 360)]
    jobs = [
        (
            0,
            None,
            "REFRESH",
            f"{name}_DT",
            DATABASE,
            "",
            "SUCCEEDED",
            timestamp_at(seconds=start),
            timestamp_at(seconds=end),
        )
        for name, start, end in refreshes
    ]
    loads = [
        (n, "f", "RUN_METADATA_RAW", None, timestamp_at(seconds=n), "LOADED")
        for n in (-1, 0, 60, 61)
    ]
    actual = answer(
        monitoring.trace_load_to_publication,
        job_history=create_dataframe(spark, JOB_HISTORY_SCHEMA, jobs),
        copy_history=create_dataframe(spark, LOAD_LEDGER_SCHEMA, loads),
    )
    assert [row[4:] for row in actual] == [
        (None, None, None, "UNTRACEABLE"),
        (timestamp_at(seconds=70), timestamp_at(seconds=360), 360, "LATE"),
        (timestamp_at(seconds=70), timestamp_at(seconds=360), 300, "ON_TIME"),
        (timestamp_at(seconds=510), None, None, "WAITING"),
    ]
