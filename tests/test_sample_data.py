"""Tests that sample data matches its specification, is deterministic and loads without errors."""

import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reservelake.plans.sample_data import (
    COHORTS,
    MODEL_VERSIONS,
    NODE_COUNTS,
    Sample,
    write_sample_files,
)
from reservelake.queries import samples
from reservelake.queries.inputs import REPORT_TIME
from reservelake.schemas import CASHFLOW_KEY, RESULT_KEY
from tests.building import results, values
from tests.comparing import assert_same_rows

NUM_MODEL_POINTS = 201
RUNS = ("RUN-001", "RUN-002", "RUN-003")


@pytest.fixture(scope="module")
def book_dir(spark, tmp_path_factory):
    """Return a directory with two results for each of 201 model points, one with an empty ID."""
    directory = tmp_path_factory.mktemp("book")
    point_ids = ["", *map(str, range(NUM_MODEL_POINTS - 1))] * 2
    results_df = results(spark, *({"point": point_id} for point_id in point_ids))
    results_df.write.parquet(str(directory / "actuarial_results.parquet"))
    return str(directory)


def assert_covers_range(series, low, high):
    """Assert that values stay within the bounds, allowing for cent rounding, and approach both."""
    tolerance = (high - low) / 50
    assert low - 1e-3 <= series.min() < low + tolerance
    assert high - tolerance < series.max() <= high + 1e-3


def test_results_cover_all_key_combinations_with_amounts_in_range(spark, book_dir):
    pdf = samples.generate_sample_results(spark, book_dir).toPandas()
    amounts = pdf.iloc[:, 6:].astype(float)
    ratios = amounts.div(amounts.present_value_future_cashflows, axis=0)

    assert (
        len(pdf)
        == len(pdf.drop_duplicates(list(RESULT_KEY)))
        == 3 * NUM_MODEL_POINTS * 6
    )
    assert not pdf.isna().any(axis=None)
    assert (pdf.model_point_id.min(), pdf.model_point_id.max()) == (
        "MP-00001",
        "MP-00201",
    )
    run_dates = set(zip(pdf.run_id, pdf.valuation_date.astype(str)))
    assert run_dates == set(zip(RUNS, ("2025-12-31", "2026-03-31", "2026-06-29")))
    assert pdf.groupby(["run_id", "model_point_id"]).cohort_id.nunique().max() == 1
    assert all(
        0.14 < Counter(pdf.cohort_id)[cohort] / len(pdf) < 0.26 for cohort in COHORTS
    )
    assert_covers_range(amounts.present_value_future_cashflows, 50_000, 500_000)
    assert_covers_range(ratios.best_estimate_liability, 0.85, 1.05)
    assert_covers_range(ratios.risk_adjustment, 0.02, 0.08)
    assert_covers_range(ratios.insurance_revenue, 0.03, 0.10)
    assert_covers_range(
        ratios.contractual_service_margin - ratios.loss_component, -0.05, 0.20
    )
    assert_covers_range(
        amounts.insurance_service_expense / amounts.insurance_revenue, 0.40, 0.80
    )
    assert not (amounts.contractual_service_margin * amounts.loss_component).any()
    assert abs(ratios.risk_adjustment.corr(ratios.insurance_revenue)) < 0.06


def test_cashflows_reconcile_and_follow_discount_curve(spark, book_dir):
    pdf = samples.generate_sample_cashflows(spark, book_dir).toPandas()
    expected_net = (
        pdf.premium_inflow
        - pdf.claim_outflow
        - pdf.expense_outflow
        + pdf.investment_income
    )

    assert len(pdf) == len(pdf.drop_duplicates(list(CASHFLOW_KEY))) == 3 * 21 * 360
    assert (pdf.net_cashflow == expected_net).all()
    assert set(zip(pdf.projection_month, pdf.discount_factor)) == {
        (month, round(Decimal("1.04") ** (Decimal(-month) / 12), 8))
        for month in range(1, 361)
    }
    assert_covers_range(
        (pdf.investment_income / pdf.premium_inflow).astype(float), 0.024, 0.036
    )
    level_premium = pdf.premium_inflow.astype(float) / (1 - pdf.projection_month / 432)
    premiums_by_point = level_premium.groupby([pdf.run_id, pdf.model_point_id])
    assert (
        (premiums_by_point.max() / premiums_by_point.min())
        .between(1.19, 1.1 / 0.9 + 1e-3)
        .all()
    )


def test_run_metadata_matches_sample(spark, book_dir):
    runs = sorted(samples.generate_sample_run_metadata(spark, book_dir).collect())

    assert tuple(run.run_id for run in runs) == RUNS
    for run in runs:
        duration_sec = (run.run_end_ts - run.run_start_ts).total_seconds()
        assert (run.status, run.scenario_count, run.model_point_count) == (
            "COMPLETED",
            3,
            1206,
        )
        assert (REPORT_TIME - run.run_start_ts) / timedelta(hours=1) in range(1, 49)
        assert (
            300 <= duration_sec <= 7200
            and run.total_compute_seconds == duration_sec * run.node_count
        )
        assert run.model_version in MODEL_VERSIONS and run.node_count in NODE_COUNTS


def test_load_test_stage_reports_row_and_file_counts(spark, book_dir):
    report_df = samples.write_load_test_stage(spark, book_dir)
    expected_counts = {
        "ACTUARIAL_RESULTS_RAW": 6 * NUM_MODEL_POINTS,
        "CASHFLOW_PROJECTIONS_RAW": 360 * math.ceil(NUM_MODEL_POINTS / 10),
        "RUN_METADATA_RAW": 1,
    }
    assert values(report_df, "run", "table_name", "row_count", "file_count") == [
        (run, table, count, 1)
        for run in RUNS
        for table, count in expected_counts.items()
    ]


def test_table_without_sample_rows_is_reported_as_empty(stage):
    report_df = write_sample_files(
        stage, Sample(2, runs=1, projected_points=0), REPORT_TIME
    )
    assert values(report_df, "row_count", "file_count") == [(0, 0), (1, 1), (12, 1)]


@pytest.mark.parametrize("rows_of", [Sample.results, Sample.cashflows])
def test_rows_depend_on_seed_but_not_file_count(spark, rows_of):
    config = Sample(model_points=11, runs=2, scenarios=5)
    baseline_df = rows_of(config, spark)
    partitioned_df = rows_of(replace(config, file_bytes=1000), spark)

    assert partitioned_df.select(F.spark_partition_id()).distinct().count() >= 8
    assert_same_rows(baseline_df, partitioned_df)
    assert baseline_df.intersect(rows_of(replace(config, seed=1), spark)).isEmpty()


def test_ids_longer_than_pad_width_are_not_truncated(spark):
    last_row = (
        Sample(model_points=100_000, runs=1, scenarios=1).results(spark).tail(1)[0]
    )
    assert last_row.model_point_id == "MP-100000"
