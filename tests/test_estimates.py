"""Check queries with no exact SQL equivalent against brute-force Python calculations."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from reservelake.queries import analyses, quality
from reservelake.queries.inputs import read_table
from reservelake.reports import distributions
from reservelake.reports.cashflows import compute_break_even_rates
from reservelake.reports.compute_time import ComputeTimeModel, get_training_runs
from tests.building import (
    timestamp_at,
    cashflows,
    create_dataframe,
    metadata,
    results,
    values,
)


def present_value(monthly_cashflows, rate):
    return sum(
        float(net) * (1 + rate) ** (-month / 12) for month, net in monthly_cashflows
    )


def test_distinct_count_is_exact_at_low_cardinality(spark):
    prior_year = {"valuation_date": date(2024, 12, 31)}
    results_df = results(
        spark,
        {"point": ""},
        {"point": "é"},
        {},
        {},
        prior_year,
        prior_year | {"point": "p1"},
    )
    count_columns = ("row_count", "model_points", "all_dates_model_points")
    assert values(
        distributions.estimate_distinct_model_points(results_df), *count_columns
    ) == [(2, 2, 4), (4, 3, 4)]


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    results_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "'C1' AS cohort_id",
        "DATE '2025-01-01' + int(id div 100000) AS valuation_date",
        "'IFRS17' AS reporting_standard",
        "string(id % 150000) AS model_point_id",
    )
    baseline, with_duplicates = (
        values(
            distributions.estimate_distinct_model_points(df),
            "model_points",
            "all_dates_model_points",
        )
        for df in (results_df, results_df.union(results_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline == [pytest.approx((100_000, 150_000), rel=0.05)] * 2


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    edge_cases = ["9999999999999999.99", "9999999999999999.98", "-5", None]
    small_df = results(
        spark, *({"scenario": "few", "bel": amount} for amount in edge_cases)
    )
    heavy_tail = F.expr("CAST(exp(pmod(xxhash64(id), 1000000) / 5e4) AS decimal(18,2))")
    large_df = spark.range(120_000).select(heavy_tail.alias("best_estimate_liability"))
    results_df = small_df.unionByName(
        large_df.withColumn("scenario_id", F.lit("many")), allowMissingColumns=True
    )
    net_liabilities = values(results_df.fillna(0), "scenario", "bel")

    groups = distributions.estimate_liability_percentiles(results_df).collect()

    assert len(groups) == 2
    for group in groups:
        amounts = [
            net for scenario, net in net_liabilities if scenario == group.scenario_id
        ]
        assert (group.row_count, group.min_net, group.max_net) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in distributions.QUANTILES.items():
            count_below = amounts.index(group[name])
            assert count_below / len(amounts) <= quantile + 0.002
            assert (count_below + amounts.count(group[name])) / len(
                amounts
            ) >= quantile - 0.002


def test_break_even_rates_for_known_cashflows(spark):
    projections = {
        "loan": [(12, -100), (24, 110), (361, 999), (0, 999), (30, None)],
        "repeats": [(12, 50), (12, 50), (36, -144)],
        "no change of sign": [(1, 5), (360, 5)],
        "zero at rate 0": [(1, -5), (2, 5)],
        "zero at rate 1": [(5, "-100.10"), (17, "200.20")],
        "nothing usable": [(400, 1), (1, None)],
    }
    rows = [
        {"point": model_point_id, "month": month, "net": net}
        for model_point_id, monthly_cashflows in projections.items()
        for month, net in monthly_cashflows
    ]
    columns = ("point", "rows_used", "undiscounted_net", "bracketed", "break_even_rate")

    assert values(compute_break_even_rates(cashflows(spark, *rows)), *columns) == [
        ("loan", 2, 10, True, pytest.approx(0.1, abs=1e-6)),
        ("no change of sign", 2, 10, False, None),
        ("repeats", 3, -44, True, pytest.approx(0.2, abs=1e-6)),
        ("zero at rate 0", 2, 0, False, None),
        ("zero at rate 1", 2, Decimal("100.10"), False, None),
    ]


def test_present_value_changes_sign_at_break_even_rate(spark, data_dir):
    valid_filter = "projection_month BETWEEN 1 AND 360 AND net_cashflow IS NOT NULL"
    projections = {}
    for row in (
        read_table(spark, data_dir, "cashflow_projections")
        .filter(valid_filter)
        .collect()
    ):
        projections.setdefault(row[:2], []).append(
            (row.projection_month, row.net_cashflow)
        )

    rate_rows = analyses.break_even_discount_rates(spark, data_dir).collect()

    assert len(rate_rows) == len(projections) and any(
        row.bracketed for row in rate_rows
    )
    for row in rate_rows:
        monthly_cashflows = projections[row[:2]]
        rate = row.break_even_rate
        assert row.bracketed == (
            present_value(monthly_cashflows, 0) * present_value(monthly_cashflows, 1)
            < 0
        )
        if row.bracketed:
            assert (
                present_value(monthly_cashflows, rate - 1e-6)
                * present_value(monthly_cashflows, rate + 1e-6)
                < 0
            )


def test_saved_model_predicts_held_out_runs(spark, tmp_path):
    rng = random.Random(3)

    def true_seconds(model_point_count, node_count):
        return 40 * model_point_count**0.8 * node_count**0.25

    run_sizes = [(rng.randint(100, 10**6), rng.choice([8, 16, 64])) for _ in range(200)]
    training_runs = [
        {
            "run": str(i),
            "model_point_count": model_point_count,
            "node_count": node_count,
            "total_compute_seconds": int(
                true_seconds(model_point_count, node_count) * rng.lognormvariate(0, 0.1)
            ),
        }
        for i, (model_point_count, node_count) in enumerate(run_sizes[:150])
    ]
    ComputeTimeModel.fit(get_training_runs(metadata(spark, *training_runs))).save(
        spark, str(tmp_path)
    )

    holdout_df = create_dataframe(
        spark, "model_point_count bigint, node_count int", run_sizes[150:]
    )
    predictions_df = holdout_df.select(
        ComputeTimeModel.load(spark, str(tmp_path)).predicted_seconds()
    )
    expected = [true_seconds(*size) for size in run_sizes[150:]]
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        expected, rel=0.06
    )


@pytest.mark.parametrize(
    "figures",
    [
        [(10, 8, 100), (20, 16, 900), (40, 8, 350), (80, 32, 700), (80, 32, 9000)],
        [(10, 8, 100), (20, 8, 300), (40, 8, 350)],
        [(10, 1, 100), (20, 2, 300), (40, 4, 350)],
        [(10, 8, 100), (10, 8, 900)],
        [(10, 8, 100)],
        [],
    ],
    ids=[
        "general",
        "constant nodes",
        "collinear",
        "constant inputs",
        "one run",
        "no run",
    ],
)
def test_fitted_values_match_numpy_least_squares(spark, figures):
    columns = ("model_point_count", "node_count", "total_compute_seconds")
    valid_runs = [dict(zip(columns, run)) for run in figures]
    reloaded_runs = [
        run | {"loaded_at": timestamp_at(days=1)} for run in valid_runs[:1]
    ]
    invalid_overrides = (
        {"status": "completed"},
        {"node_count": 0},
        {"node_count": None},
    )
    invalid_runs = [
        dict.fromkeys(columns, 5) | override for override in invalid_overrides
    ]
    training_df = get_training_runs(
        metadata(spark, *valid_runs, *reloaded_runs, *invalid_runs)
    )

    actual = values(
        ComputeTimeModel.fit(training_df).assess(training_df),
        *columns,
        "predicted_seconds",
        "is_slow",
    )

    log_values = np.log(np.reshape(figures, (-1, 3)))
    design_matrix = np.column_stack([np.ones(len(log_values)), log_values[:, :2]])
    fitted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, log_values[:, 2], rcond=1e-10)[0]
    )
    assert actual == [
        (*run, pytest.approx(prediction), run[2] > 2 * prediction)
        for run, prediction in zip(figures, fitted)
    ]


def test_preview_returns_ten_rows_from_source_table(spark, data_dir):
    preview_counts = Counter(quality.preview_raw_results(spark, data_dir).collect())
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        read_table(spark, data_dir, "actuarial_results").collect()
    )
