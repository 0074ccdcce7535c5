"""Tests for reports, using small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reservelake.queries import monitoring
from reservelake.reports import capacity, credits, loads, movements, quality, storage
from reservelake.schemas import (
    CASHFLOW_KEY,
    CASHFLOWS_SCHEMA,
    LOAD_LEDGER_SCHEMA,
    METERING_SCHEMA,
    STAGE_LISTING_SCHEMA,
)
from tests.building import (
    timestamp_at,
    cashflows,
    create_dataframe,
    get_physical_plan,
    results,
    values,
)


def usage(spark, *records):
    rows = [
        ("WAREHOUSE", "ACTUARIAL_INGEST_WH", timestamp, timestamp, credits_used)
        for timestamp, credits_used in records
    ]
    return create_dataframe(spark, METERING_SCHEMA, rows)


def test_reporting_cycle_estimate_is_eleven_hours_on_largest_warehouse(spark):
    estimates_df = capacity.estimate_load_durations(
        create_dataframe(spark, STAGE_LISTING_SCHEMA, [])
    ).filter("warehouse_size = 'XL'")
    assert values(
        estimates_df, "volume_name", "estimated_files", "load_rounds", "est_hours"
    ) == [
        ("CYCLE", 125_830, 7_865, 7_865 * 5 / 3600),
        ("STAGE", 0, 0, 0),
    ]


def test_quota_threshold_is_evaluated_after_all_records_with_same_timestamp(spark):
    records = [
        (timestamp_at(days=1), 80),
        (timestamp_at(days=1), -40),
        (timestamp_at(days=2), 35),
        (timestamp_at(days=3), -75),
    ]
    crossings_df = credits.find_quota_crossings(usage(spark, *records))
    assert values(crossings_df, "threshold_percent", "reached_at", "credits_at") == [
        (50, timestamp_at(days=2), 75),
        (75, timestamp_at(days=2), 75),
    ]


def test_monthly_estimate_excludes_days_with_null_usage(spark):
    usage_df = usage(
        spark,
        (timestamp_at(days=1), "0.0001"),
        (timestamp_at(days=2), 1),
        (timestamp_at(days=3), None),
    )
    estimate_df = credits.estimate_monthly_cost(usage_df, now=timestamp_at(days=4))
    assert tuple(estimate_df.first()) == (
        Decimal("0.5001"),
        Decimal("15.00"),
        Decimal("45.00"),
    )
    assert (
        tuple(
            credits.estimate_monthly_cost(usage_df, now=timestamp_at(days=99)).first()
        )
        == (None,) * 3
    )


def test_median_latency_interpolates_between_middle_values(spark):
    base_entry = {
        "file_path": "f",
        "checksum": "c",
        "pipe_name": "P",
        "status": "LOADED",
    }
    entries = [
        base_entry | {"last_load_time": timestamp_at(days=1, seconds=s)}
        for s in (-3, 59.5, 60, 1000)
    ]
    listing_df = create_dataframe(
        spark, STAGE_LISTING_SCHEMA, [("f", 1, "c", timestamp_at(days=1))]
    )
    report_df = loads.compute_pipe_latency(
        create_dataframe(spark, LOAD_LEDGER_SCHEMA, entries), listing_df
    )
    assert tuple(report_df.first()) == ("P", date(2026, 1, 1), 4, 2, 59.75, 1000)


def test_coverage_finds_first_missing_month_at_any_position(spark):
    gaps = [1, 60, 61, 200, 360, None]
    rows = [
        {"point": str(gap), "month": month}
        for gap in gaps
        for month in [*range(362), 7]
        if month != gap
    ]
    coverage_df = quality.compute_projection_coverage(
        cashflows(spark, *rows), results(spark, {"point": "1"})
    )

    checked_columns = (
        "first_missing_month",
        "months_present",
        "repeated_rows",
        "out_of_range_rows",
    )
    assert values(coverage_df, *checked_columns) == [
        (None, 360, 1, 2),
        *((gap, 359, 1, 2) for gap in gaps[:-1]),
    ]
    assert values(coverage_df.filter("has_results"), "point") == ["1"]


def test_ranges_sharing_an_endpoint_count_as_overlapping(spark):
    ranges = {"a": (1, 3), "b": (3, 5), "c": (4, 4), "d": (6, 9)}
    endpoints = [(name, key) for name, keys in ranges.items() for key in keys]
    df = create_dataframe(spark, "name string, key int", endpoints)
    report_df = storage.compute_clustering_depth(df, ["key"], file=F.col("name"))
    assert values(report_df, "file", "overlapping_files", "depth") == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 1, 2),
        ("d", 0, 1),
    ]


def test_run_comparison_overwrites_previous_output(spark, tmp_path):
    runs = [{"run": "R1", "bel": 10}, {"run": "R3", "bel": 15, "csm": 1}]
    movements.write_run_comparison(results(spark, *runs), str(tmp_path))
    results_df = results(spark, *runs, {"run": "R2", "bel": 4})

    comparison_df = (
        movements.write_run_comparison(results_df, str(tmp_path))
        .read()
        .dropna(subset="computed_at")
    )

    assert values(
        comparison_df, "run_id_a", "run_id_b", "delta_csm", "delta_net_liability"
    ) == [
        ("R1", "R2", None, -6),
        ("R2", "R3", None, 12),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(monitoring.warehouse_credits_daily(spark, data_dir))
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )

    assert "StringStartsWith(service_name,ACTUARIAL)" in pushed_filters
    assert "GreaterThanOrEqual(start_time," in pushed_filters
    assert "bytes_inserted" not in plan


@pytest.mark.parametrize("buckets", [2, 1_000_000])
@pytest.mark.parametrize("key", [("a", "b", "n"), ("n", "a", "b")])
def test_duplicate_key_detection_is_exact_with_nulls_and_bucket_collisions(
    spark, monkeypatch, key, buckets
):
    monkeypatch.setattr(quality, "KEY_BUCKETS", buckets)
    boundary_values = (None, -(2**31), -1, 0, 1, 59, 60, 61, 2**31 - 1)
    rows = [
        (a, b, n, None)
        for a, b in (("x", None), (None, "x"), ("X", ""))
        for n in boundary_values
    ]
    rows += [("x", None, None, None), ("x", None, -1, ""), (None, "x", 2**31 - 1, None)]
    rows += [(None, None, None, value) for value in ("v", "v", "V")]
    df = create_dataframe(spark, "a string, b string, n int, value string", rows)

    duplicates_df = quality.find_duplicate_keys(df, key, df.columns)

    assert values(duplicates_df, "a", "b", "n", "row_count", "variants") == [
        (None, None, None, 3, 2),
        (None, "x", 2**31 - 1, 2, 1),
        ("x", None, None, 2, 1),
        ("x", None, -1, 2, 2),
    ]
    assert quality.find_duplicate_keys(df.limit(0), key, df.columns).isEmpty()


def test_only_duplicate_candidates_are_compared_in_full(spark):
    monthly_rows = [
        {"point": point, "month": month} for point in "AB" for month in range(1, 361)
    ]
    cashflows_df = cashflows(spark, *monthly_rows, {"point": "A", "month": 100})

    assert "LeftSemi" in get_physical_plan(
        quality.find_duplicate_keys(cashflows_df, CASHFLOW_KEY, CASHFLOWS_SCHEMA.names)
    )
    assert (
        quality._find_duplicate_candidates(cashflows_df, CASHFLOW_KEY).count()
        == quality.MONTHS_PER_MASK + 1
    )
