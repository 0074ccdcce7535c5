"""Tests for enrichment, late-arriving metadata, the cohort summary and deduplication."""

from decimal import Decimal

import pytest

from reservelake.operators.deduplication import get_latest_results
from reservelake.operators.enrichment import (
    ENRICHED_COLUMNS,
    append_new_results,
    enrich,
    backfill_late_metadata,
)
from reservelake.operators.summary import SUMMARY_COLUMNS, summarize, summarize_results
from reservelake.sources.filesystem import FileSystem
from reservelake.sources.tables import Table
from tests.building import (
    SimulatedStop,
    timestamp_at,
    metadata,
    get_physical_plan,
    results,
    stop,
    values,
)
from tests.comparing import assert_same_rows


def build_cohort_summary(spark, **margins_by_cohort):
    """Build a summary from one result per cohort and margin, each with a present value of 100."""
    rows = [
        {"cohort": cohort, "csm": margin, "pv": 100}
        for cohort, cohort_margins in margins_by_cohort.items()
        for margin in cohort_margins
    ]
    return summarize_results(results(spark, *rows), metadata(spark))


def test_enrich_joins_all_matching_metadata_unless_point_in_time(spark):
    results_df = results(
        spark, {"run": "R1", "loaded_at": timestamp_at(days=1)}, {"run": "r1"}
    )
    metadata_df = metadata(
        spark,
        {"status": "RUNNING", "loaded_at": timestamp_at(days=1)},
        {"status": "FAILED", "loaded_at": timestamp_at(days=1, microseconds=1)},
    )
    all_matches = values(enrich(results_df, metadata_df), "run", "run_status")
    point_in_time_matches = values(
        enrich(results_df, metadata_df, point_in_time=True), "run", "run_status"
    )

    assert all_matches == [("R1", "FAILED"), ("R1", "RUNNING"), ("r1", None)]
    assert point_in_time_matches == [("R1", "RUNNING"), ("r1", None)]


def test_appends_only_new_raw_rows(spark, lake, raw_results):
    silver = lake.enriched
    metadata_df = metadata(spark, {})
    raw_results.add(results(spark, {"point": "old"}))
    for _ in range(2):
        append_new_results(raw_results, metadata_df, silver)
    assert silver.last_commit() == 0

    raw_results.add(results(spark, {"point": "new", "loaded_at": timestamp_at(days=1)}))
    append_new_results(raw_results, metadata_df, silver)

    assert values(silver.read().dropna(subset="processed_at"), "point") == [
        "new",
        "old",
    ]
    assert "Exchange" not in get_physical_plan(silver.read())


@pytest.mark.parametrize("is_own_table", [False, True])
def test_enriches_new_rows_with_equal_or_earlier_load_time(
    spark, lake, raw_results, is_own_table
):
    managed_table = Table(spark, lake.path("raw", "own"), raw_results.schema)
    source = managed_table if is_own_table else raw_results
    append = source.write if is_own_table else source.add
    for days, expected_count in ((2, 5), (2, 10), (1, 15)):
        append(results(spark, *[{"loaded_at": timestamp_at(days=days)}] * 5))
        for _ in range(2):
            append_new_results(source, metadata(spark), lake.enriched)
        assert lake.enriched.read().count() == expected_count


def test_backfill_updates_only_late_runs_and_matches_full_recompute(spark, lake):
    silver, gold = lake.enriched, lake.summary
    results_df = results(
        spark, *({"run": run, "bel": 5} for run in ("on time", "late", "late", "twice"))
    )
    metadata_df = metadata(
        spark,
        {"run": "on time"},
        {"run": "twice", "status": "RUNNING"},
        *(
            {"run": run, "loaded_at": timestamp_at(days=1)}
            for run in ("late", "late", "twice")
        ),
    )
    silver.write(enrich(results_df, metadata_df, point_in_time=True))
    gold.follow(silver)

    backfilled_df = backfill_late_metadata(silver, metadata_df)
    assert values(backfilled_df, "run", "was_unmatched") == [("late", True)] * 4 + [
        ("twice", False)
    ]
    assert (
        backfill_late_metadata(silver, metadata_df).isEmpty()
        and silver.last_commit() == 1
    )

    metadata_df = metadata_df.union(
        metadata(spark, {"run": "late", "loaded_at": timestamp_at(days=2)})
    )
    assert (
        values(backfill_late_metadata(silver, metadata_df), "run", "was_unmatched")
        == [("late", False)] * 2
    )
    gold.follow(silver)
    assert_same_rows(
        silver.read().select(*ENRICHED_COLUMNS), enrich(results_df, metadata_df)
    )
    assert_same_rows(
        gold.read().select(*SUMMARY_COLUMNS), summarize(enrich(results_df, metadata_df))
    )


def test_load_split_across_backfills_updates_each_row_once(spark, lake):
    metadata_df = metadata(
        spark, {"status": "RUNNING"}, {"loaded_at": timestamp_at(days=1)}
    )
    for point in ("P1", "P2"):
        lake.enriched.write(
            enrich(results(spark, {"point": point}), metadata_df, point_in_time=True)
        )
        assert values(
            backfill_late_metadata(lake.enriched, metadata_df), "point", "run_status"
        ) == [(point, "COMPLETED")]


def test_merge_upserts_and_preserves_unmatched_target_rows(spark, lake, monkeypatch):
    gold = lake.summary
    gold.merge(build_cohort_summary(spark, kept=[1], changed=[2]))
    source_df = build_cohort_summary(spark, changed=[None], new=[4])

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(FileSystem, "rename", stop)
        gold.merge(source_df)
    assert values(gold.read(), "total_csm") == [1, 2]

    gold.merge(source_df)
    merged_df = gold.read()
    assert values(merged_df, "cohort", "total_csm", "last_action") == [
        ("changed", None, "UPDATE"),
        ("kept", 1, "KEPT"),
        ("new", 4, "INSERT"),
    ]
    updated_at = dict(values(merged_df, "cohort", "updated_at"))
    assert updated_at["kept"] < updated_at["changed"] == updated_at["new"]

    gold.merge(source_df)
    assert_same_rows(gold.read().select(*SUMMARY_COLUMNS), merged_df)


def test_add_increment_is_idempotent_and_handles_averages_and_nulls(spark, lake):
    gold = lake.summary
    gold.add_increment(
        build_cohort_summary(spark, both=[10, 20, None], nulls=[None], old=[50]),
        "first",
    )
    for _ in range(2):
        gold.add_increment(
            build_cohort_summary(spark, both=[60], nulls=[None], new=[25]), "second"
        )

    checked_columns = (
        "cohort",
        "model_point_count",
        "total_csm",
        "avg_csm_ratio",
        "last_action",
    )
    assert values(gold.read(), *checked_columns) == [
        ("both", 4, 90, pytest.approx(0.3), "UPDATE"),
        ("new", 1, 25, 0.25, "INSERT"),
        ("nulls", 2, None, None, "UPDATE"),
        ("old", 1, 50, 0.5, "KEPT"),
    ]


def test_rounded_mean_averages_rounded_ratios_and_rounds_half_away_from_zero(spark):
    margins = ["-0.05", "-0.04", "10000000"]
    results_df = results(spark, *({"csm": margin, "pv": 1000} for margin in margins))
    summary_df = summarize_results(results_df, metadata(spark, {}, {}), rounded=True)
    assert values(summary_df, "model_point_count", "avg_csm_ratio") == [
        (6, Decimal("-0.0001"))
    ]


def test_deduplication_keeps_latest_record_and_is_idempotent(spark):
    results_df = results(
        spark,
        {"point": "restated", "bel": 9, "ra": 1},
        {"point": "restated", "bel": 2, "loaded_at": timestamp_at(days=1)},
        *({"point": "tied", "bel": bel} for bel in (None, -3, -3)),
    )
    deduplicated_df = get_latest_results(results_df)

    assert values(deduplicated_df, "point", "bel", "ra", "copies") == [
        ("restated", 2, None, 2),
        ("tied", -3, None, 3),
    ]
    assert_same_rows(
        get_latest_results(deduplicated_df).drop("copies"), deduplicated_df
    )
