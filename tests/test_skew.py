"""Tests that skew-aware operators match their built-in equivalents and distribute hot keys."""

import pytest
from pyspark.sql import functions as F

from reservelake.operators.joins import MAX_FILTER_VALUES, join_lookup, filter_by_keys
from reservelake.operators.ordered import (
    flag_first_row,
    assign_range_bucket,
    with_previous_row,
    with_running_totals,
)
from tests.building import create_dataframe, get_physical_plan, values
from tests.comparing import assert_same_rows

NUM_ROWS = 3000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which 90% of rows have key 0 and some have a null key."""
    return spark.range(0, NUM_ROWS, 1, 40).selectExpr(
        "CASE WHEN id % 10 > 0 THEN 0 WHEN id % 70 > 0 THEN id % 7 END AS key",
        "format_string('%05d', id * 7919 % 10007) AS place",
        "id % 11 - 3 AS amount",
    )


@pytest.fixture
def fixed_partitions(configure, no_broadcast):
    configure("spark.sql.adaptive.enabled", "false")


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition of ``df``."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, no_broadcast, how):
    lookup_df = create_dataframe(
        spark, "key bigint, floor int", [(0, 2), (0, 5), (0, 5), (3, 0), (None, 0)]
    )
    condition = F.expr("amount > floor")
    joined_df = join_lookup(
        facts, lookup_df, ["key"], how, spread_by=["place"], condition=condition
    )
    expected_df = facts.join(
        lookup_df.toDF("other", "floor"), F.expr("key = other") & condition, how
    )

    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, expected_df)


def test_small_lookup_is_broadcast(spark, facts):
    lookup_df = create_dataframe(spark, "key bigint", [(0,)])
    plan = get_physical_plan(
        join_lookup(facts, lookup_df, ["key"], "left", spread_by=["place"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_hot_join_key_is_distributed_across_partitions(spark, facts, fixed_partitions):
    lookup_df = create_dataframe(spark, "key bigint, name string", [(0, "hot")])
    assert max_partition_fraction(facts.join(lookup_df, "key", "left")) >= 0.9
    assert (
        max_partition_fraction(
            join_lookup(facts, lookup_df, ["key"], "left", spread_by=["place"])
        )
        < 0.35
    )


def test_salting_scales_with_shuffle_partitions(
    spark, facts, fixed_partitions, configure
):
    configure("spark.sql.shuffle.partitions", "100")
    lookup_df = create_dataframe(spark, "key bigint, name string", [(0, "hot")])
    assert (
        max_partition_fraction(
            join_lookup(facts, lookup_df, ["key"], "left", spread_by=["place"])
        )
        < 0.05
    )


@pytest.mark.parametrize("wanted", [0, 3, MAX_FILTER_VALUES + 1])
def test_filter_by_keys_handles_small_and_large_key_sets(spark, facts, wanted):
    filtered_df = filter_by_keys(facts, spark.range(wanted).toDF("key"), "key")
    assert ("Join" in get_physical_plan(filtered_df)) == (wanted > MAX_FILTER_VALUES)
    assert_same_rows(filtered_df, facts.filter(F.col("key") < wanted))


def test_running_totals_match_window_sum(facts, fixed_partitions):
    bucket = assign_range_bucket(facts, "place")
    totals_df = with_running_totals(
        facts, ["key"], "place", bucket, {"sum": F.col("amount")}
    )
    expected_df = facts.selectExpr(
        "*",
        "sum(amount) OVER (PARTITION BY key ORDER BY place) AS sum",
        "sum(amount) OVER (PARTITION BY key) AS sum_overall",
    )

    assert_same_rows(totals_df, expected_df)
    assert max_partition_fraction(totals_df) < 0.35


def test_previous_row_matches_window_lag(facts, fixed_partitions):
    lagged_df = with_previous_row(
        facts, ["key"], "place", assign_range_bucket(facts, "place")
    )
    lag_expr = F.expr(
        "lag(struct(place, amount)) OVER (PARTITION BY key ORDER BY place)"
    )

    assert_same_rows(lagged_df, facts.withColumn("previous", lag_expr))
    assert max_partition_fraction(lagged_df) < 0.35


def test_flags_exactly_one_first_row_per_key_despite_ties(facts, fixed_partitions):
    flagged_df = flag_first_row(facts, ["key"], "amount", "is_first")
    min_amounts_df = facts.groupBy("key").agg(F.min("amount").alias("amount"))

    assert values(flagged_df.filter("is_first"), "key", "amount") == values(
        min_amounts_df, "key", "amount"
    )
    assert flagged_df.count() == NUM_ROWS
    assert max_partition_fraction(flagged_df) < 0.35


def test_range_bucketing_handles_empty_input(facts):
    empty_df = facts.limit(0)
    assert with_previous_row(
        empty_df, ["key"], "place", assign_range_bucket(empty_df, "place")
    ).isEmpty()
