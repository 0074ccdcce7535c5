"""Skew-resistant window operations: running aggregates, lag and first-row flags.

A plain window sorts each group in one task. Here each group is split into sub-partitions, usually
by a *bucket*: an expression that is non-decreasing in the sort order. Windows run within
sub-partitions, and only one or two rows from each are needed to combine the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservelake.session import get_shuffle_partitions

MIN_BUCKETS = 64
MAX_BUCKETS = 8192


def assign_range_bucket(df: DataFrame, column: str) -> Column:
    """Return a range bucket for a sortable column: the number of sampled bounds <= each value.

    The bounds are the values with the smallest hashes, so the sample is limited in size and
    deterministic. It only affects partitioning, never the results.
    """
    sample_size = min(
        max(4 * get_shuffle_partitions(df.sparkSession), MIN_BUCKETS), MAX_BUCKETS
    )
    sample = df.select(column).distinct().orderBy(F.xxhash64(column)).limit(sample_size)
    # JSON encodes values of any type as one literal, which is constant-folded into an array.
    bounds_json = sample.agg(F.to_json(F.collect_list(column))).first()[0]
    array_type = f"array<{df.schema[column].dataType.simpleString()}>"
    bounds = F.sort_array(F.from_json(F.lit(bounds_json), array_type))

    def advance_search(position: Column, step: Column) -> Column:
        should_advance = F.get(bounds, position + step - 1) <= F.col(column)
        return F.when(should_advance, position + step).otherwise(position)

    binary_search_steps = F.lit(
        [2**power for power in reversed(range(sample_size.bit_length()))]
    )
    return F.aggregate(binary_search_steps, F.lit(0), advance_search)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running total per group for each of ``measures``, including the current row.

    ``<name>_overall`` holds the group total. ``order_col`` must be unique within a group, and the
    summed values must not be null.
    """
    bucketed = df.withColumns(
        {"_slice": F.struct(*keys, bucket.alias("_bucket")), **measures}
    )
    bucket_totals = bucketed.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    running_window = group_window.orderBy("_slice._bucket")
    bucket_offsets = bucket_totals.select(
        "_slice",
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in measures),
    )
    bucket_window = Window.partitionBy("_slice").orderBy(order_col)
    return (
        bucketed.join(bucket_offsets, "_slice")
        .withColumns(
            {
                name: F.col(f"_{name}") + F.sum(name).over(bucket_window)
                for name in measures
            }
        )
        .drop("_slice", *(f"_{name}" for name in measures))
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column
) -> DataFrame:
    """Add ``previous``: the group's preceding row as a struct, null for its first row.

    ``order_col`` must be unique within a group.
    """
    row = F.struct(
        order_col, *(name for name in df.columns if name not in (*keys, order_col))
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    bucketed = df.withColumn("_bucket", bucket).withColumns(
        {
            "previous": F.lag(row).over(bucket_window),
            "_next": F.lead(F.lit(True)).over(bucket_window),
        }
    )
    # Move each bucket's first and last rows to a shared null bucket to lag across boundaries.
    is_interior = F.expr("previous IS NOT NULL AND _next IS NOT NULL")
    return (
        bucketed.withColumn("_bucket", F.when(is_interior, F.col("_bucket")))
        .withColumn("previous", F.coalesce("previous", F.lag(row).over(bucket_window)))
        .drop("_bucket", "_next")
    )


def with_reverse_running_min(
    df: DataFrame, order_col: str, value_col: str, bucket: Column
) -> DataFrame:
    """Replace ``value_col`` with its minimum over the current and later rows by ``order_col``."""
    bucketed = df.withColumn("_bucket", bucket)
    later_buckets_window = Window.orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_mins = bucketed.groupBy("_bucket").agg(F.min(value_col).alias(value_col))
    later_mins = bucket_mins.select(
        "_bucket", F.min(value_col).over(later_buckets_window).alias("_later")
    )
    local_min = F.min(value_col).over(
        Window.partitionBy("_bucket").orderBy(F.desc(order_col))
    )
    with_min = bucketed.join(later_mins, "_bucket").withColumn(
        value_col, F.least(local_min, "_later")
    )
    return with_min.select(*df.columns)


def flag_first_row(
    df: DataFrame, keys: Sequence[str], order_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for each group's first row by ``order_col`` (exactly one on ties)."""
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(order_col)) == 1
    )
    return (
        df.withColumn("_slice", F.spark_partition_id())
        .withColumn("_slice", F.when(~is_first, F.col("_slice")))
        .withColumn(flag_col, is_first & F.isnull("_slice"))
        .drop("_slice")
    )
