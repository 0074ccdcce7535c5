"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservelake.functions.sql_text import identifier
from reservelake.operators.joins import SALTS_PER_PARTITION, can_broadcast
from reservelake.session import estimate_size_bytes, get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20
INPUT_COLUMN_PREFIX = "given_"


def json_literal(value: object, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row regardless of plan rewrites."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions, then add ``temp_columns``."""
    input_columns = {
        INPUT_COLUMN_PREFIX + name: F.col(identifier(name)) for name in df.columns
    }
    return df.select(_alias_columns(input_columns | temp_columns))


def restore_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Select the prefixed columns under their original names, followed by ``results``.

    A result column replaces any input column with the same name.
    """
    names = [
        name.removeprefix(INPUT_COLUMN_PREFIX)
        for name in df.columns
        if name.startswith(INPUT_COLUMN_PREFIX)
    ]
    retained_names = (name for name in names if name.lower() not in results)
    input_columns = {
        name: F.col(identifier(INPUT_COLUMN_PREFIX + name)) for name in retained_names
    }
    return df.select(_alias_columns(input_columns | results))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    prefixed_df = prefix_columns(df, fields=struct_col)
    field_names = prefixed_df.schema["fields"].dataType.names
    return restore_columns(
        prefixed_df, **{name: F.col("fields")[name] for name in field_names}
    )


def join_with_auto_broadcast(
    wide_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join to a materialized id table, broadcasting it when small to avoid shuffling the text."""
    if (
        estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        and lookup_df.count() <= MAX_BROADCAST_ROWS
    ):
        lookup_df = F.broadcast(lookup_df)
    return wide_df.join(lookup_df, on, how)


def salted_join(
    df: DataFrame, counts_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with one row per ``join_key``, salting skewed keys.

    The ``count`` column of ``counts_df`` holds each key's row count. A key gets one salt per
    bucket of rows, where a bucket is a fixed fraction of an average partition. When salting, only
    keys with multiple salts are broadcast, and their number is bounded regardless of data size.
    """
    if can_broadcast(counts_df):
        return df.join(F.broadcast(counts_df), join_key, how)
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = (
        total_rows // (SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    num_salts = F.ceil(F.col("count") / rows_per_salt)
    hot_keys_df = counts_df.filter(F.col("count") > rows_per_salt).select(
        join_key, num_salts.alias("salts")
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("salts", F.lit(1)))
    replicated_df = counts_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = (
        df.join(F.broadcast(hot_keys_df), join_key, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def with_rank(df: DataFrame, group_col: str, hash_col: str) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` per group, ordered by the 64-bit ``hash_col``.

    Each group is ranked in parallel over hash-range buckets, so only the bucket counts go through
    a single task. ``df`` is read twice and should be materialized.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed_df = df.withColumn("slice", F.shiftright(hash_col, 64 - bucket_bits))
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(group_col, "slice")
        .count()
        .select(group_col, "slice", offset.alias("rank"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(group_col, "slice").orderBy(hash_col))
        - 1
    )
    joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), [group_col, "slice"])
    return joined_df.withColumn("rank", F.col("rank") + local_rank).drop("slice")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
