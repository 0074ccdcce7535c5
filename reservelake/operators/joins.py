"""Skew-resistant joins using broadcasting and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.session import (
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    get_conf_bytes,
)

SALTS_PER_PARTITION = 4
MAX_FILTER_VALUES = 100


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(df) <= threshold


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join a fact table to a much smaller lookup on ``join_keys`` and an optional ``condition``.

    A lookup within the broadcast threshold is broadcast to avoid shuffling the facts. A larger one
    is shuffled. If keys may be skewed, pass columns that distinguish rows within a key as
    ``spread_by``: each hot key is then salted in proportion to its share of the facts, and only
    the lookup rows for hot keys are replicated.
    """
    if can_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif spread_by:
        hot_keys = _find_hot_keys(facts, join_keys)
        facts = _add_salt(
            facts, join_keys, hot_keys, F.pmod(F.xxhash64(*spread_by), "_salts")
        )
        lookup = _add_salt(
            lookup, join_keys, hot_keys, F.expr("explode(sequence(0, _salts - 1))")
        )
        join_keys = [*join_keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined = facts.join(lookup.withColumnsRenamed(aliases), join_conditions, how)
    return joined.drop("_salt", *aliases.values())


def filter_by_keys(
    facts: DataFrame, lookup: DataFrame, key: str, *, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the facts whose ``key`` occurs in ``lookup``.

    A short list of keys becomes an IN filter, so predicate pushdown can skip non-matching row
    groups. A longer list uses a semi join.
    """
    key_values = [row[0] for row in lookup.select(key).take(MAX_FILTER_VALUES + 1)]
    if len(key_values) <= MAX_FILTER_VALUES:
        return facts.filter(F.col(key).isin(key_values))
    return join_lookup(
        facts, lookup.select(key), [key], "left_semi", spread_by=spread_by
    )


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys and their salt counts (``_salts``), scanning only the key columns.

    Each hot key has more than one salt's share of the rows, so the result is bounded by the total
    number of salts regardless of data size.
    """
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    key_counts = facts.groupBy(*keys).count()
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        F.struct(*keys), F.ceil(row_fraction * total_salts)
    ).toDF("_hot_key", "_salts")
    return materialize(salt_counts.filter("_salts > 1"), "hot-keys")


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    return (
        df.join(F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left")
        .fillna(1, subset="_salts")
        .select(*df.columns, salt.alias("_salt"))
    )
