"""Upsert by key for tables that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.times import timestamp_ntz_literal, utc_now

INSERT = "INSERT"
UPDATE = "UPDATE"
KEPT = "KEPT"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target``: update matching rows, insert new ones and keep the rest.

    Keys must be unique on both sides. ``last_action`` records the action applied to each row.
    ``target`` must have an ``updated_at`` column, which is refreshed for inserted and updated rows.
    """
    value_cols = [name for name in source.columns if name not in keys]
    join_key = F.struct(*keys).alias("key")
    existing = target.select(join_key, F.struct(*value_cols, "updated_at").alias("old"))
    incoming = source.select(
        join_key,
        F.struct(
            *value_cols, timestamp_ntz_literal(utc_now()).alias("updated_at")
        ).alias("new"),
    )
    action = (
        F.when(F.isnull("new"), KEPT).when(F.isnull("old"), INSERT).otherwise(UPDATE)
    )
    return (
        existing.join(incoming, "key", "full")
        .select(
            "key", F.coalesce("new", "old").alias("row"), action.alias("last_action")
        )
        .select("key.*", "row.*", "last_action")
    )
