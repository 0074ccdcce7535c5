"""Partition a table into equally sized shards of similar rows using a k-d tree over its metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reservelake.llm.frames import (
    prefix_columns,
    json_literal,
    let,
    restore_columns,
    with_rank,
)
from reservelake.session import materialize

BINS = 2048
# Sort key fields for ordering rows along a dimension, in order of precedence.
KEY_PARTS = ("value", "group", "member")
KEY_TYPE = "struct<value:double,group:double,member:double>"
CUTS_TYPE = f"array<array<struct<dimension:int,key:{KEY_TYPE},key_goes_right:boolean,right:int>>>"
SEARCHES_TYPE = (
    f"array<struct<dimension:int,low:{KEY_TYPE},high:{KEY_TYPE},wanted:double>>"
)
MAX_COORDINATE = 1e150


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    *,
    size: Column,
    identity: Column,
    group: Column | None = None,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position in its shuffled shard), both zero-based.

    Creates ``shards`` shards or, by default, enough to limit each one's total ``size`` to about
    ``target_bytes``. Each tree node is split along the dimension with the largest standard
    deviation relative to that of all rows. The split point is the exact size-weighted median or,
    for a node with an odd number of shards, the nearest quantile that keeps them equal in size.

    Dimensions must be numeric; use ``text_coordinate`` to encode a categorical column. Rows with
    the same ``group`` and coordinates share a shard, unless they fall on a split point and their
    total size exceeds both the largest row and ``tolerance`` times the shard size. They are then
    split by ``identity``, so that no group skews the shards.

    Null or NaN coordinates and null or negative sizes are treated as 0. Rows with identical
    coordinates, group and identity are never split. With too few rows, some shards stay empty.
    ``df`` is materialized once; the median searches read only its coordinates and shuffle only
    histograms.
    """
    points = prefix_columns(
        df,
        coordinates=F.array(*map(_clamp_coordinate, dimensions)),
        weight=F.greatest(size.cast("long"), F.lit(0)),
        group=_hash_value(identity if group is None else group),
        member=_hash_value(identity),
    )
    points = materialize(points, "shard-points")
    total_weight, max_row_weight = (
        points.selectExpr("sum(weight)", "max(weight)").fillna(0).first()
    )
    shards = (
        max(1, math.ceil(total_weight / target_bytes)) if shards is None else shards
    )
    if shards < 1 or not dimensions:
        raise ValueError("Sharding needs at least one shard and one dimension")
    max_group_weight = max(max_row_weight, tolerance * total_weight / shards)
    levels = _build_partition_tree(points, len(dimensions), shards, max_group_weight)
    assigned = points.withColumns(
        {"shard": _route_to_node(levels), "draw": F.xxhash64("member", "group")}
    )
    return restore_columns(
        with_rank(assigned, "shard", "draw"), shard=F.col("shard"), slot=F.col("rank")
    )


def text_coordinate(text: Column) -> Column:
    """Encode a string, such as a language or source, as a number ordered by its first six bytes."""
    return F.conv(F.rpad(F.hex(F.substring(text, 1, 6)), 12, "0"), 16, 10).cast(
        "double"
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet directory per shard, with consecutive slots in order in each file."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


@dataclass
class _MedianSearch:
    """The key range containing a node's median, and how much of its weight goes to the left child."""

    dimension: int
    low: dict[str, float]
    high: dict[str, float]
    weight: int
    wanted: float
    right: int

    def narrow_to(self, median_bin: Row) -> None:
        self.low, self.high = median_bin.low.asDict(), median_bin.high.asDict()
        self.weight = median_bin.weight
        self.wanted -= median_bin.before

    def is_over(self, max_group_weight: float) -> bool:
        is_single_group = all(
            self.low[part] == self.high[part] for part in ("value", "group")
        )
        return (
            self.low == self.high or is_single_group and self.weight <= max_group_weight
        )

    def cut(self) -> dict:
        goes_right = self.wanted < self.weight / 2
        return {
            "dimension": self.dimension,
            "key": self.low if goes_right else self.high,
            "key_goes_right": goes_right,
            "right": self.right,
        }


def _build_partition_tree(
    points: DataFrame, num_dimensions: int, shards: int, max_group_weight: float
) -> list[list]:
    """Return each tree level's splits, indexed by node. A node's id is that of its first shard."""
    levels, shard_counts, global_stddevs = [], {0: shards}, None
    while shard_counts:
        assigned = points.withColumn("node", _route_to_node(levels))
        searches = {}
        for node, weight, extents in _collect_node_extents(assigned, num_dimensions):
            global_stddevs = global_stddevs or [
                extent.spread or 1.0 for extent in extents
            ]
            if node in shard_counts:
                searches[node] = _init_median_search(
                    node, shard_counts[node], weight, extents, global_stddevs
                )
        while active_searches := {
            n: s for n, s in searches.items() if not s.is_over(max_group_weight)
        }:
            for median_bin in _find_median_bins(assigned, active_searches, shards):
                active_searches[median_bin.node].narrow_to(median_bin)
        levels.append(
            [searches[n].cut() if n in searches else None for n in range(shards)]
        )
        child_shard_counts = {
            node: search.right - node for node, search in searches.items()
        }
        child_shard_counts |= {
            s.right: node + shard_counts[node] - s.right for node, s in searches.items()
        }
        shard_counts = {
            node: count for node, count in child_shard_counts.items() if count > 1
        }
    return levels


def _collect_node_extents(assigned: DataFrame, num_dimensions: int) -> list[Row]:
    def compute_extent(value: Column) -> Column:
        stddev = F.stddev_pop(value).alias("spread")
        return F.struct(F.min(value).alias("low"), F.max(value).alias("high"), stddev)

    extents = F.array(
        *(
            compute_extent(F.col("coordinates")[index])
            for index in range(num_dimensions)
        )
    )
    return assigned.groupBy("node").agg(F.sum("weight"), extents).collect()


def _init_median_search(
    node: int,
    shard_count: int,
    weight: int,
    extents: list[Row],
    global_stddevs: list[float],
) -> _MedianSearch:
    # Round so that ties don't depend on floating-point summation order.
    spreads = [
        round(extent.spread / stddev, 6)
        for extent, stddev in zip(extents, global_stddevs)
    ]
    split_dimension = spreads.index(max(spreads))
    low = dict(zip(KEY_PARTS, (extents[split_dimension].low, 0.0, 0.0)))
    high = dict(zip(KEY_PARTS, (extents[split_dimension].high, 2.0**52, 2.0**52)))
    left_shards = shard_count // 2
    return _MedianSearch(
        split_dimension,
        low,
        high,
        weight,
        weight * left_shards / shard_count,
        node + left_shards,
    )


def _find_median_bins(
    assigned: DataFrame, active_searches: dict[int, _MedianSearch], shards: int
) -> list[Row]:
    """Bin each search range on its first non-constant key field and return the median's bin."""
    searches_by_node = [
        vars(active_searches[node]) if node in active_searches else None
        for node in range(shards)
    ]
    df = assigned.withColumn(
        "search", json_literal(searches_by_node, SEARCHES_TYPE)[F.col("node")]
    )
    df = df.withColumn("value", F.col("coordinates")[F.col("search.dimension")])
    fractions = []
    for part in KEY_PARTS:
        low = F.col(f"search.low.{part}")
        high = F.col(f"search.high.{part}")
        df = df.filter(F.col(part).between(low, high))
        fractions.append(F.try_divide(F.col(part) - low, high - low))
    bin_number = F.floor(F.coalesce(*fractions) * BINS).alias("bin")
    bins = df.groupBy("node", "search.wanted", bin_number).agg(
        F.sum("weight").alias("weight"),
        F.struct(*(F.min(part).alias(part) for part in KEY_PARTS)).alias("low"),
        F.struct(*(F.max(part).alias(part) for part in KEY_PARTS)).alias("high"),
    )
    bin_window = Window.partitionBy("node").orderBy("bin")
    return (
        bins.withColumn("before", F.sum("weight").over(bin_window) - F.col("weight"))
        .filter("before + weight >= wanted")
        .withColumn("place", F.row_number().over(bin_window))
        .filter("place = 1")
        .collect()
    )


def _route_to_node(levels: list[list]) -> Column:
    """Return the node that a point reaches after traversing the given tree levels."""

    def select_child(node: Column, split: Column) -> Column:
        key = F.struct(
            F.col("coordinates")[split["dimension"]].alias("value"), "group", "member"
        )
        goes_right = (key > split["key"]) | split["key_goes_right"] & (
            key == split["key"]
        )
        return F.when(goes_right, split["right"]).otherwise(node)

    def descend_level(node: Column, splits: Column) -> Column:
        return let(splits[node], lambda split: select_child(node, split))

    leaf_node = F.aggregate(json_literal(levels, CUTS_TYPE), F.lit(0), descend_level)
    # A generator blocks filter pushdown, which would otherwise repeat the traversal in each filter.
    return F.explode(F.array(leaf_node))


def _clamp_coordinate(dimension: Column) -> Column:
    value = F.coalesce(F.nanvl(dimension.cast("double"), F.lit(0.0)), F.lit(0.0)) + 0.0
    return F.least(F.greatest(value, F.lit(-MAX_COORDINATE)), F.lit(MAX_COORDINATE))


def _hash_value(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 12).cast("double")
