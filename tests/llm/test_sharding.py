"""Tests that multidimensional range sharding balances shard sizes in bytes, even with skewed data."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reservelake.llm import queries
from reservelake.llm.sharding import assign_shards, text_coordinate, write_shards
from tests.building import create_dataframe, get_physical_plan
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns

POINT_SCHEMA = "id long, x double, y double, bytes long, text string"
SHARD_COLUMN_ARGS = {"size": "bytes", "identity": "id", "group": "text"}


def shard_points(points_df, dimensions=None, **options):
    column_args = {param: F.col(column) for param, column in SHARD_COLUMN_ARGS.items()}
    return assign_shards(
        points_df, dimensions or [F.col("x"), F.col("y")], **column_args, **options
    )


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_have_disjoint_bounding_boxes_and_meet_target_size(spark, no_broadcast):
    rng = random.Random(0)
    rows = [
        (i, rng.random(), rng.gauss(0, 1e6), rng.randint(1, 19), str(i))
        for i in range(3000)
    ]
    total_bytes = sum(row[3] for row in rows)

    shards = group_by_shard(
        shard_points(
            create_dataframe(spark, POINT_SCHEMA, rows), target_bytes=total_bytes // 6
        )
    )

    assert list(shards) == list(range(7))
    assert all(
        abs(sum(row.bytes for row in shard_rows) - total_bytes / 7) <= 19
        for shard_rows in shards.values()
    )
    separating_axes = [
        [
            axis
            for axis in "xy"
            if max(row[axis] for row in left_rows)
            < min(row[axis] for row in right_rows)
        ]
        for left_rows, right_rows in combinations(shards.values(), 2)
    ]
    assert (
        all(separating_axes) and ["x"] in separating_axes and ["y"] in separating_axes
    )


def test_splits_skewed_group_and_colocates_small_groups(spark, tmp_path):
    rows = [
        (i, 0, 0, 10, "hot" if i < 1000 else f"group {i // 3}") for i in range(3000)
    ]
    points_df = create_dataframe(spark, POINT_SCHEMA, rows)
    dimensions = [text_coordinate(F.col("text"))]
    sharded_df = shard_points(points_df, dimensions, shards=4)

    shards = group_by_shard(sharded_df)

    assert all(abs(len(shard_rows) - 750) <= 3 for shard_rows in shards.values())
    texts_per_shard = [
        {row.text for row in shard_rows} for shard_rows in shards.values()
    ]
    assert set().union(*(a & b for a, b in combinations(texts_per_shard, 2))) == {"hot"}
    assert (
        group_by_shard(shard_points(points_df.repartition(5), dimensions, shards=4))
        == shards
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=200)
    files = (tmp_path / "shards/shard=1").glob("*.parquet")
    slots_per_file = sorted(pq.read_table(file)["slot"].to_pylist() for file in files)
    assert len(slots_per_file) == 4 and sum(slots_per_file, []) == list(
        range(len(shards[1]))
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [(None,), (1, math.nan, math.inf, 5, ""), (2, -0.0, -math.inf, -1)]
    rows.append((3, 1e308, 0, 10**12))
    points_df = with_clashing_columns(create_dataframe(spark, POINT_SCHEMA, rows * 2))

    sharded_rows = sum(group_by_shard(shard_points(points_df, shards=4)).values(), [])

    assert (
        len(sharded_rows) == 8
        and len({(row.id, row.shard) for row in sharded_rows}) == 4
    )
    assert_clashing_columns_preserved(sharded_rows)
    assert list(group_by_shard(shard_points(points_df, shards=1))) == [0]
    assert shard_points(points_df.limit(0), shards=16).isEmpty()


def test_shard_documents_balances_bytes_without_python_udfs(spark, data_dir):
    sharded_df = queries.shard_documents(spark, data_dir)
    row_sizes = [
        [row.size for row in shard_rows]
        for shard_rows in group_by_shard(sharded_df).values()
    ]
    assert list(map(sum, row_sizes)) == pytest.approx(
        [sum(map(sum, row_sizes)) / 16] * 16, abs=max(map(max, row_sizes))
    )
    assert "Python" not in get_physical_plan(sharded_df)
