"""Tests that commits are atomic, steps are idempotent and views reflect the latest table state."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from reservelake.publishing.views import publish_view
from reservelake.schemas import COUNT, TEXT, columns
from reservelake.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_area,
    make_scratch_path,
)
from reservelake.sources.change_stream import ChangeStream
from reservelake.sources.tables import ROWS, RevisableTable, SnapshotTable, Table
from tests.building import (
    SimulatedStop,
    timestamp_at,
    create_dataframe,
    get_physical_plan,
    results,
    stop,
    values,
)

SCHEMA = columns(key=TEXT, value=COUNT)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a table's {odd} [name]")


def create_key_value_df(spark, **pairs):
    return create_dataframe(spark, SCHEMA, list(pairs.items()))


def test_commits_append_and_preserve_snapshot_isolation(spark, path):
    table = Table(spark, path, SCHEMA)
    assert table.is_new() and table.read().isEmpty()
    table.write(create_key_value_df(spark, a=1))
    snapshot_df = table.read()
    Table(spark, path, SCHEMA).write(create_key_value_df(spark, b=2))
    table.write(create_key_value_df(spark, c=3))

    assert values(snapshot_df, "value") == [1]
    assert values(table.read(), "value") == [1, 2, 3]


def test_opening_table_with_mismatched_schema_raises(spark, path):
    Table(spark, path, SCHEMA)
    with pytest.raises(ValueError, match="was not created as"):
        Table(spark, path, columns(key=TEXT, value=TEXT))


def test_writes_are_idempotent_per_step(spark, path):
    table = Table(spark, path, SCHEMA)
    for step, value in (
        ("batch/1", 1),
        ("batch/10", 2),
        ("batch/1", 3),
        ("batch/*", 4),
    ):
        table.write(create_key_value_df(spark, a=value), step)
    assert values(table.read(), "value") == [1, 2, 4]


def test_aborted_commit_rolls_back_without_orphan_files(spark, path):
    table = SnapshotTable(spark, path, SCHEMA)
    table.write(create_key_value_df(spark, a=1))
    with pytest.raises(SimulatedStop), table.committing("next") as pending_commit:
        pending_commit.write(create_key_value_df(spark, a=2))
        assert values(table.read(), "value") == [1]
        stop()

    assert values(table.read(), "value") == [1]
    assert not table.has_step("next")
    assert sorted(os.listdir(path)) == ["commit_no=-1", "commit_no=0"]


def test_concurrent_write_conflict_fails_later_commit(spark, path):
    table = Table(spark, path, SCHEMA)
    with pytest.raises(FileExistsError), table.committing() as pending_commit:
        pending_commit.write(create_key_value_df(spark, a=1))
        Table(spark, path, SCHEMA).write(create_key_value_df(spark, b=2))
    assert values(table.read(), "key") == ["b"]


def test_snapshot_view_returns_latest_version_even_if_empty(spark, path):
    table = SnapshotTable(spark, path, SCHEMA)
    assert publish_view(table, ["value"], "newest_values").isEmpty()
    for snapshot in ({"a": 1}, {"a": 2, "b": 3}, {}):
        table.write(create_key_value_df(spark, **snapshot))
        assert values(spark.table("newest_values"), "value") == list(snapshot.values())
    assert values(table.read_part(ROWS, commit=0), "value") == [1]


def test_snapshot_view_does_not_scan_old_versions(spark, path):
    table = SnapshotTable(spark, path, SCHEMA)
    publish_view(table, ["value"], "kept_current")
    for version in range(100):
        with table.committing():
            pass
        if version == 18:
            publish_view(
                SnapshotTable(spark, path, SCHEMA), ["value"], "published_elsewhere"
            )
        if version in (3, 18, 19, 99):
            table.write(create_key_value_df(spark, a=version))
            assert version == 3 or values(
                spark.table("published_elsewhere"), "value"
            ) == [version]

    view_df = spark.table("kept_current")
    assert values(view_df, "value") == [99]
    assert {file.split("/")[-3] for file in view_df.inputFiles()} == {
        "commit_no=-1",
        "commit_no=103",
    }


def test_revision_supersedes_only_earlier_rows_with_matching_keys(spark, path):
    table = RevisableTable(spark, path, SCHEMA, "key")
    publish_view(table, SCHEMA.names, "revised")
    table.write(create_key_value_df(spark, a=1, b=2))
    assert "Join" not in get_physical_plan(table.read())
    with table.committing() as pending_commit:
        pending_commit.write(create_key_value_df(spark, a=3))
        table.supersede(pending_commit, pending_commit.read())
    table.write(create_key_value_df(spark, a=4))

    for current_df in (table.read(), spark.table("revised")):
        assert "SortMergeJoin" not in get_physical_plan(current_df)
        assert values(current_df, "key", "value") == [("a", 3), ("a", 4), ("b", 2)]


def test_change_stream_offset_advances_only_after_successful_consume(
    spark, path, raw_results
):
    consumer = Table(spark, path, raw_results.schema)
    stream = ChangeStream(
        "NEW_RESULTS", raw_results, consumer, start=timestamp_at(days=1)
    )
    raw_results.add(
        results(
            spark,
            *({"run": f"R{n}", "loaded_at": timestamp_at(days=n)} for n in range(3)),
        )
    )

    for _ in range(2):
        assert tuple(stream.backlog().first()) == (
            "NEW_RESULTS",
            True,
            2,
            2,
            timestamp_at(days=1),
        )
    with pytest.raises(SimulatedStop):
        stream.consume(stop)
    assert stream.has_data()

    stream.consume(lambda batch_df: batch_df)
    assert tuple(stream.backlog().first()) == ("NEW_RESULTS", False, 0, 0, None)
    stream.consume(stop)

    raw_results.add(
        results(spark, {"run": "R3", "loaded_at": timestamp_at(days=2, microseconds=1)})
    )
    stream.consume(lambda batch_df: batch_df)
    assert values(consumer.read(), "run") == ["R1", "R2", "R3"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri()
    files = materialize(create_key_value_df(spark, a=1), "copy").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_area_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_df = materialize(create_key_value_df(spark, a=1), "earlier")
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_area(spark) as materialize_result:
        result_df = materialize_result(
            materialize(existing_df, "step").union(existing_df), "result"
        )
    assert values(result_df, "value") == [1, 1] and existing_df.count() == 1
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["result"]


def test_cluster_without_shared_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "copy")
