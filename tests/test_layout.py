"""Tests that clustering, compaction and rechunking change the file layout but not the data."""

import gzip
import math
import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from reservelake.layout import compaction
from reservelake.layout.clustering import SORT_KEYS, cluster_table
from reservelake.layout.file_size import FileSizeRange
from reservelake.layout.rechunking import rechunk_files
from reservelake.loading import feeds
from reservelake.queries import files
from reservelake.queries.inputs import read_table
from reservelake.reports.storage import compute_clustering_depth
from reservelake.schemas import CASHFLOWS_RAW, RESULTS_RAW
from reservelake.session import estimate_size_bytes, materialize
from tests.building import StageFolder, cashflows, values
from tests.comparing import assert_same_rows

SMALL_FILE_SIZE_RANGE = FileSizeRange(20_000, 50_000)


def assert_file_ranges_do_not_overlap(df, sort_keys):
    key = F.struct(*sort_keys)
    file_ranges_df = df.groupBy("file_name").agg(
        F.min(key).alias("least"), F.max(key).alias("most")
    )
    ranges = values(file_ranges_df, "least", "most")
    assert len(ranges) > 1
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def assert_files_are_sorted(table_dir, sort_keys):
    for fragment in ds.dataset(table_dir / "commit_no=0/part=rows").get_fragments():
        actual = fragment.to_table(columns=list(sort_keys))
        assert actual.equals(actual.sort_by([(key, "ascending") for key in sort_keys]))


@pytest.fixture
def largest_sorts(spark, monkeypatch):
    """Record the row count of the largest partition in each sortWithinPartitions call."""
    dataframe_cls = type(spark.range(0))
    max_row_counts = []
    original_sort = dataframe_cls.sortWithinPartitions

    def sort_spy(df, *sort_keys):
        max_row_counts.append(
            max(values(df.groupBy(F.spark_partition_id()).count(), "count"))
        )
        return original_sort(df, *sort_keys)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
    return max_row_counts


def put_cashflows(stage, path_prefix, row_count, **extra_columns):
    rng = random.Random(path_prefix)
    table = pa.table(
        {"net_cashflow": [rng.random() for _ in range(row_count)], **extra_columns}
    )
    stage.put_table(f"{path_prefix}_cashflow_projections.parquet", table)


@pytest.mark.parametrize(
    ("query", "table", "keys"),
    [
        (files.cluster_results, "actuarial_results", SORT_KEYS[RESULTS_RAW]),
        (files.cluster_cashflows, "cashflow_projections", SORT_KEYS[CASHFLOWS_RAW]),
    ],
)
def test_clustering_preserves_rows_and_meets_target_file_size(
    spark, data_dir, tmp_path, query, table, keys
):
    clustered_df = query(spark, data_dir)
    assert clustered_df.select("file_name").distinct().count() == 1
    assert_same_rows(clustered_df.drop("file_name"), read_table(spark, data_dir, table))

    small_files_df = cluster_table(
        read_table(spark, data_dir, table), str(tmp_path), keys, SMALL_FILE_SIZE_RANGE
    ).read()
    assert_file_ranges_do_not_overlap(
        small_files_df.select("*", "_metadata.file_name"), keys
    )
    assert_same_rows(small_files_df, read_table(spark, data_dir, table))
    file_sizes = [
        file.stat().st_size for file in tmp_path.glob("commit_no=0/part=rows/*.parquet")
    ]
    assert all(
        SMALL_FILE_SIZE_RANGE.least <= size <= SMALL_FILE_SIZE_RANGE.most
        for size in file_sizes
    )


def test_clustering_splits_skewed_key_and_allows_file_skipping(spark, tmp_path):
    sort_keys = SORT_KEYS[CASHFLOWS_RAW]
    rare_key_rows = ({"run": run} for run in ("", "A", "Z", "～", "\U0001f4c8"))
    skewed_df = cashflows(spark, *rare_key_rows, *[{}] * 800).repartition(32)

    table = cluster_table(
        skewed_df,
        str(tmp_path),
        sort_keys,
        FileSizeRange(0, estimate_size_bytes(skewed_df) // 4),
    )

    assert_file_ranges_do_not_overlap(
        table.read().select("*", "_metadata.file_name"), sort_keys
    )
    report_df = compute_clustering_depth(table.read(), sort_keys)
    assert max(values(report_df, "row_count")) < 300
    assert values(report_df.filter("least.run_id = ''"), "depth") == [1]
    fragments = ds.dataset(tmp_path / "commit_no=0/part=rows").get_fragments()
    may_match = [
        bool(fragment.split_by_row_group(ds.field("run_id") == "Z"))
        for fragment in fragments
    ]
    assert (sum(may_match), len(may_match)) == (1, 8)


def test_highly_compressed_file_is_sorted_by_multiple_tasks(
    spark, tmp_path, largest_sorts
):
    sort_keys = SORT_KEYS[CASHFLOWS_RAW]
    df = spark.range(0, 150_000, 1, 4).selectExpr(
        "'R1' AS run_id",
        "string(id % 1000) AS model_point_id",
        "int(id div 1000) AS projection_month",
        "repeat('x', 2000) AS note",
    )
    df = materialize(df, "wide-rows")

    table = cluster_table(df, str(tmp_path), sort_keys)

    assert max(largest_sorts) < 90_000
    assert len(list(tmp_path.glob("commit_no=0/part=rows/*.parquet"))) == 1
    assert_files_are_sorted(tmp_path, sort_keys)
    columns = (*sort_keys, F.crc32("note").alias("note"))
    assert_same_rows(table.read().select(*columns), df.select(*columns))


def test_second_file_sizing_pass_also_sorts_in_slices(spark, tmp_path, largest_sorts):
    sort_keys = SORT_KEYS[RESULTS_RAW]
    df = spark.range(0, 12_000, 1, 4).selectExpr(
        "date_add(DATE '2025-12-31', int(id % 2)) AS valuation_date",
        "'IFRS17' AS reporting_standard",
        "IF(id % 10 > 0, 'LARGE-COHORT', 'É' || id % 7) AS cohort_id",
        "'RUN-' || id % 3 AS run_id",
        "IF(id % 9 > 0, CAST(xxhash64(id) / 1e4 AS decimal(18,2)), NULL) AS risk_adjustment",
        "TIMESTAMP_NTZ '2026-01-01 00:00:00.000001' AS loaded_at",
    )
    # Store the input uncompressed so that the first pass overestimates the file count.
    df = materialize(
        df, "bulky", compression="none", **{"parquet.enable.dictionary": False}
    )

    table = cluster_table(
        df, str(tmp_path), sort_keys, SMALL_FILE_SIZE_RANGE, slice_bytes=50_000
    )

    assert max(largest_sorts) < 800
    file_sizes = [
        file.stat().st_size for file in tmp_path.glob("commit_no=0/part=rows/*.parquet")
    ]
    assert len(file_sizes) < estimate_size_bytes(df) / SMALL_FILE_SIZE_RANGE.most
    assert all(
        SMALL_FILE_SIZE_RANGE.least <= size <= SMALL_FILE_SIZE_RANGE.most
        for size in file_sizes
    )
    assert_file_ranges_do_not_overlap(
        table.read().select("*", "_metadata.file_name"), sort_keys
    )
    assert_files_are_sorted(tmp_path, sort_keys)
    assert_same_rows(table.read(), df)


def test_clustering_handles_empty_table(spark, tmp_path):
    assert (
        cluster_table(cashflows(spark), str(tmp_path), SORT_KEYS[CASHFLOWS_RAW])
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize("page", [25, 10_000])
def test_compaction_preserves_values_and_meets_target_file_size(
    spark, stage, tmp_path, page
):
    for i in range(60):
        put_cashflows(stage, f"flows/large/run{i % 3}/{i}", 300)
    put_cashflows(
        stage, "flows/small/odd", 2, note=[None, "extra"], factor=[math.inf, 1e300]
    )
    put_cashflows(stage, "flows/small/plain", 3)
    original_contents = stage.contents()
    target_dir = tmp_path / "compacted"

    report_df = compaction.compact(
        stage, feeds.CASHFLOWS, str(target_dir), (), SMALL_FILE_SIZE_RANGE, page
    )

    file_sizes = [file.stat().st_size for file in target_dir.glob("*large/*/*.parquet")]
    assert values(report_df, "folder", "files_before", "row_count", "files_after") == [
        ("flows/large", 60, 18_000, len(file_sizes)),
        ("flows/small", 2, 5, 1),
    ]
    assert all(
        SMALL_FILE_SIZE_RANGE.least <= size <= SMALL_FILE_SIZE_RANGE.most
        for size in file_sizes
    )
    source_df = spark.read.parquet(
        stage.root, recursiveFileLookup=True, mergeSchema=True
    )
    assert_same_rows(source_df, spark.read.parquet(str(target_dir)))
    assert stage.contents() == original_contents


def test_compaction_writes_single_file_when_merged_data_compresses_well(
    stage, tmp_path
):
    note = random.Random(0).randbytes(2500).hex()
    for i in range(30):
        put_cashflows(stage, f"flows/day/{i}", 1, note=[note])
    assert sum(map(len, stage.contents().values())) > 2 * SMALL_FILE_SIZE_RANGE.most

    report_df = compaction.compact(
        stage, feeds.CASHFLOWS, str(tmp_path / "merged"), size=SMALL_FILE_SIZE_RANGE
    )

    assert values(report_df, "row_count", "files_after") == [(30, 1)]


def test_compaction_handles_empty_stage(stage, tmp_path):
    control_totals = [F.sum("projection_month").alias("months")]
    assert compaction.compact(
        stage, feeds.CASHFLOWS, f"{tmp_path}/out", control_totals
    ).isEmpty()


def test_compaction_fails_without_output_on_row_loss(stage, tmp_path, monkeypatch):
    put_cashflows(stage, "flows/day/a", 5)
    original_write = compaction._write_pieces
    monkeypatch.setattr(
        compaction,
        "_write_pieces",
        lambda df, *args: original_write(df.limit(4), *args),
    )

    with pytest.raises(RuntimeError, match="flows/day"):
        compaction.compact(stage, feeds.CASHFLOWS, str(tmp_path / "merged"))

    assert list(tmp_path.iterdir()) == [stage.folder]


@pytest.mark.parametrize("page", [1, 10_000])
def test_rechunking_repeats_header_and_preserves_lines(spark, stage, tmp_path, page):
    lines = ["a,1", "", "a,1", '"open', "é,2"]
    stage.put_lines("day/results.csv.gz", "name,value", *lines)
    stage.put_lines("day/no_results.csv.gz", "only a header")
    original_contents = stage.contents()
    target_stage = StageFolder(spark, tmp_path / "pieces")

    chunks_df = rechunk_files(
        stage, feeds.LEGACY_RESULTS.pattern, target_stage, 2, page
    )

    columns = ("piece_no", "line_count", "first_line_no", "last_line_no", "text_bytes")
    assert values(chunks_df, *columns) == [
        (0, 2, 2, 3, 3),
        (1, 2, 4, 5, 8),
        (2, 1, 6, 6, 4),
    ]
    text_by_path = {
        path: gzip.decompress(compressed).decode()
        for path, compressed in target_stage.contents().items()
    }
    assert text_by_path == {
        "day/results_part_00000.csv.gz": "name,value\na,1\n\n",
        "day/results_part_00001.csv.gz": 'name,value\na,1\n"open\n',
        "day/results_part_00002.csv.gz": "name,value\né,2\n",
    }
    assert stage.contents() == original_contents
