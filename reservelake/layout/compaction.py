"""Small-file compaction for staged Parquet files."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.layout.file_size import RECOMMENDED_FILE_SIZE, FileSizeRange
from reservelake.loading.feeds import Feed
from reservelake.operators.joins import join_lookup
from reservelake.schemas import COUNT, TEXT, to_source_schema, columns
from reservelake.session import materialize
from reservelake.sources.filesystem import FileSystem, escape_glob
from reservelake.sources.stage import (
    FILES_PER_GROUP,
    Stage,
    paginate_files,
    process_file_groups,
)

SOURCE_FOLDER_EXPR = "substring_index(file_path, '/', 2) AS source_folder"
# Shuffle adjacent rows together in chunks of this size to preserve their compression ratio.
ROWS_PER_CHUNK = 128


def compact(
    stage: Stage,
    feed: Feed,
    target: str,
    control_totals: Sequence[Column] = (),
    size: FileSizeRange = RECOMMENDED_FILE_SIZE,
    files_per_group: int = FILES_PER_GROUP,
) -> DataFrame:
    """Compact the staged Parquet files of ``feed`` into ``target``, targeting the ``size`` range.

    Files are merged within their second-level folder, such as ``cashflows/2026-01-31``, without
    changing any values. ``target`` must not exist, and is created only after row counts reconcile.
    To load the output, name it after the feed, as in ``<new stage>/cashflow_projections``.

    Returns file and row counts per folder, with the ``control_totals`` aggregates of the output.
    """
    file_system = FileSystem(stage.spark, target)
    target = file_system.qualified(target)
    if file_system.exists(target):
        raise FileExistsError(target)
    files_df = materialize(_get_file_stats(stage, feed.pattern), "small-files")
    source_stats_df = files_df.groupBy(F.expr(SOURCE_FOLDER_EXPR)).agg(
        F.count("*").alias("files_before"),
        F.sum("source_rows").alias("source_rows"),
        F.sum("data_bytes").alias("data_bytes"),
    )
    chunked_df = _read_in_chunks(stage, feed, files_df, files_per_group)

    def rewrite_files(plan: DataFrame, folder: str) -> DataFrame:
        written_df = _write_pieces(chunked_df, plan, folder, size)
        report_df = source_stats_df.drop("data_bytes").join(
            _summarize_by_folder(written_df, control_totals), "source_folder", "full"
        )
        return materialize(report_df, "compaction-report")

    # Small files inflate the size estimate, so the first pass may show that fewer files are needed.
    is_size_in_range = F.expr("data_bytes / files_after").between(size.least, size.most)
    needs_resize = ~is_size_in_range & (
        size.files_for(F.col("data_bytes")) != F.col("files_after")
    )
    with file_system.scratch_folder(target.rpartition("/")[0]) as scratch_dir:
        temp_path = f"{scratch_dir}/estimated"
        report_df = rewrite_files(source_stats_df, temp_path)
        if not report_df.filter(needs_resize).isEmpty():
            temp_path = f"{scratch_dir}/measured"
            report_df = rewrite_files(report_df, temp_path)
        if mismatch := report_df.filter("NOT row_count <=> source_rows").first():
            raise RuntimeError(
                f"Compaction changed the row count of {mismatch.source_folder}."
            )
        file_system.rename(temp_path, target)
    return report_df.drop("source_rows", "data_bytes").withColumnRenamed(
        "source_folder", "folder"
    )


def _get_file_stats(stage: Stage, pattern: str) -> DataFrame:
    """Return the row count and data size, excluding the footer, of each non-empty matching file."""

    def read_footer(_: str, file: pa.NativeFile) -> dict[str, int]:
        metadata = pq.read_metadata(file)
        return {
            "source_rows": metadata.num_rows,
            "footer_bytes": metadata.serialized_size,
        }

    files_df = stage.matching(pattern).drop("last_modified")
    return (
        stage.inspect_files(
            files_df, read_footer, source_rows=COUNT, footer_bytes=COUNT
        )
        .filter(
            "IF(problem IS NULL, source_rows > 0, raise_error(file_path || ': ' || problem))"
        )
        .withColumn("data_bytes", F.expr("size_bytes - footer_bytes"))
    )


def _read_in_chunks(
    stage: Stage, feed: Feed, files_df: DataFrame, files_per_group: int
) -> DataFrame:
    reader = stage.spark.read.format("parquet").option("mergeSchema", True)
    row_index_expr = "_metadata.row_index AS _row"
    file_groups = paginate_files(files_df, files_per_group)
    df = process_file_groups(
        file_groups, lambda group: stage.read(reader, group, "*", row_index_expr)
    )
    if df is None:
        default_schema = columns(
            to_source_schema(feed.schema), file_path=TEXT, _row=COUNT
        )
        df = stage.spark.createDataFrame([], default_schema)
    chunk_expr = f"xxhash64(file_path, _row div {ROWS_PER_CHUNK}) AS _chunk"
    return df.selectExpr("*", SOURCE_FOLDER_EXPR, chunk_expr).drop("file_path")


def _write_pieces(
    rows: DataFrame, plan: DataFrame, folder: str, size: FileSizeRange
) -> DataFrame:
    """Hash-partition each source folder's chunks into files, with the count set by ``data_bytes``."""
    file_counts_df = plan.select(
        "source_folder", size.files_for(F.col("data_bytes")).alias("_pieces")
    )
    partitioned_df = (
        join_lookup(
            rows, file_counts_df, ["source_folder"], "inner", spread_by=["_chunk"]
        )
        .withColumn("piece_no", F.pmod("_chunk", "_pieces"))
        .repartition("source_folder", "piece_no")
        .sortWithinPartitions("source_folder", "piece_no", "_chunk", "_row")
        .drop("_chunk", "_row", "_pieces")
    )
    partitioned_df.write.partitionBy("source_folder", "piece_no").parquet(folder)
    return rows.sparkSession.read.schema(partitioned_df.schema).parquet(
        escape_glob(folder)
    )


def _summarize_by_folder(
    written_df: DataFrame, control_totals: Sequence[Column]
) -> DataFrame:
    file_size_on_first_row = F.expr(
        "IF(_metadata.row_index = 0, _metadata.file_size, NULL)"
    )
    return (
        written_df.withColumn("_file_size", file_size_on_first_row)
        .groupBy("source_folder")
        .agg(
            F.count("*").alias("row_count"),
            *control_totals,
            F.count("_file_size").alias("files_after"),
            F.sum("_file_size").alias("data_bytes"),
        )
    )
