"""Read and write text files as rows of ``file_path``, ``line_no`` (1-based) and ``line_text``."""

import codecs
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from reservelake.functions.arithmetic import KB, MB
from reservelake.operators.joins import join_lookup
from reservelake.schemas import COUNT, columns
from reservelake.session import materialize
from reservelake.sources.arrow_io import (
    group_batches_by_file,
    infer_codec,
    creating,
    resolve_arrow_filesystem,
)
from reservelake.sources.stage import Stage, StagedFile, files_to_dataframe

# Files up to these sizes are read as one value and split, giving line numbers at no extra cost.
WHOLE_FILE_BYTES = 512 * KB
WHOLE_PACKED_BYTES = 128 * KB
LARGE_GZIP_BYTES = 250 * MB
LINE_ROW_GROUP_BYTES = 2 * MB
COMPARISON_BYTES = 256
ROWS_PER_SLICE = 10_000


def is_short_file(file: StagedFile) -> bool:
    """Return whether the file is small enough for ``read_short_files``."""
    return file.size_bytes <= (
        WHOLE_PACKED_BYTES if infer_codec(file.file_path) else WHOLE_FILE_BYTES
    )


def read_lines(stage: Stage, files: Sequence[StagedFile]) -> DataFrame:
    """Read all lines of ``files``, including blank ones, with each file's first line as ``header``.

    Lines from long files are materialized first, since they are counted before they are numbered.
    """
    dfs = []
    if short_files := [file for file in files if is_short_file(file)]:
        dfs.append(read_short_files(stage, short_files))
    if long_files := [file for file in files if not is_short_file(file)]:
        lines = _materialize_lines(_scan(stage, long_files))
        dfs.append(_with_headers(with_line_numbers(lines, lines), stage, long_files))
    return reduce(DataFrame.unionByName, dfs)


def read_short_files(stage: Stage, files: Sequence[StagedFile]) -> DataFrame:
    """Read each file as a single value and split it into the rows that ``read_lines`` returns."""
    reader = stage.spark.read.format("text").option("wholetext", True)
    text_expr = r"IF(startswith(value, '\uFEFF'), substr(value, 2), value)"
    split_df = stage.read(reader, files, rf"split({text_expr}, '\r\n?|\n') AS parts")
    lines_expr = "slice(parts, 1, size(parts) - int(element_at(parts, -1) = ''))"
    # With a non-outer posexplode, Spark would infer a filter that splits each file a second time.
    return (
        split_df.selectExpr("file_path", "parts[0] AS header", f"{lines_expr} AS lines")
        .selectExpr(
            "file_path", "header", "posexplode_outer(lines) AS (position, line_text)"
        )
        .selectExpr("file_path", "position + 1L AS line_no", "line_text", "header")
        .where("line_no IS NOT NULL")
    )


def scan_long_files(stage: Stage, files: Sequence[StagedFile]) -> DataFrame:
    """Scan files of any size in one pass, returning unnumbered lines with their ``header``.

    ``with_line_numbers`` derives line numbers from ``block`` and ``serial``, which must come from
    a single execution of the scan. ``may_be_header`` flags line 1 and possibly a few other lines.
    A large gzip file is decompressed by one task and materialized for parallel processing.
    """
    large_gzips = {
        f
        for f in files
        if f.file_path.endswith(".gz") and f.size_bytes > LARGE_GZIP_BYTES
    }
    scans = [_materialize_lines(_scan(stage, list(large_gzips)))] if large_gzips else []
    if other_files := [file for file in files if file not in large_gzips]:
        scans.append(_scan(stage, other_files))
    line_prefix, header_prefix = (
        f"left(binary({column}), {COMPARISON_BYTES})"
        for column in ("line_text", "header")
    )
    lines = _with_headers(reduce(DataFrame.union, scans), stage, files)
    return lines.withColumn(
        "may_be_header", F.expr(f"{line_prefix} <=> {header_prefix}")
    )


def with_line_numbers(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Replace ``block`` and ``serial`` with ``line_no`` in a subset of ``all_lines_df``.

    ``all_lines_df`` must be materialized. Outside the subset, only the first line of each block
    needs a ``serial``.
    """
    blocks_df = all_lines_df.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("lines")
    offset = preceding_lines + 1 - F.col("first_serial")
    offsets_df = blocks_df.select("file_path", "block", offset.alias("shift"))
    joined_df = join_lookup(
        subset_df,
        materialize(offsets_df, "blocks"),
        ["file_path", "block"],
        "inner",
        spread_by=["serial"],
    )
    return joined_df.withColumn("line_no", F.expr("serial + shift")).drop(
        "block", "serial", "shift"
    )


def partition_and_sort_by_file(df: DataFrame, sort_col: str) -> DataFrame:
    """Repartition by ``file_path`` and sort by ``sort_col``, which must be unique within a file.

    Each file has a single writer task. To spare it a full sort, rows past the start of a long file
    are pre-sorted in slices by parallel tasks and shuffled as one row per slice.
    """
    row = F.struct(
        sort_col, *(name for name in df.columns if name not in ("file_path", sort_col))
    )
    head_df = df.where(F.col(sort_col) < ROWS_PER_SLICE).select(
        "file_path", sort_col, F.array(row)
    )
    slices_df = (
        df.where(F.col(sort_col) >= ROWS_PER_SLICE)
        .groupBy("file_path", F.col(sort_col) - F.col(sort_col) % ROWS_PER_SLICE)
        .agg(F.sort_array(F.collect_list(row)))
    )
    partitioned_df = (
        head_df.union(slices_df)
        .toDF("file_path", "first", "rows")
        .repartition("file_path")
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_path", "first")
    return sorted_df.select("file_path", F.inline_outer("rows")).select(*df.columns)


def write_text_files(
    lines: DataFrame, target: Stage, *, are_short: bool = False
) -> DataFrame:
    """Write ``lines`` to files named exactly by ``file_path``, which Spark's writer can't do.

    If a file's first row has a ``header``, it is written first. Returns one row per file: its first
    row without ``line_text``, plus the file's ``line_count``, ``last_line_no`` and ``text_bytes``.
    If ``are_short`` is set, each file is sorted by the task that writes it.
    """
    root = target.root
    stats_columns = dict.fromkeys(("line_count", "last_line_no", "text_bytes"), COUNT)
    schema = columns(lines.drop("line_text").schema, **stats_columns)
    arrow_schema = to_arrow_schema(schema)

    def write_file(
        stream: pa.NativeFile, file_batches: Iterator[pa.RecordBatch]
    ) -> dict:
        first_batch = next(file_batches)
        summary = first_batch.slice(0, 1).to_pylist()[0] | {
            "line_count": 0,
            "text_bytes": 0,
        }
        if summary.get("header") is not None:
            stream.write(f"{summary['header']}\n".encode())
        for batch in chain([first_batch], file_batches):
            lines = pa.ListArray.from_arrays(
                [0, len(batch)], batch["line_text"].cast(pa.string())
            )
            text = pc.binary_join(lines, "\n")[0].as_buffer()
            stream.write(text)
            stream.write(b"\n")
            summary["line_count"] += batch.num_rows
            summary["text_bytes"] += len(text) + 1 - batch.num_rows
            summary["last_line_no"] = batch["line_no"][-1].as_py()
        return summary

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_arrow_filesystem(root)
        for path, file_batches in group_batches_by_file(batches):
            with creating(file_system, base, path) as stream:
                summary = write_file(stream, file_batches)
            yield pa.RecordBatch.from_pylist([summary], arrow_schema)

    if are_short:
        sorted_df = lines.repartition("file_path").sortWithinPartitions(
            "file_path", "line_no"
        )
    else:
        sorted_df = partition_and_sort_by_file(lines, "line_no")
    return materialize(sorted_df.mapInArrow(write_partition, schema), "written-files")


def _scan(stage: Stage, files: Sequence[StagedFile]) -> DataFrame:
    block_expr = "_metadata.file_block_start AS block"
    lines = stage.read(
        stage.spark.read.format("text"), files, "value AS line_text", block_expr
    )
    return lines.withColumn("serial", F.monotonically_increasing_id())


def _materialize_lines(lines: DataFrame) -> DataFrame:
    return materialize(lines, "lines", **{"parquet.block.size": LINE_ROW_GROUP_BYTES})


def _with_headers(
    lines: DataFrame, stage: Stage, files: Sequence[StagedFile]
) -> DataFrame:
    """Read file headers in tasks and broadcast-join them. The page size bounds the broadcast."""
    max_header_bytes = WHOLE_FILE_BYTES

    def read_header(path: str, input_file: pa.NativeFile) -> dict[str, bytes]:
        prefix = pa.input_stream(input_file, infer_codec(path)).read(max_header_bytes)
        return {
            "header": re.match(rb"[^\r\n]*", prefix.removeprefix(codecs.BOM_UTF8))[0]
        }

    inspected_df = stage.inspect_files(
        files_to_dataframe(stage.spark, files), read_header, header=BinaryType()
    )
    headers_df = inspected_df.selectExpr("file_path", "string(header) AS header")
    return lines.join(F.broadcast(headers_df), "file_path")
