"""Split large CSV files into gzip chunks, each with the header, for parallel loading.

``results.csv.gz`` becomes ``results_part_00000.csv.gz`` and so on, with its lines unchanged.
Both jobs return one row per output chunk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.operators.joins import join_lookup
from reservelake.operators.ordered import with_running_totals
from reservelake.session import materialize
from reservelake.sources.stage import (
    FILES_PER_GROUP,
    Stage,
    StagedFile,
    paginate_files,
    process_file_groups,
)
from reservelake.sources.text_files import read_lines, write_text_files

LINES_PER_CHUNK = 500_000
LINES_PER_BUCKET = 10_000


def rechunk_files(
    stage: Stage,
    pattern: str,
    target: Stage,
    lines_per_chunk: int = LINES_PER_CHUNK,
    files_per_group: int = FILES_PER_GROUP,
) -> DataFrame:
    """Split the staged files matching ``pattern`` into chunks under ``target``."""

    def split_files(files: list[StagedFile]) -> DataFrame:
        lines_df = read_lines(stage, files).withColumn("position", F.col("line_no"))
        return _write_pieces(lines_df, target, lines_per_chunk)

    chunks_df = process_file_groups(
        paginate_files(stage.matching(pattern), files_per_group), split_files
    )
    if chunks_df is None:
        raise FileNotFoundError(f"No file below {stage.root} matches {pattern}")
    return chunks_df


def rechunk_lines(
    lines_df: DataFrame, target: Stage, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Split files given as a DataFrame of numbered lines. Line numbers may have gaps."""
    headers_df = lines_df.groupBy("file_path").agg(
        F.min_by("line_text", "line_no").alias("header")
    )
    bucket = F.expr(f"line_no div {LINES_PER_BUCKET}")
    ranked_df = with_running_totals(
        lines_df, ["file_path"], "line_no", bucket, {"position": F.lit(1)}
    )
    with_headers_df = join_lookup(
        ranked_df,
        materialize(headers_df, "headers"),
        ["file_path"],
        "inner",
        spread_by=["line_no"],
    )
    return _write_pieces(with_headers_df, target, lines_per_chunk)


def _write_pieces(
    lines_df: DataFrame, target: Stage, lines_per_chunk: int
) -> DataFrame:
    chunk_index = f"(position - 2) div {lines_per_chunk}"
    stem = "regexp_replace(file_path, '[.]csv[.]gz$', '')"
    chunks_df = lines_df.filter("position > 1").selectExpr(
        f"format_string('%s_part_%05d.csv.gz', {stem}, {chunk_index}) AS file_path",
        "line_no",
        "line_text",
        f"IF((position - 2) % {lines_per_chunk} = 0, header, NULL) AS header",
        "file_path AS source_path",
        f"{chunk_index} AS piece_no",
    )
    return write_text_files(chunks_df, target, are_short=True).selectExpr(
        "source_path AS file_path",
        "piece_no",
        "header",
        "line_count",
        "line_no AS first_line_no",
        "last_line_no",
        "text_bytes",
    )
