"""Queries that optimize file layout or report on clustering quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservelake.functions.paths import path_matches
from reservelake.functions.times import truncate_to_date
from reservelake.layout.clustering import SORT_KEYS, cluster_table
from reservelake.layout.rechunking import rechunk_lines
from reservelake.loading.feeds import LEGACY_RESULTS
from reservelake.queries.inputs import read_table
from reservelake.reports import storage
from reservelake.schemas import CASHFLOWS_RAW, RESULTS_RAW
from reservelake.session import make_scratch_path
from reservelake.sources.stage import Stage

# Much smaller than the usual chunk size so that small files are also split.
SMALL_CHUNK_LINES = 50


def cluster_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw results by date, standard and cohort, and return rows with their file names."""
    results = read_table(spark, data_dir, "actuarial_results")
    table = cluster_table(
        results, make_scratch_path(spark, "clustered"), SORT_KEYS[RESULTS_RAW]
    )
    return table.read().select("*", F.col("_metadata.file_name"))


def cluster_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw cash flows by run and model point, and return rows with their file names."""
    cashflows = read_table(spark, data_dir, "cashflow_projections")
    table = cluster_table(
        cashflows, make_scratch_path(spark, "clustered"), SORT_KEYS[CASHFLOWS_RAW]
    )
    return table.read().select("*", F.col("_metadata.file_name"))


def clustering_depth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clustering depth of raw results on date and standard, treating load days as files."""
    results = read_table(spark, data_dir, "actuarial_results")
    clustering_keys = ("valuation_date", "reporting_standard")
    return storage.compute_clustering_depth(
        results, clustering_keys, file=truncate_to_date("loaded_at")
    ).selectExpr(
        "file AS load_day",
        "row_count",
        "least.valuation_date AS min_date",
        "least.reporting_standard AS min_standard",
        "greatest.valuation_date AS max_date",
        "greatest.reporting_standard AS max_standard",
        "overlapping_files",
        "depth",
    )


CLUSTERING_DEPTH_REPORT_SQL = """
    WITH files AS (
        SELECT loaded_at::DATE AS load_day, count(*) AS row_count,
            min(pair) AS low, max(pair) AS high
        FROM (SELECT *, {d: valuation_date, s: reporting_standard} AS pair FROM actuarial_results)
        GROUP BY ALL)
    SELECT load_day, row_count, low.d AS min_date, low.s AS min_standard, high.d AS max_date,
        high.s AS max_standard,
        (SELECT count(*) - 1 FROM files o WHERE o.low <= f.high AND f.low <= o.high)
            AS overlapping_files,
        (SELECT count(*) FROM files o WHERE o.low <= f.low AND f.low <= o.high) AS depth
    FROM files f
"""


def rechunk_legacy_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the legacy CSV result files into compressed chunks and return one row per chunk."""
    lines = read_table(spark, data_dir, "staged_lines").filter(
        path_matches(LEGACY_RESULTS.pattern)
    )
    return rechunk_lines(
        lines, Stage(spark, make_scratch_path(spark, "rechunked")), SMALL_CHUNK_LINES
    )


RECHUNK_LEGACY_RESULTS_CSV_SQL = f"""
    SELECT file_path, (place - 2) // {SMALL_CHUNK_LINES} AS piece_no, header,
        count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
        sum(strlen(line_text))::BIGINT AS text_bytes
    FROM (SELECT *, row_number() OVER file AS place, first(line_text) OVER file AS header
          FROM staged_lines WHERE regexp_full_match(file_path, '{LEGACY_RESULTS.pattern}')
          WINDOW file AS (PARTITION BY file_path ORDER BY line_no))
    WHERE place > 1 GROUP BY ALL
"""
