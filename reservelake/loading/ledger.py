"""The load ledger: per-file record counts, errors and load status."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.paths import parent_folder
from reservelake.loading.conversions import ErrorKind


class LoadStatus(StrEnum):
    """Outcome of loading a single file."""

    LOADED = "LOADED"
    PARTIALLY_LOADED = "PARTIALLY_LOADED"
    LOAD_FAILED = "LOAD_FAILED"
    LOAD_SKIPPED = "LOAD_SKIPPED"


# SQL predicate for ledger entries whose file version must not be loaded again.
WAS_LOADED = f"status IN ('{LoadStatus.LOADED}', '{LoadStatus.PARTIALLY_LOADED}')"


def count_records_per_file(
    files: DataFrame, valid_rows: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Add each file's ``good`` and ``bad`` record counts, error count and first error.

    An unreadable file has one error and no records.
    """
    valid_counts = valid_rows.groupBy("file_path").agg(F.count("*").alias("good"))
    errors = rejects.selectExpr(
        "file_path", "struct(row_no, faults[0] AS fault) AS error"
    )
    return (
        files.unionByName(valid_counts, allowMissingColumns=True)
        .unionByName(errors, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in files.columns
                if name != "file_path"
            ),
            F.expr("coalesce(sum(good), 0) AS good"),
            F.expr("count(error.row_no) AS bad"),
            F.expr("count(error) AS error_count"),
            F.expr("min(error) AS first_error"),
        )
    )


def build_ledger_entries(file_counts: DataFrame) -> DataFrame:
    """Build ledger entries from the output of ``count_records_per_file``.

    The input also needs two flags: ``is_withheld`` for files excluded by the error policy, and
    ``is_unfinished`` for files skipped without being read.
    """
    status_sql = f"""
        CASE WHEN is_unfinished THEN '{LoadStatus.LOAD_SKIPPED}'
             WHEN is_withheld OR (good = 0 AND error_count > 0) THEN '{LoadStatus.LOAD_FAILED}'
             WHEN error_count > 0 THEN '{LoadStatus.PARTIALLY_LOADED}'
             ELSE '{LoadStatus.LOADED}'
        END"""
    error_message_sql = """
        CASE WHEN is_unfinished THEN 'UNFINISHED_FILE'
             WHEN error_count > 0 THEN first_error.fault.error_kind
             WHEN is_withheld THEN 'LOAD_ABORTED'
        END"""
    return file_counts.selectExpr(
        "*",
        f"{status_sql} AS status",
        "size_bytes AS file_size",
        "good + bad AS row_parsed",
        "IF(is_withheld, 0, good) AS row_count",
        f"{error_message_sql} AS first_error_message",
        "first_error.row_no AS first_error_line",
        "first_error.fault.column_name AS first_error_column",
    )


def get_file_load_results(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each file's result from one load's ledger ``entries``, including skipped files."""
    count_cols = ("row_parsed", "row_count", "error_count")
    return files.join(entries, "file_path", "left").selectExpr(
        "file_path",
        f"coalesce(status, '{LoadStatus.LOAD_SKIPPED}') AS status",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
        "first_error_line AS first_error_row",
    )


def get_load_results_with_corruption_flag(entries: DataFrame) -> DataFrame:
    """Return per-file results, flagging corrupt files as ``damaged`` with a null ``row_parsed``."""
    is_corrupt = f"first_error_message <=> '{ErrorKind.UNREADABLE_FILE}'"
    return entries.selectExpr(
        "file_path",
        f"{is_corrupt} AS damaged",
        "status",
        f"IF({is_corrupt}, NULL, row_parsed) AS row_parsed",
        "row_count",
        "error_count",
    )


def get_folder_load_results(entries: DataFrame) -> DataFrame:
    """Summarize each folder as committed or aborted, for a load that is atomic per folder."""
    return entries.groupBy(parent_folder().alias("folder")).agg(
        F.count("*").alias("file_count"),
        F.sum("row_parsed").alias("rows_parsed"),
        F.sum("error_count").alias("bad_rows"),
        F.expr("IF(sum(error_count) > 0, 'ABORTED', 'COMMITTED') AS outcome"),
        F.sum("row_count").alias("rows_loaded"),
        F.expr("min(file_path) FILTER (WHERE error_count > 0) AS first_bad_file"),
    )
