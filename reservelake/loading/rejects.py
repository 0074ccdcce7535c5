"""Inspect rejected records before and after a load, and quarantine invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservelake.functions.paths import parent_folder, path_matches
from reservelake.functions.times import timestamp_ntz_literal, utc_now
from reservelake.loading.conversions import ErrorKind
from reservelake.loading.feeds import Feed
from reservelake.loading.parquet_format import convert_typed_rows
from reservelake.loading.parsing import read_records
from reservelake.loading.raw_table import LEDGER, RawTable
from reservelake.operators.joins import join_lookup
from reservelake.schemas import COUNT, TEXT, TIMESTAMP, columns
from reservelake.sources.stage import Stage
from reservelake.sources.tables import Table

QUARANTINE_KEY = ("table_name", "file_path", "row_no", "column_name")


def validate_staged_files(stage: Stage, feed: Feed) -> DataFrame:
    """Dry-run a load of ``feed`` and return each rejected record with its first error."""
    records = read_records(stage, feed, values=[]).filter("is_rejected")
    rejected = records.selectExpr(
        "*", "row_no AS line_no", "inline(slice(faults, 1, 1))"
    )
    return rejected.select(
        "file_path", "line_no", "error_kind", "column_name", "rejected_record"
    )


def get_reject_history(table: RawTable) -> DataFrame:
    """Return all stored rejects with their ``load_id``; ``is_last`` flags the latest load.

    Folders loaded together are ordered by name. Each record reports its first missing-value
    error, falling back to its first error of any kind.
    """
    ledger = table.read_part(LEDGER)
    loads = ledger.selectExpr("load_id", "file_path", "last_load_time AS loaded_at")
    load_order = F.struct("load_started_at", parent_folder())
    last_load_id = ledger.agg(F.max_by("load_id", load_order)).scalar()
    missing_errors_sql = (
        f"filter(faults, fault -> fault.error_kind = '{ErrorKind.MISSING}')"
    )
    error = F.expr(f"coalesce(get({missing_errors_sql}, 0), faults[0])")
    rejects = join_lookup(
        table.rejects(),
        loads,
        ["file_path", "loaded_at"],
        "inner",
        spread_by=["row_no"],
    )
    return rejects.select(
        "load_id",
        parent_folder().alias("folder"),
        "file_path",
        F.col("row_no").alias("line_no"),
        error["error_kind"].alias("error_kind"),
        error["column_name"].alias("column_name"),
        (F.col("load_id") == last_load_id).alias("is_last"),
        "rejected_record",
    )


def get_rejects_for_load(table: RawTable, load_id: int | None = None) -> DataFrame:
    """Return the rejected records for ``load_id``, defaulting to the latest load."""
    rejects = get_reject_history(table)
    return rejects.filter("is_last" if load_id is None else F.col("load_id") == load_id)


def find_invalid_values(staged_rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid value that prevents a Parquet row of ``feed`` from loading.

    ``staged_rows`` holds file contents in their source types, with ``file_path`` and ``row_no``.
    """
    records = convert_typed_rows(
        staged_rows.filter(path_matches(feed.pattern)), feed.schema
    )
    return records.select(
        F.lit(feed.table_name).alias("table_name"),
        "file_path",
        "row_no",
        # Without the coalesce, Spark would infer a filter that converts each row a second time.
        F.expr("inline(coalesce(faults, array()))"),
        "rejected_record",
    )


class QuarantineTable(Table):
    """Invalid values with the rest of their row as JSON, stored for correction at the source."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            table_name=TEXT,
            file_path=TEXT,
            row_no=COUNT,
            column_name=TEXT,
            error_kind=TEXT,
            rejected_record=TEXT,
            quarantined_at=TIMESTAMP,
        )
        super().__init__(spark, path, schema)

    def add(self, invalid_values: DataFrame) -> None:
        """Append the rows from ``find_invalid_values`` that are not already quarantined."""
        new_rows = invalid_values.join(self.read(), list(QUARANTINE_KEY), "left_anti")
        self.write(
            new_rows.withColumn("quarantined_at", timestamp_ntz_literal(utc_now()))
        )
