"""Input tables for the built-in queries. Each may be a single file or a directory of files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, StructType

from reservelake import schemas
from reservelake.schemas import COUNT, TEXT, TIMESTAMP, to_source_schema, columns
from reservelake.sources.datasets import Dataset

# Fixed as-of timestamp, used instead of the current time so that reports are reproducible.
REPORT_TIME = datetime(2026, 2, 28, 12)

_FILE_ROW_SCHEMA = columns(file_path=TEXT, row_no=COUNT)
TABLE_SCHEMAS = {
    # Raw layer: data that has already been loaded.
    "actuarial_results": columns(schemas.RESULTS_SCHEMA, loaded_at=TIMESTAMP),
    "cashflow_projections": columns(schemas.CASHFLOWS_SCHEMA, loaded_at=TIMESTAMP),
    "run_metadata": columns(schemas.RUN_METADATA_SCHEMA, loaded_at=TIMESTAMP),
    # Stage: the file listing and the contents of the Parquet and text files.
    "stage_files": columns(schemas.STAGE_LISTING_SCHEMA, column_names=ArrayType(TEXT)),
    "staged_results": StructType(
        [*_FILE_ROW_SCHEMA, *to_source_schema(schemas.RESULTS_SCHEMA)]
    ),
    "staged_cashflows": StructType(
        [*_FILE_ROW_SCHEMA, *to_source_schema(schemas.CASHFLOWS_SCHEMA)]
    ),
    "staged_lines": columns(file_path=TEXT, line_no=COUNT, line_text=TEXT),
    # Binary file contents of a second stage.
    "stage_objects": columns(file_path=TEXT, content=BinaryType()),
    # Logs and entitlements.
    "copy_history": schemas.LOAD_LEDGER_SCHEMA,
    "job_history": schemas.JOB_HISTORY_SCHEMA,
    "metering_history": schemas.METERING_SCHEMA,
    "table_storage": schemas.TABLE_STORAGE_SCHEMA,
    "entitlements": schemas.ENTITLEMENTS,
}
RAW_TABLES = {
    schemas.RESULTS_RAW: "actuarial_results",
    schemas.CASHFLOWS_RAW: "cashflow_projections",
    schemas.RUN_METADATA_RAW: "run_metadata",
}


def get_dataset(spark: SparkSession, data_dir: str, table_name: str) -> Dataset:
    """Return the dataset for ``table_name`` in ``data_dir``, for batch or streaming reads."""
    return Dataset(
        spark,
        f"{data_dir}/{table_name}.parquet",
        TABLE_SCHEMAS[table_name].toNullable(),
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return get_dataset(spark, data_dir, table_name).read()


def read_results_and_metadata(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw results and run metadata tables."""
    results = read_table(spark, data_dir, "actuarial_results")
    return results, read_table(spark, data_dir, "run_metadata")
