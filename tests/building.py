"""Helpers for building small synthetic DataFrames and files in tests."""

import gzip
import io
import time
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from reservelake import schemas
from reservelake.sources.datasets import Dataset
from reservelake.sources.stage import Stage

START = datetime(2026, 1, 1)
COLUMN_ALIASES = {
    "run": "run_id",
    "scenario": "scenario_id",
    "point": "model_point_id",
    "cohort": "cohort_id",
    "standard": "reporting_standard",
    "pv": "present_value_future_cashflows",
    "csm": "contractual_service_margin",
    "ra": "risk_adjustment",
    "bel": "best_estimate_liability",
    "month": "projection_month",
    "net": "net_cashflow",
}
DEFAULT_RESULT = {
    "run_id": "R1",
    "scenario_id": "BASE",
    "model_point_id": "P1",
    "cohort_id": "C1",
    "valuation_date": date(2025, 12, 31),
    "reporting_standard": "IFRS17",
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of 2026."""
    return START + timedelta(**offset)


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: list
) -> DataFrame:
    """Create a DataFrame from dicts or tuples.

    Missing values become null. Decimals may be given as numbers or strings.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in dict_rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), schema
    )


def results(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create raw results; each row overrides the values in ``DEFAULT_RESULT``."""
    return _create_raw_dataframe(spark, schemas.RESULTS_SCHEMA, DEFAULT_RESULT, rows)


def metadata(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create raw run metadata; each row overrides the defaults for a completed run."""
    defaults = {"run_id": "R1", "run_start_ts": START, "status": "COMPLETED"}
    return _create_raw_dataframe(spark, schemas.RUN_METADATA_SCHEMA, defaults, rows)


def cashflows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create raw cash flows; each row overrides the defaults for the first projection month."""
    defaults = {"run_id": "R1", "model_point_id": "P1", "projection_month": 1}
    return _create_raw_dataframe(spark, schemas.CASHFLOWS_SCHEMA, defaults, rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples of several, with nulls first."""
    rows = [
        tuple(row)
        for row in df.select(*(COLUMN_ALIASES.get(c, c) for c in columns)).collect()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


class StageFolder(Stage):
    """A stage backed by a local directory, with helpers for writing test files."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir(parents=True)
        super().__init__(spark, str(folder))
        self.folder = folder

    def put(self, path: str, content: bytes) -> None:
        """Atomically create or replace a file."""
        (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / ".unfinished").write_bytes(content)
        (self.folder / ".unfinished").replace(self.folder / path)

    def put_lines(self, path: str, *lines: str) -> None:
        """Write a text file, gzip-compressed if ``path`` ends in ``.gz``."""
        content = "".join(f"{line}\n" for line in lines).encode()
        self.put(path, gzip.compress(content) if path.endswith(".gz") else content)

    def put_table(self, path: str, table: pa.Table, **options: object) -> None:
        """Write a Parquet file."""
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink, **options)
        self.put(path, sink.getvalue().to_pybytes())

    def put_results(self, prefix: str, *rows: dict) -> str:
        """Write a results file with the compute farm's column types and return its path.

        ``prefix`` may include parent directories.
        """
        column_types = dict.fromkeys(schemas.RESULT_DIMENSIONS, pa.string())
        column_types |= dict.fromkeys(schemas.RESULT_AMOUNTS, pa.float64())
        records = [
            DEFAULT_RESULT
            | {"valuation_date": "2025-12-31"}
            | _expand_column_aliases(row)
            for row in rows
        ]
        path = f"{prefix}_actuarial_results.parquet"
        self.put_table(path, pa.Table.from_pylist(records, pa.schema(column_types)))
        return path

    def contents(self) -> dict[str, bytes]:
        """Return the contents of every file, keyed by relative path."""
        files = (path for path in self.folder.rglob("*") if path.is_file())
        return {str(path.relative_to(self.folder)): path.read_bytes() for path in files}


class ExternalRawTable(Dataset):
    """Simulates an externally managed raw table: a directory that tests add Parquet files to."""

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as a new Parquet file."""
        folder = Path(self.path)
        pq.write_table(df.toArrow(), folder / ".unfinished")
        (folder / ".unfinished").replace(folder / f"{time.time_ns()}.parquet")


def create_external_raw_table(
    spark: SparkSession, folder: Path, schema: StructType
) -> ExternalRawTable:
    """Create an empty external raw table in ``folder``."""
    folder.mkdir()
    return ExternalRawTable(spark, str(folder), schema.toNullable())


class SimulatedStop(Exception):
    """Raised by tests to simulate a job being killed."""


def stop(*_: object, **__: object) -> None:
    """Raise ``SimulatedStop``. Patch this over a call to simulate a crash at that point."""
    raise SimulatedStop


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _expand_column_aliases(row: dict) -> dict:
    return {COLUMN_ALIASES.get(name, name): value for name, value in row.items()}


def _create_raw_dataframe(
    spark: SparkSession, schema: StructType, defaults: dict, rows: tuple
) -> DataFrame:
    records = [
        defaults | {"loaded_at": START} | _expand_column_aliases(row) for row in rows
    ]
    return create_dataframe(
        spark, schemas.columns(schema, loaded_at=schemas.TIMESTAMP), records
    )
