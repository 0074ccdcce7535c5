"""A raw table with its load ledger and rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from reservelake.schemas import COUNT, LOAD_LEDGER_SCHEMA, TEXT, TIMESTAMP, columns
from reservelake.sources.tables import Table

LEDGER = "ledger"
REJECTS = "rejects"

REJECTS_SCHEMA = columns(
    file_path=TEXT,
    row_no=COUNT,
    faults=ArrayType(columns(column_name=TEXT, error_kind=TEXT)),
    rejected_record=TEXT,
    loaded_at=TIMESTAMP,
)


class RawTable(Table):
    """Stores loaded rows with the columns of ``schema``, the load timestamp and the source path.

    When migrating from another system, pass its rows and ledger as ``earlier_rows`` and
    ``earlier_ledger``. This historical data is not copied, but is included in batch reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        earlier_rows: DataFrame | None = None,
        earlier_ledger: DataFrame | None = None,
    ):
        super().__init__(
            spark,
            path,
            columns(schema, loaded_at=TIMESTAMP, file_path=TEXT),
            **{
                LEDGER: columns(LOAD_LEDGER_SCHEMA, load_started_at=TIMESTAMP),
                REJECTS: REJECTS_SCHEMA,
            },
        )
        self._earlier_rows = earlier_rows
        self._earlier_ledger = earlier_ledger

    def read(self) -> DataFrame:
        return _union_with_history(super().read(), self._earlier_rows)

    def appended(self, after: int | None, until: int) -> DataFrame:
        rows = super().appended(after, until)
        return _union_with_history(rows, self._earlier_rows) if after is None else rows

    def ledger(self) -> DataFrame:
        """Return the load ledger, with one entry per load and file."""
        return _union_with_history(self.read_part(LEDGER), self._earlier_ledger)

    def rejects(self) -> DataFrame:
        """Return one row per rejected record and load, with all its errors and original content."""
        return self.read_part(REJECTS)


def _union_with_history(df: DataFrame, history: DataFrame | None) -> DataFrame:
    return df if history is None else df.unionByName(history, allowMissingColumns=True)
