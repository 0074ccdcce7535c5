"""A key-to-commit index that lets jobs skip commits without the keys they need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from reservelake.schemas import columns
from reservelake.sources.tables import ROWS, Table


class CommitIndex:
    """An index of the distinct values of ``keys`` in each commit. Each commit is scanned once."""

    def __init__(self, table: Table, keys: Sequence[str], part: str = ROWS):
        self.table = table
        self.keys = keys
        self.part = part
        key_schema = StructType([table.parts[part][key] for key in keys])
        schema = columns(key_schema, in_commit=IntegerType())
        self._entries = Table(table.spark, f"{table.path}/_index/{part}", schema)

    def entries(self) -> DataFrame:
        """Index any new commits, then return the keys with their ``in_commit`` numbers."""
        if new_commits := self.table.commits_after(self._entries.followed("commits")):
            history_df = self.table.history(self.part, new_commits)
            new_entries = history_df.select(
                *self.keys, F.col("commit_no").alias("in_commit")
            ).distinct()
            self._entries.write(new_entries, f"commits@{new_commits[-1]}")
        return self._entries.read()

    def commits_with(self, keys_df: DataFrame) -> list[int]:
        """Return the commits containing a match for any row of ``keys_df`` on all its columns."""
        matched_df = self.entries().join(keys_df, keys_df.columns, "left_semi")
        return sorted(
            row.in_commit for row in matched_df.select("in_commit").distinct().collect()
        )
