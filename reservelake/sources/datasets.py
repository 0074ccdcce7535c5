"""Read-only access to Parquet datasets written by external systems."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reservelake.sources.filesystem import escape_glob


class AppendOnlySource(Protocol):
    """Interface for a job's input table: either a ``Dataset`` or a library-managed table."""

    spark: SparkSession
    schema: StructType
    data_glob: str

    def read(self) -> DataFrame:
        """Read the current contents of the source."""


@dataclass(frozen=True)
class Dataset:
    """A single Parquet file or an append-only directory of Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def data_glob(self) -> str:
        """The path as a glob pattern, which is the only way to stream from a single file."""
        parent, slash, name = escape_glob(self.path.rstrip("/")).rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def read(self) -> DataFrame:
        """Read the current contents of the dataset."""
        return self.spark.read.schema(self.schema).parquet(escape_glob(self.path))


def read_files(source: AppendOnlySource, paths: Sequence[str]) -> DataFrame:
    """Read only the given files from ``source``."""
    df = source.spark.read.schema(source.schema).parquet(*map(escape_glob, paths))
    return df if paths else df.limit(0)
