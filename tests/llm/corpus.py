"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_NAMES = "given_key count size key rank draw salt weight fields a.b".split()


def create_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create one document per text, with IDs starting at 0."""
    return create_dataframe(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def words(
    seed: object, count: int, vocab_size: int = 100_000, prefix: str = "w"
) -> list[str]:
    """Sample ``count`` words with replacement from a vocabulary of the given size."""
    rng = random.Random(str(seed))
    return [f"{prefix}{rng.randrange(vocab_size)}" for _ in range(count)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with clashing names that an operator must pass through unchanged."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(rows: list) -> None:
    """Assert that every row retains the values added by ``with_clashing_columns``."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
