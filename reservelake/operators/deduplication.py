"""Deduplicate reloaded rows, keeping the latest version of each.

Uses an aggregation rather than a window, so duplicates are combined map-side and a heavily
duplicated key does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.schemas import (
    RESULT_AMOUNTS,
    RESULT_KEY,
    RESULTS_SCHEMA,
    RUN_METADATA_SCHEMA,
)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return each key's greatest row by ``order_cols`` (nulls lowest) and the key's row count."""
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_cols)).alias("winner"), F.count("*").alias(count_col)
        )
        .select(*keys, "winner.*", count_col)
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest loaded version of each result, with the version count in ``copies``."""
    order_cols = ("loaded_at", "cohort_id", "valuation_date", *RESULT_AMOUNTS)
    latest = deduplicate_by_key(results, RESULT_KEY, order_cols, "copies")
    return latest.select(*RESULTS_SCHEMA.names, "loaded_at", "copies")


def get_latest_run_metadata(metadata: DataFrame) -> DataFrame:
    """Return each run's latest metadata row and its ``versions`` count. Supports streaming."""
    priority_cols = ("loaded_at", "run_end_ts")
    tiebreak_cols = (
        name
        for name in RUN_METADATA_SCHEMA.names
        if name not in ("run_id", *priority_cols)
    )
    latest = deduplicate_by_key(
        metadata, ["run_id"], (*priority_cols, *tiebreak_cols), "versions"
    )
    return latest.select(*RUN_METADATA_SCHEMA.names, "loaded_at", "versions")
