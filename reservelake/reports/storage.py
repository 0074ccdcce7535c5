"""Reports on table storage usage, file sizing and clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import GB, MB, ceil_div
from reservelake.functions.paths import parent_folder
from reservelake.layout.file_size import RECOMMENDED_FILE_SIZE, FileSizeRange
from reservelake.operators.ordered import assign_range_bucket, with_running_totals
from reservelake.session import materialize

# Append-only landing layers need no time travel, and recomputable layers need no fail-safe storage.
LANDING_LAYERS = ("RAW",)
RECOMPUTABLE_LAYERS = ("SILVER", "CURATED", "ANALYTICS")


def get_table_sizes(metrics: DataFrame, database: str) -> DataFrame:
    """Return the size in MB of each active table in ``database``, largest first."""
    size_cols = {
        "size_mb": "bytes",
        "active_mb": "active_bytes",
        "time_travel_mb": "time_travel_bytes",
    }
    return (
        _filter_active_tables(metrics, database)
        .select(
            "table_id",
            F.col("table_catalog").alias("database_name"),
            "table_schema",
            "table_name",
            "row_count",
            *(
                (F.col(bytes_col) / MB).alias(name)
                for name, bytes_col in size_cols.items()
            ),
        )
        .orderBy(F.desc_nulls_last("size_mb"))
    )


def get_schema_sizes(metrics: DataFrame, database: str) -> DataFrame:
    """Return GB per schema in ``database``, with time travel and fail-safe usage, largest first."""
    size_cols = {
        "total_gb": "bytes",
        "active_gb": "active_bytes",
        "time_travel_gb": "time_travel_bytes",
        "failsafe_gb": "failsafe_bytes",
    }
    return (
        _filter_active_tables(metrics, database)
        .groupBy("table_schema")
        .agg(
            *(
                (F.sum(bytes_col) / GB).alias(name)
                for name, bytes_col in size_cols.items()
            )
        )
        .orderBy(F.desc_nulls_last("total_gb"))
    )


def estimate_retention_savings(metrics: DataFrame, database: str) -> DataFrame:
    """Estimate current and reclaimable storage in GB for each schema in ``database``.

    ``history_gb`` is freed by disabling time travel on landing layers, and ``recovery_gb`` by
    disabling fail-safe on recomputable layers. ``saved_share`` is their fraction of current usage.
    """
    schema_name = F.upper("table_schema")
    active_gb, time_travel_gb, failsafe_gb = (
        F.zeroifnull(F.sum(bytes_col)) / GB
        for bytes_col in ("active_bytes", "time_travel_bytes", "failsafe_bytes")
    )
    return (
        _filter_active_tables(metrics, database)
        .groupBy("table_schema")
        .agg(
            F.count("*").alias("table_count"),
            (active_gb + time_travel_gb + failsafe_gb).alias("held_gb"),
            F.when(schema_name.isin(*LANDING_LAYERS), time_travel_gb)
            .otherwise(0)
            .alias("history_gb"),
            F.when(schema_name.isin(*RECOMPUTABLE_LAYERS), failsafe_gb)
            .otherwise(0)
            .alias("recovery_gb"),
        )
        .withColumn(
            "saved_share", F.expr("try_divide(history_gb + recovery_gb, held_gb)")
        )
    )


def check_file_sizes(
    listing: DataFrame, size_range: FileSizeRange = RECOMMENDED_FILE_SIZE
) -> DataFrame:
    """Count undersized and oversized data files, and the minimum files needed, per stage folder."""
    path = F.col("file_path")
    size = F.col("size_bytes")
    return (
        listing.filter(path.endswith(".parquet") | path.endswith(".csv.gz"))
        .groupBy(parent_folder().alias("folder"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            F.count_if(size < size_range.least).alias("too_small"),
            F.count_if(size > size_range.most).alias("too_large"),
            F.greatest(ceil_div(F.sum(size), size_range.most), F.lit(1)).alias(
                "target_files"
            ),
        )
    )


def compute_clustering_depth(
    df: DataFrame, keys: Sequence[str], file: Column | None = None
) -> DataFrame:
    """Compute the key range and overlap count per ``file`` (by default, the source file path).

    ``depth`` is the number of files that a lookup of the file's minimum key must open. Ranges are
    not compared pairwise: overlaps are the ranges that start by a range's end, minus those that end
    before its start. Both are running counts over the sorted endpoints. Only the per-bucket totals,
    a bounded number of rows, pass through a single task.
    """
    file = F.col("_metadata.file_path") if file is None else file
    key = F.struct(*keys)
    file_ranges = materialize(
        df.groupBy(file.alias("file"), *keys)
        .count()
        .groupBy("file")
        .agg(
            F.sum("count").alias("row_count"),
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
        ),
        "file-ranges",
    )
    endpoints = file_ranges.selectExpr(
        "stack(2, least, 1, 0, greatest, 0, 1) AS (point, begins, ends)"
    )
    running_counts = with_running_totals(
        endpoints.groupBy("point").agg(
            F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
        ),
        [],
        "point",
        assign_range_bucket(endpoints, "point"),
        {"begun": F.col("begins"), "ended": F.col("ends")},
    )
    running_counts = materialize(running_counts, "range-counts")
    counts_at_min = running_counts.selectExpr(
        "point AS least", "begun", "ended - ends AS ended_before"
    )
    counts_at_max = running_counts.selectExpr(
        "point AS greatest", "begun AS begun_by_end"
    )
    return (
        file_ranges.join(counts_at_min, "least")
        .join(counts_at_max, "greatest")
        .selectExpr(
            *file_ranges.columns,
            "begun_by_end - ended_before - 1 AS overlapping_files",
            "begun - ended_before AS depth",
        )
    )


def _filter_active_tables(metrics: DataFrame, database: str) -> DataFrame:
    return metrics.filter((F.col("table_catalog") == database) & ~F.col("deleted"))
