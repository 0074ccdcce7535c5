"""Capacity planning estimates for load duration, load cost and model run cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import GB, TB, ceil_div
from reservelake.functions.times import month_start
from reservelake.layout.file_size import RECOMMENDED_FILE_SIZE
from reservelake.loading.planning import get_loadable_files
from reservelake.operators.deduplication import deduplicate_by_key

# Planning assumptions: each warehouse node loads one file at a time, with a fixed time per file.
PARALLEL_LOADS = {"XS": 1, "S": 2, "M": 4, "L": 8, "XL": 16}
SECONDS_PER_LOAD = 5
CYCLE_BYTES = 30 * TB
BULK_CREDITS_PER_HOUR = 16
CONTINUOUS_CREDITS_PER_FILE = 0.06 / 1000


def estimate_load_durations(
    stage_files_df: DataFrame, cycle_bytes: int = CYCLE_BYTES
) -> DataFrame:
    """Estimate file count and load hours by warehouse size for staged Parquet and a reporting cycle."""
    staged_bytes_df = stage_files_df.filter(
        F.col("file_path").endswith(".parquet")
    ).agg(F.zeroifnull(F.sum("size_bytes")).alias("bytes"))
    parallelism_sql = ", ".join(
        f"'{size}', {parallelism}" for size, parallelism in PARALLEL_LOADS.items()
    )
    scenarios_df = staged_bytes_df.selectExpr(
        f"explode(map('STAGE', bytes, 'CYCLE', {cycle_bytes}L)) AS (volume_name, bytes)"
    ).selectExpr(
        "*", f"explode(map({parallelism_sql})) AS (warehouse_size, parallel_loads)"
    )
    file_count = ceil_div(F.col("bytes"), RECOMMENDED_FILE_SIZE.most)
    load_rounds = ceil_div(file_count, F.col("parallel_loads"))
    return scenarios_df.select(
        "volume_name",
        "warehouse_size",
        "parallel_loads",
        (F.col("bytes") / GB).alias("total_gb"),
        file_count.alias("estimated_files"),
        load_rounds.alias("load_rounds"),
        (load_rounds * SECONDS_PER_LOAD / 3600).alias("est_hours"),
    )


def estimate_load_costs(stage_files_df: DataFrame) -> DataFrame:
    """Estimate credits by arrival month for continuous loads and for bulk loads on an XL warehouse."""
    file_count = F.count("*")
    bulk_hours = ceil_div(file_count, PARALLEL_LOADS["XL"]) * SECONDS_PER_LOAD / 3600
    return (
        get_loadable_files(stage_files_df)
        .groupBy(month_start("last_modified").alias("month_start"))
        .agg(
            file_count.alias("file_count"),
            (file_count * CONTINUOUS_CREDITS_PER_FILE).alias("continuous_credits"),
            bulk_hours.alias("bulk_hours"),
            (bulk_hours * BULK_CREDITS_PER_HOUR).alias("bulk_credits"),
        )
    )


def compute_unit_costs(metadata_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return compute seconds per result row and per node, using each run's latest metadata."""
    order_cols = ("loaded_at", "total_compute_seconds", "node_count")
    row_counts_df = results_df.groupBy("run_id").agg(F.count("*").alias("result_rows"))
    return (
        deduplicate_by_key(metadata_df, ["run_id"], order_cols, "versions")
        .join(row_counts_df, "run_id", "left")
        .selectExpr(
            "run_id",
            "total_compute_seconds",
            "node_count",
            "coalesce(result_rows, 0) AS result_rows",
            "try_divide(total_compute_seconds, result_rows) AS seconds_per_row",
            "try_divide(total_compute_seconds, node_count) AS seconds_per_node",
        )
    )
