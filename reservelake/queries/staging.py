"""Queries for staged file inventory, load planning and load cost estimates."""

from pyspark.sql import DataFrame, SparkSession

from reservelake.functions.arithmetic import GB
from reservelake.loading import feeds, planning
from reservelake.loading.rejects import (
    QUARANTINE_KEY,
    QuarantineTable,
    find_invalid_values,
)
from reservelake.plans.lake import Lake
from reservelake.queries.inputs import read_table
from reservelake.reports import capacity, loads, storage

_TARGET_CASES_SQL = " ".join(
    f"WHEN regexp_full_match(file_path, '{feed.pattern}') THEN '{feed.table_name}'"
    for feed in feeds.BULK_FEEDS
)
_LOADABLE_SQL = f"""
    SELECT *, CASE {_TARGET_CASES_SQL} END AS table_name
    FROM stage_files WHERE table_name IS NOT NULL
"""
_PENDING_SQL = f"""
    FROM ({_LOADABLE_SQL})
    ANTI JOIN (FROM copy_history WHERE status IN ('LOADED', 'PARTIALLY_LOADED'))
        USING (file_path, table_name, checksum)
"""


def _read_listing_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stage_files"), read_table(
        spark, data_dir, "copy_history"
    )


def list_stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged file counts and sizes by folder and target table."""
    return planning.summarize_stage_inventory(
        read_table(spark, data_dir, "stage_files")
    )


LIST_STAGE_INVENTORY_SQL = f"""
    SELECT if(contains(file_path, '/'), split_part(file_path, '/', 1), '') AS folder,
        CASE {_TARGET_CASES_SQL}
            WHEN regexp_full_match(file_path, '{feeds.LEGACY_RESULTS.pattern}')
            THEN '{feeds.LEGACY_RESULTS.table_name}' ELSE 'NONE' END AS table_name,
        count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
        min(size_bytes) AS smallest_bytes, max(size_bytes) AS largest_bytes,
        max(last_modified) AS newest_modified
    FROM stage_files GROUP BY ALL
"""


def plan_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files awaiting load and the reason each is pending."""
    return planning.explain_pending_files(*_read_listing_and_ledger(spark, data_dir))


PLAN_PENDING_FILES_SQL = f"""
    SELECT file_path, table_name, size_bytes, count(status) AS attempts,
        CASE WHEN bool_or(status IN ('LOADED', 'PARTIALLY_LOADED')) THEN 'CHANGED'
            WHEN count(status) > 0 THEN 'RETRY' ELSE 'NEW' END AS reason
    FROM ({_PENDING_SQL}) LEFT JOIN copy_history USING (file_path, table_name) GROUP BY ALL
"""


def plan_size_limited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending files, flagging those selected under a 1 GB load size limit per table."""
    pending_df = planning.pending_files(*_read_listing_and_ledger(spark, data_dir))
    return planning.flag_files_within_limit(
        pending_df.select("file_path", "table_name", "size_bytes"), GB
    )


PLAN_SIZE_LIMITED_LOAD_SQL = f"""
    SELECT file_path, table_name, size_bytes,
        (sum(size_bytes) OVER (PARTITION BY table_name ORDER BY file_path) - size_bytes)::BIGINT
            AS bytes_before,
        bytes_before < {GB} AS selected
    FROM ({_PENDING_SQL})
"""


def pipe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog and most recent load for each pipe."""
    return loads.summarize_pipe_status(*_read_listing_and_ledger(spark, data_dir))


PIPE_STATUS_SQL = f"""
    FROM (SELECT unnest({list(loads.PIPE_NAMES)}) AS pipe_name) p,
    LATERAL (SELECT count(*) AS pending_files, min(last_modified) AS oldest_pending,
                 coalesce(sum(size_bytes), 0)::BIGINT AS pending_bytes
             FROM ({_PENDING_SQL}) WHERE replace(table_name, '_RAW', '_PIPE') = p.pipe_name),
    LATERAL (SELECT count(*) AS failed_loads FROM copy_history h
             WHERE h.pipe_name = p.pipe_name AND status = 'LOAD_FAILED'),
    LATERAL (SELECT max(last_load_time) AS last_ingested_at,
                 last(file_path ORDER BY last_load_time, file_path) AS last_ingested_file
             FROM copy_history h
             WHERE h.pipe_name = p.pipe_name AND status IN ('LOADED', 'PARTIALLY_LOADED'))
"""


def estimate_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file count and load time by warehouse size for the stage and a 30 TB reporting cycle."""
    return capacity.estimate_load_durations(read_table(spark, data_dir, "stage_files"))


ESTIMATE_LOAD_PLAN_SQL = """
    WITH volumes(volume_name, bytes) AS (
        SELECT 'STAGE', coalesce(sum(size_bytes), 0)
        FROM stage_files WHERE file_path LIKE '%.parquet'
        UNION ALL SELECT 'CYCLE', 30 * 2 ** 40)
    SELECT * EXCLUDE (bytes), bytes / 2 ** 30 AS total_gb,
        ceil(bytes / (250 * 2 ** 20))::BIGINT AS estimated_files,
        ceil(estimated_files / parallel_loads)::BIGINT AS load_rounds,
        load_rounds * 5 / 3600 AS est_hours
    FROM (SELECT *, unnest(['XS', 'S', 'M', 'L', 'XL']) AS warehouse_size,
              unnest([1, 2, 4, 8, 16]) AS parallel_loads
          FROM volumes)
"""


def compare_load_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly cost of continuous and bulk loading."""
    return capacity.estimate_load_costs(read_table(spark, data_dir, "stage_files"))


COMPARE_LOAD_COSTS_SQL = f"""
    SELECT date_trunc('month', last_modified)::DATE AS month_start, count(*) AS file_count,
        file_count * 0.06 / 1000 AS continuous_credits,
        ceil(file_count / 16) * 5 / 3600 AS bulk_hours, 16 * bulk_hours AS bulk_credits
    FROM ({_LOADABLE_SQL}) GROUP BY month_start
"""


def audit_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files outside the 100-250 MB range and compute the target file count per stage folder."""
    return storage.check_file_sizes(read_table(spark, data_dir, "stage_files"))


AUDIT_FILE_SIZES_SQL = """
    SELECT regexp_replace(file_path, '/?[^/]*$', '') AS folder, count(*) AS file_count,
        sum(size_bytes)::BIGINT AS total_bytes,
        count(*) FILTER (size_bytes < 100 * 2 ** 20) AS too_small,
        count(*) FILTER (size_bytes > 250 * 2 ** 20) AS too_large,
        greatest(ceil(sum(size_bytes) / (250 * 2 ** 20)), 1)::BIGINT AS target_files
    FROM stage_files WHERE file_path LIKE '%.parquet' OR file_path LIKE '%.csv.gz' GROUP BY ALL
"""


def quarantine_parquet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the staged Parquet values that cause a row to be rejected."""
    invalid_results_df = find_invalid_values(
        read_table(spark, data_dir, "staged_results"), feeds.RESULTS
    )
    invalid_cashflows_df = find_invalid_values(
        read_table(spark, data_dir, "staged_cashflows"), feeds.CASHFLOWS
    )
    quarantine = QuarantineTable(spark, Lake.scratch(spark).path("raw", "quarantine"))
    quarantine.add(invalid_results_df.unionByName(invalid_cashflows_df))
    return quarantine.read().select(*QUARANTINE_KEY, "error_kind")


# Unpivot the staged table {table} to one row per value and validate each value as a string.
_INVALID_VALUES_SQL = """
    SELECT '{feed.table_name}' AS table_name, file_path, row_no, column_name,
        CASE WHEN column_name LIKE '%_id' OR column_name = 'reporting_standard'
                THEN if(text IS NULL, 'MISSING', NULL)
            WHEN text IS NULL
                THEN if(column_name IN ('valuation_date', 'projection_month'), 'MISSING', NULL)
            WHEN column_name = 'valuation_date'
                THEN if(strftime(TRY_CAST(text AS DATE), '%Y-%m-%d') = text, NULL, 'BAD_DATE')
            WHEN NOT isfinite(TRY_CAST(text AS DOUBLE)) THEN 'NOT_FINITE'
            WHEN abs(TRY_CAST(text AS DOUBLE)) >= CASE column_name WHEN 'projection_month' THEN 1e6
                WHEN 'discount_factor' THEN 9999.999999995 ELSE 1e16 END THEN 'OUT_OF_RANGE'
        END AS error_kind
    FROM (SELECT file_path, row_no, COLUMNS(* EXCLUDE (file_path, row_no))::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_path, row_no))))
    WHERE regexp_full_match(file_path, '{feed.pattern}') AND error_kind IS NOT NULL
"""
INVALID_RESULT_VALUES_SQL = _INVALID_VALUES_SQL.format(
    table="staged_results", feed=feeds.RESULTS
)
INVALID_CASHFLOW_VALUES_SQL = _INVALID_VALUES_SQL.format(
    table="staged_cashflows", feed=feeds.CASHFLOWS
)
QUARANTINE_PARQUET_REJECTS_SQL = (
    f"{INVALID_RESULT_VALUES_SQL} UNION ALL {INVALID_CASHFLOW_VALUES_SQL}"
)
