"""Synthetic input tables covering the edge cases their schemas allow.

Values are sampled from small sets, so ties, duplicate keys and duplicate rows are common. The sets
include nulls, empty and non-ASCII strings, maximum amounts and timestamps exactly on report
boundaries. Sampling is skewed so that the first value of each set fills over a third of the rows.
"""

import math
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reservelake import schemas
from reservelake.queries.inputs import RAW_TABLES, REPORT_TIME, TABLE_SCHEMAS

MB = 2**20
# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = ["", " ", "é", "x" * 300, "～", "\U0001f4c8"]
RUNS = ["R1", "R2", "R10", "r1", *EDGE_CASE_STRINGS]
POINTS = ["P1", "P2", "P3", *EDGE_CASE_STRINGS]
COHORTS = ["C1", "C2", "*", "", "É"]
STANDARDS = ["IFRS17", "USGAAP", "USGAAP", "ifrs17", "IFRS17 "]
LABELS = {
    "run_id": RUNS,
    "scenario_id": ["BASE", "UP", "base", ""],
    "model_point_id": POINTS,
    "cohort_id": COHORTS,
    "reporting_standard": STANDARDS,
}
AMOUNTS = [
    *map(
        Decimal,
        ["200", "0", "0.01", "-0.01", "-200", "123456.78", "9999999999999999.99"],
    ),
    None,
]
DOUBLES = [*[2.675, -0.005, 1e15 + 0.125, None] * 10, math.nan, -math.inf, 1e16]
CREDITS = [*map(Decimal, ["12.5", "0.00005", "-25", "0", "33.333333"]), None]
SIZES = [300 * MB, 0, 1, 100 * MB, 250 * MB, 250 * MB + 1, 2**40]
TIME_BOUNDARIES = [
    *(REPORT_TIME - timedelta(days=days) for days in (0, 1, 7, 30)),
    datetime(2025, 8, 1),
    datetime(2026, 1, 1),
]
TIMES = [
    ts + timedelta(seconds=offset)
    for ts in TIME_BOUNDARIES
    for offset in (0, -1e-6, 60, 300.5)
]
PATHS = [
    f"{folder}{template.format(i)}"
    for folder in ("a/b/", "a/", "", "é/")
    for template in (
        "actuarial_results_{}.parquet",
        "cashflow_projections_{}.parquet",
        "cashflow_projections_actuarial_results_{}.parquet",
        "run_metadata_{}.csv",
        "results_{}.csv.gz",
        "RUN_METADATA_{}.CSV",
    )
    for i in range(3)
]
PIPES = ["ACTUARIAL_RESULTS_PIPE", "RUN_METADATA_PIPE", "CASHFLOW_OLD_PIPE", None]


def write_edge_case_tables(folder: Path, rows: int = 400, seed: int = 7) -> None:
    """Write each input table as a directory of three Parquet files, scaled by ``rows``."""
    write = partial(_write_table, folder, random.Random(seed))
    for write_group in (_write_raw_tables, _write_stage_tables, _write_logs):
        write_group(write, rows)


def _write_table(
    folder: Path,
    draw: random.Random,
    name: str,
    count: int,
    distinct: dict[str, Sequence] | None = None,
    **choices: Sequence,
) -> None:
    def sample_value(options: Sequence) -> object:
        return options[0] if draw.random() < 1 / 3 else draw.choice(options)

    sampled_columns = {
        column: [sample_value(options) for _ in range(count)]
        for column, options in choices.items()
    }
    distinct_columns = {
        column: list(values)[:count] for column, values in (distinct or {}).items()
    }
    table = pa.table(
        sampled_columns | distinct_columns,
        to_arrow_schema(TABLE_SCHEMAS[name].toNullable()),
    )
    table_dir = folder / f"{name}.parquet"
    rows_per_file = math.ceil(count / 3)
    table_dir.mkdir()
    for part in range(3):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            table_dir / f"{part}.parquet",
        )


def _write_raw_tables(write: Callable, rows: int) -> None:
    write(
        "actuarial_results",
        rows * 3,
        **LABELS,
        valuation_date=[date(2025, 12, 31), date(2024, 2, 29), date(2025, 6, 30)],
        **dict.fromkeys(schemas.RESULT_AMOUNTS, AMOUNTS),
        loaded_at=TIMES,
    )
    write(
        "cashflow_projections",
        rows * 3,
        run_id=[*RUNS, "unvalued"],
        model_point_id=POINTS,
        projection_month=[1, 2, 3, 12, 13, 60, 61, 360, 361, 0, -1],
        **dict.fromkeys(schemas.CASHFLOW_AMOUNTS, AMOUNTS),
        discount_factor=[
            *map(Decimal, ["0.99673694", "0.5", "-9999.99999999", "0"]),
            None,
        ],
        loaded_at=TIMES,
    )
    write(
        "run_metadata",
        rows // 20,
        run_id=[*RUNS[:-2], "without results"],
        run_start_ts=TIMES[:2],
        run_end_ts=[*TIMES[:2], None],
        status=["COMPLETED", "RUNNING", "completed"],
        model_version=["v1", None, *EDGE_CASE_STRINGS],
        **dict.fromkeys(
            schemas.RUN_METADATA_SCHEMA.names[5:], [8, 0, -1, 30, 999_999, None]
        ),
        loaded_at=TIMES,
    )


def _write_stage_tables(write: Callable, rows: int) -> None:
    write(
        "staged_results",
        rows,
        {"row_no": range(1, rows + 1)},
        file_path=PATHS,
        **{name: [*options * 5, None] for name, options in LABELS.items()},
        valuation_date=[
            *["2025-12-31", "2024-02-29"] * 10,
            "2025-02-29",
            "2025-1-1",
            "",
            None,
        ],
        **dict.fromkeys(schemas.RESULT_AMOUNTS, DOUBLES),
    )
    write(
        "staged_cashflows",
        rows,
        {"row_no": range(1, rows + 1)},
        file_path=PATHS[3:],
        run_id=[*RUNS, None],
        model_point_id=POINTS,
        projection_month=[*[1, -999_999] * 8, 1_000_000, None],
        **dict.fromkeys(schemas.CASHFLOW_AMOUNTS, DOUBLES),
        discount_factor=[*[0.123456785, None] * 8, 9999.999999996, math.nan],
    )
    write(
        "staged_lines",
        rows,
        {"line_no": range(1, rows * 100, 100)},
        file_path=PATHS[12:],
        line_text=[
            "R1,BASE,P1,C1,2025-12-31,IFRS17,1.005",
            '"open',
            *EDGE_CASE_STRINGS,
        ],
    )
    write(
        "stage_files",
        min(rows, len(PATHS)),
        {"file_path": PATHS},
        size_bytes=SIZES,
        checksum=["a", "b"],
        last_modified=TIMES,
        column_names=[
            schemas.RESULTS_SCHEMA.names,
            schemas.RESULTS_SCHEMA.names[8::-1],
            ["RUN_ID", "x"],
            None,
        ],
    )


def _write_logs(write: Callable, rows: int) -> None:
    write(
        "copy_history",
        rows,
        {"load_id": range(rows)},
        file_path=PATHS,
        table_name=[*RAW_TABLES, "actuarial_results_raw"],
        pipe_name=PIPES,
        last_load_time=TIMES,
        status=["LOADED", "PARTIALLY_LOADED", "LOAD_FAILED", "loaded"],
        checksum=["a", "b", None],
        **dict.fromkeys(
            ("file_size", "row_parsed", "row_count", "error_count"), [3, None]
        ),
        first_error_line=[None, 2],
        **dict.fromkeys(
            ("first_error_message", "first_error_column"), [None, "two\nlines"]
        ),
    )
    write(
        "metering_history",
        rows,
        service_type=["WAREHOUSE", "PIPE", "PIPE", "warehouse"],
        service_name=[
            "ACTUARIAL_INGEST_WH",
            "ACTUARIAL_ANALYTICS_WH",
            "actuarial_x",
            *PIPES,
        ],
        start_time=TIMES,
        end_time=TIMES[:2],
        **dict.fromkeys(schemas.METERING_SCHEMA.names[4:7], CREDITS),
        **dict.fromkeys(("files_inserted", "bytes_inserted"), [*SIZES, None]),
    )
    write(
        "job_history",
        rows * 2,
        {"job_id": range(rows * 2)},
        parent_job_id=[*range(rows // 4), None],
        job_kind=["TASK", "REFRESH", "REFRESH"],
        job_name=[
            "TASK_ENRICH_RESULTS",
            "TASK_AGGREGATE_COHORTS",
            "RESULTS_ENRICHED_DT",
            "COHORT_SUMMARY_DT",
        ],
        database_name=["ACTUARIAL_LAB_DB", *EDGE_CASE_STRINGS],
        schema_name=["SILVER"],
        job_state=["SUCCEEDED", "FAILED", "SKIPPED", "EXECUTING"],
        scheduled_time=TIMES,
        completed_time=[*TIMES, None, None],
        **dict.fromkeys(("error_code", "error_message"), [None, "two\nlines"]),
    )
    write(
        "table_storage",
        rows // 4,
        {"table_id": range(rows)},
        table_catalog=["ACTUARIAL_LAB_DB", "ACTUARIAL_LAB_DB2", None],
        table_schema=["RAW", "raw", "SILVER", "OTHER", None],
        table_name=["T"],
        **dict.fromkeys(schemas.TABLE_STORAGE_SCHEMA.names[4:9], [*SIZES, None]),
        deleted=[False, True, None],
    )
    write(
        "entitlements",
        rows // 8,
        consumer_id=["client", "Client", "007", "a/b=c", "", "é", None],
        reporting_standard=["*", *STANDARDS, None],
        cohort_id=["*", *COHORTS, "unknown", None],
        revoked=[False, True, None],
    )
