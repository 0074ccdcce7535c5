"""Schemas for the raw tables and operational logs.

Non-nullable fields are required: the loaders reject rows where they are missing. In field metadata,
``digits`` is the maximum number of digits in an integer column and ``comment`` is its description.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIMESTAMP = TimestampNTZType()
COUNT = LongType()
FLAG = BooleanType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

RESULTS_RAW = "ACTUARIAL_RESULTS_RAW"
CASHFLOWS_RAW = "CASHFLOW_PROJECTIONS_RAW"
RUN_METADATA_RAW = "RUN_METADATA_RAW"

IFRS17 = "IFRS17"
USGAAP = "USGAAP"
BASE_SCENARIO = "BASE"
COMPLETED = "COMPLETED"
PROJECTION_MONTHS = 360

RESULT_AMOUNTS = (
    "present_value_future_cashflows",
    "contractual_service_margin",
    "loss_component",
    "risk_adjustment",
    "best_estimate_liability",
    "insurance_revenue",
    "insurance_service_expense",
)
CASHFLOW_AMOUNTS = (
    "premium_inflow",
    "claim_outflow",
    "expense_outflow",
    "investment_income",
    "net_cashflow",
)

# Natural keys. Uniqueness is not enforced: reloading a file creates duplicate rows.
RESULT_KEY = ("run_id", "scenario_id", "model_point_id", "reporting_standard")
PROJECTION_KEY = ("run_id", "model_point_id")
CASHFLOW_KEY = (*PROJECTION_KEY, "projection_month")
COHORT_KEY = ("cohort_id", "valuation_date", "reporting_standard")

COLUMN_COMMENTS = {
    "run_id": "The run of the model that produced the row",
    "scenario_id": "The economic scenario; BASE is the one without a stress",
    "model_point_id": "The policy, or group of like policies, that was valued",
    "cohort_id": "The group of contracts that is reported on together",
    "valuation_date": "The balance sheet date of the valuation",
    "reporting_standard": "The accounting rules applied, IFRS17 or USGAAP",
    "present_value_future_cashflows": "The worth of the expected cash flows at the valuation date",
    "contractual_service_margin": "Profit that is not earned yet (CSM)",
    "loss_component": "The loss recognized on an onerous contract",
    "risk_adjustment": "The allowance for uncertainty other than financial (RA)",
    "best_estimate_liability": "The liability without any margin (BEL)",
    "insurance_revenue": "Revenue for the cover provided in the period",
    "insurance_service_expense": "Claims and costs of the cover provided in the period",
    "projection_month": "Months after the valuation date, from 1",
    "premium_inflow": "Premiums expected in the month",
    "claim_outflow": "Claims expected in the month",
    "expense_outflow": "Expenses expected in the month",
    "investment_income": "Return on assets expected in the month",
    "net_cashflow": "Premiums and investment income less claims and expenses",
    "discount_factor": "What one unit paid in the month is worth at the valuation date",
    "run_start_ts": "When the run started, in UTC",
    "run_end_ts": "When the run ended, in UTC; null while it lasts",
    "status": "RUNNING, COMPLETED or FAILED",
    "model_version": "The release of the model that ran",
    "scenario_count": "How many scenarios the run covered",
    "model_point_count": "How many result rows the run declares",
    "node_count": "How many grid nodes worked on the run",
    "total_compute_seconds": "Compute time summed over all nodes",
    "loaded_at": "When the row was loaded, in UTC",
}


def build_commented_schema(fields: Iterable[StructField]) -> StructType:
    """Build a schema, adding comment metadata to the fields listed in ``COLUMN_COMMENTS``."""

    def with_comment(field: StructField) -> StructField:
        comment = (
            {"comment": COLUMN_COMMENTS[field.name]}
            if field.name in COLUMN_COMMENTS
            else {}
        )
        return StructField(
            field.name, field.dataType, field.nullable, field.metadata | comment
        )

    return StructType([with_comment(field) for field in fields])


def _required_field(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def _integer_field(name: str, digits: int, nullable: bool = True) -> StructField:
    data_type = IntegerType() if digits <= 9 else LongType()
    return StructField(name, data_type, nullable, {"digits": digits})


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    return StructType(
        [*(base or []), *(StructField(*column) for column in types.items())]
    )


def to_source_schema(schema: StructType) -> StructType:
    """Convert ``schema`` to the compute farm's Parquet types: double, bigint and string."""
    source_types = {
        DecimalType: DoubleType(),
        IntegerType: LongType(),
        LongType: LongType(),
    }
    return columns(
        **{field.name: source_types.get(type(field.dataType), TEXT) for field in schema}
    )


RESULTS_SCHEMA = build_commented_schema(
    [
        _required_field("run_id"),
        _required_field("scenario_id"),
        _required_field("model_point_id"),
        _required_field("cohort_id"),
        _required_field("valuation_date", DateType()),
        _required_field("reporting_standard"),
        *(StructField(name, AMOUNT) for name in RESULT_AMOUNTS),
    ]
)
RESULT_DIMENSIONS = tuple(
    name for name in RESULTS_SCHEMA.names if name not in RESULT_AMOUNTS
)

CASHFLOWS_SCHEMA = build_commented_schema(
    [
        _required_field("run_id"),
        _required_field("model_point_id"),
        _integer_field("projection_month", 6, nullable=False),
        *(StructField(name, AMOUNT) for name in CASHFLOW_AMOUNTS),
        StructField("discount_factor", DecimalType(12, 8)),
    ]
)

RUN_METADATA_SCHEMA = build_commented_schema(
    [
        _required_field("run_id"),
        _required_field("run_start_ts", TIMESTAMP),
        StructField("run_end_ts", TIMESTAMP),
        _required_field("status"),
        StructField("model_version", TEXT),
        _integer_field("scenario_count", 6),
        _integer_field("model_point_count", 10),
        _integer_field("node_count", 6),
        _integer_field("total_compute_seconds", 12),
    ]
)

RUN_CONFIG_SCHEMA = columns(RUN_METADATA_SCHEMA, scenarios=ArrayType(TEXT))

# The load ledger: one row per load and file. Bulk loads have no pipe name.
LOAD_LEDGER_SCHEMA = columns(
    load_id=LongType(),
    file_path=TEXT,
    table_name=TEXT,
    pipe_name=TEXT,
    last_load_time=TIMESTAMP,
    status=TEXT,
    file_size=COUNT,
    checksum=TEXT,
    row_parsed=COUNT,
    row_count=COUNT,
    error_count=COUNT,
    first_error_message=TEXT,
    first_error_line=COUNT,
    first_error_column=TEXT,
)

# One row per staged file. The checksum changes when the file is replaced.
STAGE_LISTING_SCHEMA = columns(
    file_path=TEXT, size_bytes=COUNT, checksum=TEXT, last_modified=TIMESTAMP
)

# One row per task execution or table refresh. The parent is the execution that triggered it.
JOB_HISTORY_SCHEMA = columns(
    job_id=LongType(),
    parent_job_id=LongType(),
    job_kind=TEXT,
    job_name=TEXT,
    database_name=TEXT,
    schema_name=TEXT,
    job_state=TEXT,
    scheduled_time=TIMESTAMP,
    completed_time=TIMESTAMP,
    error_code=TEXT,
    error_message=TEXT,
)

# Usage records for warehouses (compute) and pipes (continuous loaders).
METERING_SCHEMA = columns(
    service_type=TEXT,
    service_name=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    credits_used=DecimalType(18, 6),
    credits_used_compute=DecimalType(18, 6),
    credits_used_cloud_services=DecimalType(18, 6),
    files_inserted=COUNT,
    bytes_inserted=COUNT,
)

# One row per table, including dropped tables, with its time travel and fail-safe storage.
TABLE_STORAGE_SCHEMA = columns(
    table_id=LongType(),
    table_catalog=TEXT,
    table_schema=TEXT,
    table_name=TEXT,
    row_count=COUNT,
    bytes=COUNT,
    active_bytes=COUNT,
    time_travel_bytes=COUNT,
    failsafe_bytes=COUNT,
    deleted=FLAG,
)

# Row-level access grants for published data. "*" is a wildcard for the standard or cohort.
ENTITLEMENTS = columns(
    consumer_id=TEXT, reporting_standard=TEXT, cohort_id=TEXT, revoked=FLAG
)
