"""Type conversion rules for source values, and the validation errors that reject a record.

Spark's casts are too lenient for a load (they accept ``2025-1`` as a date), so strings are first
validated against a regex. The rules are SQL strings: a table has a dozen columns with several
conditions each, and building those with the Column API takes longer than loading a small batch.
"""

from collections.abc import Callable, Sequence
from enum import StrEnum
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reservelake.functions.arithmetic import double_to_decimal
from reservelake.functions.sql_text import string_literal
from reservelake.sources.stage import Stage, StagedFile

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
AMOUNT_PATTERN = "[+-]?[0-9]+(?:[.][0-9]+)?"
NULL_STRING_SQL = "CAST(NULL AS string)"


class ErrorKind(StrEnum):
    """Reason a record was rejected. The first five are column-level, the rest record-level."""

    MISSING = "MISSING"
    BAD_VALUE = "BAD_VALUE"
    BAD_DATE = "BAD_DATE"
    NOT_FINITE = "NOT_FINITE"
    OUT_OF_RANGE = "OUT_OF_RANGE"
    BAD_QUOTING = "BAD_QUOTING"
    BAD_HEADER = "BAD_HEADER"
    FIELD_COUNT = "FIELD_COUNT"
    NOT_AN_OBJECT = "NOT_AN_OBJECT"
    UNREADABLE_FILE = "UNREADABLE_FILE"


class FileFormat(Protocol):
    """Interface for reading files into records with a target schema."""

    def read(
        self, stage: Stage, files: Sequence[StagedFile], schema: StructType
    ) -> DataFrame:
        """Return all valid and rejected records in ``files``, as produced by ``convert_records``."""


class Conversion(NamedTuple):
    """SQL expressions for a converted value (null on failure) and the error kind to report."""

    value: str
    fault: str = f"'{ErrorKind.BAD_VALUE}'"


def raw_column_name(field: StructField) -> str:
    """Return the name of the column in which a format provides the raw value of ``field``."""
    return f"raw_{field.name}"


def from_text(text_sql: str, field: StructField) -> Conversion:
    """Build the conversion for a string expression. String columns pass through unchanged."""
    match field.dataType:
        case DateType():
            pattern = DATE_PATTERN
        case TimestampNTZType():
            pattern = TIMESTAMP_PATTERN
        case DecimalType():
            pattern = AMOUNT_PATTERN
        case IntegralType():
            pattern = f"[+-]?[0-9]{{1,{field.metadata['digits']}}}"
        case _:
            return Conversion(text_sql)
    anchored_pattern = string_literal(rf"\A{pattern}\z")
    return Conversion(
        f"CASE WHEN {text_sql} RLIKE {anchored_pattern} THEN {_try_cast(text_sql, field)} END"
    )


def from_number(
    number_sql: str, source_type: DataType, field: StructField
) -> Conversion:
    """Build a numeric conversion that rounds the shortest decimal form half away from zero."""
    if isinstance(field.dataType, IntegralType):
        value = _try_cast(
            f"try_cast({number_sql} AS decimal({field.metadata['digits']}, 0))", field
        )
    elif isinstance(source_type, DoubleType) and isinstance(
        field.dataType, DecimalType
    ):
        value = double_to_decimal(number_sql, field.dataType)
    else:
        value = _try_cast(number_sql, field)
    is_finite = f"abs(double({number_sql})) < double('Infinity')"
    return Conversion(
        value, f"IF({is_finite}, '{ErrorKind.OUT_OF_RANGE}', '{ErrorKind.NOT_FINITE}')"
    )


def convert_records(
    records: DataFrame,
    schema: StructType,
    build_conversion: Callable[[StructField], Conversion],
    *,
    original: str,
    record_fault: str = NULL_STRING_SQL,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Convert raw records to ``schema`` and flag those that fail validation.

    The input must have ``file_path``, ``row_no`` and one ``raw_column_name`` column per field.
    The result has ``file_path``, ``row_no``, the fields of ``schema``, ``is_rejected``, and two
    columns that are null for valid records: ``faults`` (the errors, in column order) and
    ``rejected_record`` (the value of the SQL expression ``original``).

    ``record_fault`` is a SQL expression for a record-level error, which takes precedence over
    column-level errors. The columns in ``carried`` are passed through unchanged.
    """
    value_exprs = []
    error_conditions = []
    column_errors = []
    for field in schema:
        raw_col = raw_column_name(field)
        conversion = build_conversion(field)
        is_invalid = f"{field.name} IS NULL" + (
            f" AND {raw_col} IS NOT NULL" if field.nullable else ""
        )
        error_kind = f"IF({raw_col} IS NULL, '{ErrorKind.MISSING}', {conversion.fault})"
        value_exprs.append(f"{conversion.value} AS {field.name}")
        error_conditions.append(is_invalid)
        column_errors.append(
            f"IF({is_invalid}, {_error_struct_sql(string_literal(field.name), error_kind)}, NULL)"
        )
    errors_sql = f"""
        CASE WHEN record_fault IS NOT NULL THEN array({_error_struct_sql(NULL_STRING_SQL, "record_fault")})
             WHEN is_rejected THEN array_compact(array({", ".join(column_errors)}))
        END"""
    return (
        records.selectExpr("*", *value_exprs, f"{record_fault} AS record_fault")
        .selectExpr(
            "*",
            f"record_fault IS NOT NULL OR {' OR '.join(error_conditions)} AS is_rejected",
        )
        .selectExpr(
            "file_path",
            "row_no",
            *carried,
            *schema.names,
            "is_rejected",
            f"{errors_sql} AS faults",
            f"IF(is_rejected, {original}, NULL) AS rejected_record",
        )
    )


def _try_cast(value: str, field: StructField) -> str:
    return f"try_cast({value} AS {field.dataType.simpleString()})"


def _error_struct_sql(column_name: str, error_kind: str) -> str:
    return f"named_struct('column_name', {column_name}, 'error_kind', {error_kind})"
