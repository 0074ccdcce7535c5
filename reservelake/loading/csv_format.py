"""Reader for plain or compressed CSV files with one record per line.

Spark's CSV reader drops blank lines, repairs malformed quotes, supports only one null token and
applies one header to all files. A load must account for every line, so lines are split with SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from reservelake.functions.sql_text import string_literal
from reservelake.loading.conversions import (
    ErrorKind,
    convert_records,
    from_text,
    raw_column_name,
)
from reservelake.loading.damaged_files import reject_files
from reservelake.sources.arrow_io import infer_codec
from reservelake.sources.stage import Stage, StagedFile
from reservelake.sources.text_files import (
    is_short_file,
    read_short_files,
    scan_long_files,
)

# Strings that represent null in source files.
NULL_TOKENS = ("", "NULL", "null", "NA")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?: *+"{_QUOTED_CONTENT_PATTERN}" *+|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
FIELD_CONTENT_PATTERN = f' *+"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)"?+ *+,'


@dataclass(frozen=True)
class CsvFormat:
    """Reads comma-separated fields, optionally double-quoted and padded with spaces.

    Line 1 is a header. With ``by_header``, fields are mapped by each file's header names, ignoring
    case and order; otherwise the header is skipped and fields are mapped by position. Without
    ``exact_field_count``, extra fields are ignored and missing fields are null.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    by_header: bool = False
    exact_field_count: bool = True

    def read(
        self, stage: Stage, files: Sequence[StagedFile], schema: StructType
    ) -> DataFrame:
        """Parse all lines after the header in a single pass. ``row_no`` is the line number.

        Records from large files have a null ``row_no`` and still include the header. They have
        extra columns that ``parsing.write_rows_and_rejects`` uses to assign line numbers and drop
        the header.
        """
        dfs = []
        if empty_files := {
            file
            for file in files
            if not file.size_bytes and infer_codec(file.file_path)
        }:
            make_error_row = Row(*StagedFile._fields, "problem")
            error_rows = [
                make_error_row(*file[:3], "The file is empty") for file in empty_files
            ]
            dfs.append(reject_files(stage.spark, error_rows, schema))
        if small_files := [
            file for file in files if is_short_file(file) and file not in empty_files
        ]:
            lines = read_short_files(stage, small_files).filter("line_no > 1")
            dfs.append(
                self._convert(lines.withColumnRenamed("line_no", "row_no"), schema)
            )
        if large_files := [file for file in files if not is_short_file(file)]:
            lines = scan_long_files(stage, large_files).selectExpr(
                "*", "bigint(NULL) AS row_no"
            )
            dfs.append(self._convert(lines, schema, "block", "serial", "may_be_header"))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _convert(
        self, lines: DataFrame, schema: StructType, *passthrough_cols: str
    ) -> DataFrame:
        records = lines.selectExpr("*", f"{_split_fields_sql('line_text')} AS fields")
        error_conditions = {ErrorKind.BAD_QUOTING: "fields IS NULL"}
        ordered_fields = "fields"
        expected_count = len(schema)
        if self.by_header:
            records = records.selectExpr(
                "*", f"{_split_fields_sql('lower(header)')} AS names"
            )
            field_by_name = "get(fields, int(array_position(names, name)) - 1)"
            ordered_fields = (
                f"transform({_string_array_sql(schema.names)}, name -> {field_by_name})"
            )
            expected_count = "array_size(names)"
            error_conditions[ErrorKind.BAD_HEADER] = "names IS NULL"
        if self.exact_field_count:
            error_conditions[ErrorKind.FIELD_COUNT] = (
                f"array_size(fields) != {expected_count}"
            )

        # Replace null tokens in a single array transform. Doing it per column would generate a
        # method too large for the JVM to compile.
        is_null_token = f"array_contains({_string_array_sql(self.null_tokens)}, text)"
        cleaned_fields = f"transform({ordered_fields}, text -> IF({is_null_token}, NULL, text)) AS texts"
        raw_exprs = (
            f"get(texts, {i}) AS {raw_column_name(field)}"
            for i, field in enumerate(schema)
        )
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{kind}'"
            for kind, condition in error_conditions.items()
        )
        return convert_records(
            records.selectExpr("*", cleaned_fields).selectExpr("*", *raw_exprs),
            schema,
            lambda field: from_text(raw_column_name(field), field),
            original="line_text",
            record_fault=f"CASE {when_clauses} END",
            carried=passthrough_cols,
        )


TOLERANT_CSV = CsvFormat(null_tokens=(*NULL_TOKENS, "N/A"), exact_field_count=False)


def _split_fields_sql(line: str) -> str:
    """Build SQL that splits a line into trimmed, unquoted fields, or null on malformed quoting."""
    extracted_fields = (
        f"regexp_extract_all({line} || ',', {string_literal(FIELD_CONTENT_PATTERN)}, 1)"
    )
    return f"""
        CASE WHEN NOT contains({line}, '"') AND NOT contains({line}, ' ') THEN split({line}, ',')
             WHEN NOT contains({line}, '"') THEN transform(split({line}, ','), text -> trim(text))
             WHEN {line} RLIKE {string_literal(VALID_LINE_PATTERN)}
             THEN transform({extracted_fields}, text -> trim(replace(text, '""', '"')))
        END"""


def _string_array_sql(values: Sequence[str]) -> str:
    return f"CAST(array({', '.join(map(string_literal, values))}) AS array<string>)"
