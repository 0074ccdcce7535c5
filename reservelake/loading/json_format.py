"""Reader for JSON files containing an array of records or a single record."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from reservelake.loading.conversions import (
    Conversion,
    ErrorKind,
    convert_records,
    from_text,
    raw_column_name,
)
from reservelake.sources.stage import Stage, StagedFile

# Spark exposes this only as a session config, not as a parser option.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "invalid",
}


@dataclass(frozen=True)
class JsonFormat:
    """Maps JSON keys to columns by exact name and validates each value's JSON type.

    For duplicate keys, the last value is used. A file can only be validated as a whole, so each is
    parsed as a single document. This suits configuration payloads; use a splittable format such as
    Parquet or CSV for bulk data.
    """

    def read(
        self, stage: Stage, files: Sequence[StagedFile], schema: StructType
    ) -> DataFrame:
        """Convert each element to a record. A malformed file yields one reject with no ``row_no``."""
        stage.spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, True)
        reader = stage.spark.read.format("text").option("wholetext", True)
        file_contents = stage.read(reader, files, "value")
        documents = file_contents.select(
            "file_path", _parse_json_records(F.col("value")).alias("elements")
        )
        elements = documents.selectExpr(
            "file_path",
            "elements IS NULL AS is_invalid",
            "posexplode(coalesce(elements, array(NULL))) AS (position, element)",
        )
        extracted_fields = elements.selectExpr(
            "*",
            *(
                f"try_variant_get(element, '$.{name}') AS {name}"
                for name in schema.names
            ),
        )
        records = extracted_fields.selectExpr(
            *elements.columns,
            "IF(is_invalid, NULL, position + 1L) AS row_no",
            *(
                f"IF(is_variant_null({f.name}), NULL, {f.name}) AS {raw_column_name(f)}"
                for f in schema
            ),
        )
        record_error_sql = f"""
            CASE WHEN is_invalid THEN '{ErrorKind.UNREADABLE_FILE}'
                 WHEN try_cast(element AS map<string, variant>) IS NULL THEN '{ErrorKind.NOT_AN_OBJECT}'
            END"""
        return convert_records(
            records,
            schema,
            _build_json_conversion,
            original="to_json(element)",
            record_fault=record_error_sql,
        )


def _parse_json_records(json_text: Column) -> Column:
    """Parse a document into an array of variants, preserving JSON types; null if malformed.

    Spark stops parsing after the first complete value. To detect trailing content, the text is
    wrapped in an object ending in a sentinel key that is only reached if nothing follows the value.
    """
    sentinel_key = f"end_{uuid.uuid4().hex}"
    is_array = json_text.rlike(r"\A\s*\[")
    json_array = F.when(is_array, json_text).otherwise(
        F.concat(F.lit("["), json_text, F.lit("]"))
    )
    parsed = F.from_json(
        F.concat(F.lit('{"elements":'), json_array, F.lit(f',"{sentinel_key}":true}}')),
        f"elements array<variant>, {sentinel_key} boolean, invalid string",
        STRICT_JSON_OPTIONS,
    )

    def get_elements_if_valid(document: Column) -> Column:
        is_single_value = is_array | (F.array_size(document["elements"]) == 1)
        is_valid = (
            document["invalid"].isNull() & document[sentinel_key] & is_single_value
        )
        return F.when(is_valid, document["elements"])

    # Wrap in a single-element array so that Spark parses once rather than once per field access.
    return F.transform(F.array(parsed), get_elements_if_valid)[0]


def _build_json_conversion(field: StructField) -> Conversion:
    raw_col = raw_column_name(field)
    variant_type = f"schema_of_variant({raw_col})"
    value = from_text(f"try_cast({raw_col} AS string)", field).value
    match field.dataType:
        case ArrayType():
            value = f"try_cast({raw_col} AS array<string>)"
            has_no_nulls = f"array_size(array_compact({value})) = array_size({value})"
            is_compatible = (
                f"{variant_type} IN ('ARRAY<STRING>', 'ARRAY<VOID>') AND {has_no_nulls}"
            )
        case DecimalType():
            value = f"try_cast({raw_col} AS {field.dataType.simpleString()})"
            is_compatible = f"{variant_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        case IntegralType():
            is_compatible = f"{variant_type} = 'BIGINT'"
        case _:
            is_compatible = f"{variant_type} = 'STRING'"
    return Conversion(f"CASE WHEN {is_compatible} THEN {value} END")
