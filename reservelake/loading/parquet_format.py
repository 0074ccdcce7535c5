"""Reader for Parquet files that maps columns to the target schema by name."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from reservelake.loading.conversions import (
    NULL_STRING_SQL,
    Conversion,
    ErrorKind,
    convert_records,
    from_number,
    from_text,
    raw_column_name,
)
from reservelake.loading.damaged_files import reject_files
from reservelake.schemas import TEXT, to_source_schema
from reservelake.sources.arrow_io import to_spark_type
from reservelake.sources.stage import Stage, StagedFile, files_to_dataframe


@dataclass(frozen=True)
class ParquetFormat:
    """Maps columns by name, regardless of case, order and source type.

    Extra columns are ignored and missing columns are null.
    """

    def read(
        self, stage: Stage, files: Sequence[StagedFile], schema: StructType
    ) -> DataFrame:
        """Read and convert the files, using one scan per distinct read schema."""
        files_by_schema = defaultdict(list)
        unreadable_files = []
        for file in _infer_read_schemas(stage, files, schema):
            (
                files_by_schema[file.layout]
                if file.problem is None
                else unreadable_files
            ).append(file)
        dfs = [
            convert_typed_rows(_scan(stage, group, read_schema), schema)
            for read_schema, group in files_by_schema.items()
        ]
        if unreadable_files:
            dfs.append(reject_files(stage.spark, unreadable_files, schema))
        return reduce(DataFrame.unionByName, dfs)


def convert_typed_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert typed source columns to ``schema``. ``df`` must have ``file_path`` and ``row_no``."""
    source_types = {
        field.name: field.dataType for field in df.schema if field.name in schema.names
    }
    temporal_types = (DateType, TimestampNTZType)

    def build_conversion(field: StructField) -> Conversion:
        raw_col = raw_column_name(field)
        type_pair = (source_types.get(field.name), field.dataType)
        if all(isinstance(data_type, NumericType) for data_type in type_pair):
            return from_number(raw_col, source_types[field.name], field)
        if all(isinstance(data_type, temporal_types) for data_type in type_pair):
            return Conversion(f"CAST({raw_col} AS {field.dataType.simpleString()})")
        conversion = from_text(f"string({raw_col})", field)
        if isinstance(field.dataType, DateType):
            return conversion._replace(fault=f"'{ErrorKind.BAD_DATE}'")
        return conversion

    records = df.selectExpr(
        "file_path",
        "row_no",
        *(
            f"{f.name if f.name in source_types else NULL_STRING_SQL} AS {raw_column_name(f)}"
            for f in schema
        ),
    )
    raw_fields_sql = ", ".join(
        f"{raw_column_name(field)} AS {field.name}" for field in schema
    )
    return convert_records(
        records, schema, build_conversion, original=f"to_json(struct({raw_fields_sql}))"
    )


def _scan(stage: Stage, files: Sequence[StagedFile], read_schema: str) -> DataFrame:
    reader = stage.spark.read.format("parquet").schema(read_schema)
    df = stage.read(reader, files, "*", "_metadata.row_index + 1 AS row_no")
    return df.toDF(*(name.lower() for name in df.columns))


def _infer_read_schemas(
    stage: Stage, files: Sequence[StagedFile], schema: StructType
) -> list[Row]:
    """Return each file with its read schema (``layout``) or an error message (``problem``).

    Spark's reader already matches names and fills in missing columns, but a single file with a
    different column type or a corrupt footer would fail the scan for all files.
    """
    default_types = {
        field.name: field.dataType.simpleString() for field in to_source_schema(schema)
    }
    is_case_sensitive = (
        stage.spark.conf.get("spark.sql.caseSensitive").lower() == "true"
    )

    def infer_file_schema(_: str, stream: pa.NativeFile) -> dict[str, str]:
        fields_by_name = defaultdict(list)
        for field in pq.ParquetFile(
            stream, coerce_int96_timestamp_unit="us"
        ).schema_arrow:
            fields_by_name[field.name.lower()].append(field)
        column_defs = []
        for name, default_type in default_types.items():
            match fields_by_name[name]:
                case []:
                    column_defs.append(f"{name} {default_type}")
                case [field] if not pa.types.is_null(field.type):
                    column_name = field.name if is_case_sensitive else name
                    column_defs.append(f"{column_name} {to_spark_type(field.type)}")
                case [_, _, *_]:
                    raise ValueError(f"Several columns are called {name}")
        return {"layout": ", ".join(column_defs)}

    return stage.inspect_files(
        files_to_dataframe(stage.spark, files), infer_file_schema, layout=TEXT
    ).collect()
