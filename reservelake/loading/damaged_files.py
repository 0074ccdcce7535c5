"""Detect and reject corrupt files so that they don't block the rest of a load."""

import zlib
from collections.abc import Sequence
from contextlib import suppress
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from reservelake.functions.arithmetic import KB
from reservelake.loading.conversions import (
    Conversion,
    ErrorKind,
    FileFormat,
    convert_records,
    raw_column_name,
)
from reservelake.sources.stage import Stage, StagedFile, files_to_dataframe

# Spark's error condition for a scan that fails in the middle of a file.
READ_FAILURE = "FAILED_READ_FILE"


def is_read_failure(error: Exception) -> bool:
    """Return whether a job failure was caused by a file read error."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        with suppress(Py4JError):
            if (cause.getCondition() or "").startswith(READ_FAILURE):
                return True
        cause = cause.getCause()
    return False


def reject_files(
    spark: SparkSession, files: Sequence[Row], schema: StructType
) -> DataFrame:
    """Return one rejected record per file, with its ``problem`` message and a null row number."""
    records = files_to_dataframe(
        spark, files, problem=[file.problem for file in files]
    ).selectExpr(
        "file_path",
        "CAST(NULL AS bigint) AS row_no",
        "problem",
        *(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {raw_column_name(f)}"
            for f in schema
        ),
    )
    return convert_records(
        records,
        schema,
        lambda field: Conversion(raw_column_name(field)),
        original="problem",
        record_fault=f"'{ErrorKind.UNREADABLE_FILE}'",
    )


class IntegrityCheckedFormat:
    """Format wrapper that first reads each gzip and Parquet file in full and rejects corrupt ones.

    This costs a second pass over the data, so it is only used as a fallback after a failed scan.
    Spark's ``ignoreCorruptFiles`` would silently drop the remainder of a corrupt file.
    """

    def __init__(self, file_format: FileFormat):
        self.file_format = file_format

    def read(
        self, stage: Stage, files: Sequence[StagedFile], schema: StructType
    ) -> DataFrame:
        """Return the records from readable ``files``, plus one reject per corrupt file."""

        def validate_gzip(stream: pa.NativeFile) -> None:
            decompressor = zlib.decompressobj(wbits=31)
            while chunk := decompressor.unused_data or stream.read(16 * KB):
                decompressor = (
                    zlib.decompressobj(wbits=31) if decompressor.eof else decompressor
                )
                decompressor.decompress(chunk)
            if not decompressor.eof:
                raise ValueError("The gzip file is cut off")

        def validate_file(path: str, stream: pa.NativeFile) -> dict:
            try:
                if path.endswith(".gz"):
                    validate_gzip(stream)
                elif path.endswith(".parquet"):
                    parquet_file = pq.ParquetFile(stream)
                    if (
                        sum(map(len, parquet_file.iter_batches()))
                        != parquet_file.metadata.num_rows
                    ):
                        raise ValueError(
                            "The file holds fewer rows than its footer says"
                        )
            except (zlib.error, pa.ArrowNotImplementedError) as error:
                raise ValueError(error) from error
            return {}

        checked_files = stage.inspect_files(
            files_to_dataframe(stage.spark, files), validate_file
        ).collect()
        dfs = []
        if readable_files := [file for file in checked_files if file.problem is None]:
            dfs.append(self.file_format.read(stage, readable_files, schema))
        if corrupt_files := [
            file for file in checked_files if file.problem is not None
        ]:
            dfs.append(reject_files(stage.spark, corrupt_files, schema))
        # Records from large text files have position columns that file-level rejects lack.
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
