"""File I/O inside Spark tasks, for operations that Spark's readers and writers don't support.

This module is pickled by value, so executors don't need the library installed.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Arrow's compression codecs by file extension.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


def infer_codec(path: str) -> str | None:
    """Infer the compression codec from the file extension."""
    return CODECS.get(path.rpartition(".")[2])


def resolve_arrow_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop location."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + path.lstrip("/")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    return pyarrow.fs.FileSystem.from_uri(uri)


def group_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group record batches by ``file_path``. Each file's rows must be contiguous."""

    def split_at_file_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for end in pc.run_end_encode(batch["file_path"]).run_ends.to_pylist():
                yield batch.slice(start, end - start)
                start = end

    return groupby(
        split_at_file_boundaries(), key=lambda batch: batch["file_path"][0].as_py()
    )


@contextmanager
def creating(
    file_system: pyarrow.fs.FileSystem,
    root: str,
    path: str,
    compression: str | None = "detect",
) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it to ``path`` under ``root`` on success.

    Failed or retried tasks therefore never expose a partial file. By default, files ending in
    ``.gz`` or ``.zst`` are compressed.
    """
    if ".." in path.split("/"):
        raise ValueError(f"{path!r} leads out of {root}")
    parent_dir, _, file_name = f"{root}/{path}".rpartition("/")
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    compression = infer_codec(file_name) if compression == "detect" else compression
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression) as stream:
        yield stream
    file_system.move(temp_path, f"{parent_dir}/{file_name}")


def to_spark_type(arrow_type: pa.DataType) -> str:
    """Map the Arrow type of a flat Parquet column to a Spark SQL type it can be read as."""
    if pa.types.is_dictionary(arrow_type):
        return to_spark_type(arrow_type.value_type)
    if pa.types.is_decimal(arrow_type) and arrow_type.precision <= 38:
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if pa.types.is_integer(arrow_type):
        return "decimal(20,0)" if arrow_type == pa.uint64() else "bigint"
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit != "ns":
        return "timestamp_ntz"
    if pa.types.is_date(arrow_type):
        return "date"
    if arrow_type in (pa.string(), pa.large_string(), pa.string_view(), pa.binary()):
        return "string"
    if arrow_type in (pa.float32(), pa.float64()):
        return str(arrow_type)
    raise ValueError(f"A column of type {arrow_type} can't be loaded")
