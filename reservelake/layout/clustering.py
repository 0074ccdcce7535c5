"""Cluster a table by sort key so that filters on the key can skip most files."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.functions.arithmetic import MB
from reservelake.layout.file_size import RECOMMENDED_FILE_SIZE, FileSizeRange
from reservelake.schemas import CASHFLOWS_RAW, RESULTS_RAW
from reservelake.session import estimate_size_bytes
from reservelake.sources.tables import SnapshotTable

# Common filter columns, followed by a column that orders rows within each key.
SORT_KEYS = {
    RESULTS_RAW: ("valuation_date", "reporting_standard", "cohort_id", "run_id"),
    CASHFLOWS_RAW: ("run_id", "model_point_id", "projection_month"),
}
# Target in-memory bytes per sort task. Rows are many times larger in memory than on disk.
SLICE_BYTES = 128 * MB
# Sort memory overhead in bytes per row and per value, excluding string and binary data.
ROW_OVERHEAD, VALUE_OVERHEAD = 64, 8


def cluster_table(
    df: DataFrame,
    path: str,
    sort_keys: Sequence[str],
    size: FileSizeRange = RECOMMENDED_FILE_SIZE,
    slice_bytes: int = SLICE_BYTES,
) -> SnapshotTable:
    """Commit the file-backed ``df`` as the next table version at ``path``, one key range per file.

    Skewed keys are spread across adjacent files by row hash, and exact duplicates by input
    position. Sorting changes the compression ratio, so if the first write misses the target file
    size range, it is repartitioned once more using its measured size.

    Each file is written by one task, but its key range can be sorted by many tasks, in partitions
    that use about ``slice_bytes`` of memory each.
    """
    num_sort_partitions = math.ceil(_estimate_memory_bytes(df) / slice_bytes)

    def estimate_file_count(source_df: DataFrame) -> int:
        # Key ranges vary in size, so target the middle of the size range for multi-file output.
        total_bytes = estimate_size_bytes(source_df)
        return max(
            1,
            math.ceil(total_bytes / size.aim),
            2 * total_bytes // (size.least + size.most),
        )

    def repartition_and_sort(source_df: DataFrame) -> DataFrame:
        num_files = estimate_file_count(source_df)
        partitions_per_file = max(1, math.ceil(num_sort_partitions / num_files))
        tiebreakers = {
            "_tie": F.xxhash64(*source_df.columns, F.spark_partition_id()),
            "_place": F.monotonically_increasing_id(),
        }
        partitioned_df = source_df.withColumns(tiebreakers).repartitionByRange(
            num_files * partitions_per_file, *sort_keys, *tiebreakers
        )
        return _coalesce_ordered(
            partitioned_df.drop(*tiebreakers).sortWithinPartitions(*sort_keys),
            num_files,
            partitions_per_file,
        )

    table = SnapshotTable(df.sparkSession, path, df.schema)
    with table.committing() as pending_version, pending_version.workspace() as scratch:
        scratch.write(repartition_and_sort(df))
        written_df = scratch.read()
        num_files = estimate_file_count(df)
        is_size_in_range = (
            size.least <= estimate_size_bytes(written_df) / num_files <= size.aim
        )
        if is_size_in_range or num_files == estimate_file_count(written_df):
            table.file_system.rename(scratch.folder(), pending_version.folder())
        else:
            pending_version.write(repartition_and_sort(written_df))
    return table


def _estimate_memory_bytes(df: DataFrame) -> int:
    variable_width_cols = (
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    fixed_bytes = F.lit(ROW_OVERHEAD + VALUE_OVERHEAD * len(df.columns))
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(col)) for col in variable_width_cols), fixed_bytes
    )
    return df.select(F.zeroifnull(F.sum(row_bytes))).first()[0]


def _coalesce_ordered(
    df: DataFrame, num_files: int, partitions_per_file: int
) -> DataFrame:
    """Merge every ``partitions_per_file`` adjacent partitions into one, preserving row order.

    A shuffle loses row order, and ``coalesce`` groups partitions by locality. Instead, rows are
    shuffled as compressed batches; sorting those takes about as much memory as the file's size.
    """
    if partitions_per_file == 1:
        return df

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["packed"]:
                yield from pa.ipc.open_stream(payload.as_buffer())

    position_cols = {
        "file_no": F.expr(f"int(spark_partition_id() div {partitions_per_file})"),
        "batch_no": F.monotonically_increasing_id(),
    }
    return (
        df.mapInArrow(serialize_batches, "packed binary")
        .withColumns(position_cols)
        .repartitionById(num_files, "file_no")
        .sortWithinPartitions("batch_no")
        .mapInArrow(deserialize_batches, df.schema)
    )
