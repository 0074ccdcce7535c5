"""Write pages to WARC archives and read them back, tolerating corrupt data."""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reservelake.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    clean_text,
    iter_text_slice_bounds,
)
from reservelake.llm.frames import join_with_auto_broadcast, salted_join
from reservelake.llm.warc_records import (
    TOO_LARGE,
    TolerantArchiveReader,
    ArchiveSegment,
    encode_record,
    format_sha1_digest,
)
from reservelake.operators.joins import join_lookup
from reservelake.session import materialize, get_conf_bytes
from reservelake.sources.arrow_io import creating, resolve_arrow_filesystem
from reservelake.sources.filesystem import FileSystem, escape_glob

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
TEXT_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "page_id": "page-id",
}
SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fault": pa.string(),
    }
    | dict.fromkeys(TEXT_FIELDS, pa.string())
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by digest: the page with the lowest
    id is written as a response record, and the others as revisit records that refer to it.
    Each task writes one archive, which gets its final name only once complete, so a retried task
    overwrites its own file. Returns the ``path`` and ``size`` of the archives.

    Null html is written as an empty payload. A null URL or id is omitted from the header, and
    whitespace in URLs is percent-encoded. Rows with a null id, and all rows that share the lowest
    id, are written as responses. Empty input produces an empty directory.
    """
    fs = FileSystem(pages.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    fs.make_folder(output_dir)
    location = fs.qualified(output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}.warc" + (
            ".gz" if compress else ""
        )
        with creating(
            *resolve_arrow_filesystem(location), name, compression=None
        ) as archive:
            for batch in chain([first_batch], batches):
                for start, stop in iter_text_slice_bounds(batch["payload"]):
                    rows = batch[start:stop].to_pylist()
                    archive.write(
                        b"".join(
                            _encode_page_record(row, date, compress) for row in rows
                        )
                    )
            size = archive.tell()
        yield pa.record_batch({"path": [f"{location}/{name}"], "size": [size]})

    df = _with_original_id(pages, min_revisit_bytes)
    return materialize(
        df.mapInArrow(write_partition, "path string, size long"), "archives"
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of all ``.warc`` and ``.warc.gz`` files."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    listing = (
        spark.read.format("binaryFile").options(**options).load(escape_glob(input_dir))
    )
    return listing.select("path", F.col("length").alias("size"))


def scan_archives(
    archives: DataFrame, *, split_bytes: int = 2 << 30, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Return one row per valid record and per gap between records, covering every byte.

    A record is valid if its gzip checksum, header, length and digests pass validation. After a
    failure, the reader skips to the next gzip member or version line that starts a valid record.
    Skipped bytes are reported as a gap: a row with only ``path``, ``offset``, ``length`` and
    ``fault``. Records larger than ``max_record_bytes`` are also reported as gaps. A gzip member may
    contain any number of records, which all share the member's offset and length. Archives larger
    than ``split_bytes`` are split across tasks. An empty archive produces no rows.
    """

    def scan_partition(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split, segments in _scan_splits(splits, max_record_bytes):
            for row in chain.from_iterable(
                _segment_to_rows(split["path"], seg) for seg in segments
            ):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCAN_SCHEMA)

    spark = archives.sparkSession
    total_size, max_size = (
        archives.selectExpr("sum(size)", "max(size)").fillna(0).first()
    )
    partition_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    num_tasks = max(
        math.ceil(total_size / partition_bytes), spark.sparkContext.defaultParallelism
    )
    fits_one_split = F.col("size") <= split_bytes
    splits = archives.where(fits_one_split).selectExpr(
        "path", "0L AS start", "size AS stop"
    )
    if max_size > split_bytes:
        splits = splits.union(
            _split_archives(
                archives.where(~fits_one_split),
                split_bytes,
                max_record_bytes,
                num_tasks,
            )
        )
    splits = splits.repartitionByRange(num_tasks, "path", "start")
    column_types = {"page_id": "long", "captured_at": "timestamp"}
    return splits.mapInArrow(
        scan_partition, from_arrow_schema(SCAN_SCHEMA)
    ).withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def recover_records(scan: DataFrame, gap_log: str) -> DataFrame:
    """Run a scan once, append its gaps to the Parquet table ``gap_log``, and return valid records.

    The scan is materialized, so reduce the payloads to the data you need before calling this.
    """
    materialized = materialize(scan, "salvaged")
    gaps = materialized.where("fault IS NOT NULL").select(
        "path", "offset", "length", "fault"
    )
    gaps.write.mode("append").parquet(gap_log)
    return materialized.where("fault IS NULL").drop("fault")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    These columns are null if the response is missing.
    """
    original = F.first(F.struct("page_id", *columns)).alias("_response")
    responses = (
        records.where("record_type = 'response'").groupBy("record_id").agg(original)
    )
    responses = responses.withColumnRenamed("record_id", "refers_to_record")
    is_revisit = F.col("record_type") == "revisit"
    revisits = join_lookup(
        records.where(is_revisit),
        responses,
        ["refers_to_record"],
        "left",
        spread_by=["offset"],
    )
    response_columns = {name: F.col("_response")[name] for name in columns}
    revisits = revisits.withColumns(
        {**response_columns, "refers_to": F.col("_response.page_id")}
    )
    return records.where(~is_revisit).unionByName(revisits.drop("_response"), True)


def _with_original_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id``, which is null unless the page should be written as a revisit."""
    payload = clean_text("html").cast("binary").alias("payload")
    url = F.make_valid_utf8("url").alias("url")
    df = pages.select(F.col("page_id").cast("long"), url, payload)
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    digests = df.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    digests = materialize(digests, "page-digests")
    digest_counts = digests.groupBy("content").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("count")
    )
    duplicates = materialize(digest_counts.where("count > 1"), "shared-payloads")
    revisits = salted_join(digests, duplicates, "content", "page_id").where(
        "page_id > original_id"
    )
    revisits = materialize(revisits.drop("count").distinct(), "revisits")
    return join_with_auto_broadcast(df, revisits, ["page_id", "content"], "left").drop(
        "content"
    )


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    digest = format_sha1_digest(page["payload"])
    is_revisit = page["original_id"] is not None

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEADER_TEMPLATE % len(page["payload"])
    if is_revisit:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["original_id"])
    else:
        block += page["payload"]
    return encode_record(fields, block, compress)


def _scan_splits(
    splits: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[tuple[dict, Iterator[ArchiveSegment]]]:
    for split in chain.from_iterable(batch.to_pylist() for batch in splits):
        fs, path = resolve_arrow_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            yield split, TolerantArchiveReader(file, max_record_bytes).stretches(
                split["start"], split["stop"]
            )


def _segment_to_rows(path: str, segment: ArchiveSegment) -> Iterator[dict]:
    location = {
        "path": path,
        "offset": segment.start,
        "length": segment.stop - segment.start,
    }
    if segment.fault:
        yield location | {"fault": segment.fault}
    for fields, payload in segment.records:
        header_values = {name: fields.get(key) for name, key in TEXT_FIELDS.items()}
        yield location | {"payload": payload} | header_values
    for _ in range(segment.oversized):
        yield location | {"fault": TOO_LARGE}


def _split_archives(
    archives: DataFrame, split_bytes: int, max_record_bytes: int, num_tasks: int
) -> DataFrame:
    """Split archives at record boundaries.

    A scan that starts mid-file may mistake a record embedded in a payload for a real one. A
    boundary is therefore used only if a scan's first record starts where the preceding scans ended.
    """

    def probe_splits(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, segments in _scan_splits(splits, max_record_bytes):
            first_start, scan_end = -1, 0
            for seg in segments:
                first_start = (
                    seg.start if first_start < 0 and not seg.fault else first_start
                )
                scan_end = (
                    seg.stop if first_start >= 0 or not split["start"] else scan_end
                )
            yield pa.RecordBatch.from_pylist(
                [split | {"first": first_start, "reached": scan_end}]
            )

    starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = archives.select("path", "size", starts).withColumn(
        "stop", F.col("start") + split_bytes
    )
    probes = splits.repartition(num_tasks, "path", "start").mapInArrow(
        probe_splits,
        "path string, size long, start long, stop long, first long, reached long",
    )
    file_window = Window.partitionBy("path").orderBy("start")
    prev_end = F.max("reached").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary = F.when(F.col("start") == 0, 0).when(
        F.col("first") == prev_end, F.col("first")
    )
    boundaries = probes.select("path", "size", boundary.alias("start")).dropna()
    stop = F.coalesce(F.lead("start").over(file_window), "size").alias("stop")
    return materialize(boundaries.select("path", "start", stop), "archive-parts")
