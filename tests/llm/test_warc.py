"""Tests for WARC round trips and recovery of intact records from corrupt archives.

All pages and archive corruption in these tests are synthetic.
"""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from reservelake.llm import queries, warc
from reservelake.llm.warc_records import TolerantArchiveReader, encode_record
from tests.building import create_dataframe, values
from tests.llm.corpus import read_table_rows, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(record_id, payload, compress):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2026-01-01",
    }
    return encode_record(headers, payload, compress)


def scan_archive(archive, max_record_bytes=1 << 20):
    return list(
        TolerantArchiveReader(pa.BufferReader(archive), max_record_bytes).stretches(
            0, len(archive)
        )
    )


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compress):
    embedded_warc = "é\r\n\r\n" + record(0, b"quoted", compress=False).decode()
    html_by_id = {
        5: "same",
        3: "same",
        4: "same",
        6: None,
        7: "",
        8: embedded_warc,
        9: "long " * 700_000,
    }
    rows = [
        (page_id, "http://a/b c\r\nd", html) for page_id, html in html_by_id.items()
    ]
    pages_df = with_clashing_columns(
        create_dataframe(spark, PAGE_SCHEMA, [*rows, rows[1], (None, None, "same")])
    )
    archive_dir = str(tmp_path / "crawl [1]")

    warc.write_archives(pages_df, archive_dir, min_revisit_bytes=1, compress=compress)
    scan_df = warc.scan_archives(warc.list_archives(spark, archive_dir))
    records_df = warc.resolve_revisits(
        warc.recover_records(scan_df, str(tmp_path / "gaps"))
    )

    assert values(records_df, "page_id", "record_type", "refers_to", "payload") == [
        *((page_id, "response", None, b"same") for page_id in (None, 3, 3)),
        *((page_id, "revisit", 3, b"same") for page_id in (4, 5)),
        *(
            (page_id, "response", None, (html_by_id[page_id] or "").encode())
            for page_id in (6, 7, 8, 9)
        ),
    ]
    assert set(values(records_df, "url")) == {None, "http://a/b%20c%0D%0Ad"}
    assert spark.read.parquet(str(tmp_path / "gaps")).isEmpty()
    for archive in Path(archive_dir).iterdir():
        content = (
            gzip.decompress(archive.read_bytes()) if compress else archive.read_bytes()
        )
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: ")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


@pytest.mark.parametrize("compress", [True, False])
def test_corrupt_archive_scan_recovers_intact_records_and_covers_all_bytes(compress):
    rng = random.Random(0)
    payloads = [rng.randbytes(rng.choice([30, 300, 20_000])) for _ in range(12)]
    encoded = [
        record(record_id, payload, compress)
        for record_id, payload in enumerate(payloads)
    ]
    original = b"".join(encoded)
    byte_ranges = list(pairwise([0, *accumulate(map(len, encoded))]))
    for _ in range(300):
        start = rng.randrange(*rng.choice(byte_ranges))
        stop = start + rng.choice([0, 1, 50, 1000, len(original)])
        junk = rng.choice(
            [b"", b"\0", b"\x1f\x8b\x08\0", b"WARC/1.0\r\n" * 3, rng.randbytes(99)]
        )
        archive = original[:start] + junk + original[stop:]

        segments = scan_archive(archive)

        recovered = [payload for segment in segments for _, payload in segment.records]
        intact = [
            p
            for p, (low, high) in zip(payloads, byte_ranges)
            if high <= start or low >= stop
        ]
        assert set(intact) <= set(recovered) <= set(payloads)
        assert [0, *(s.stop for s in segments)] == [
            *(s.start for s in segments),
            len(archive),
        ]


def test_gap_reports_failure_reason():
    uncompressed = record(1, b"content", False)
    compressed = record(2, b"content", True)
    cases = {
        "digest differs": uncompressed.replace(b"\ncontent", b"\nCONTENT"),
        "record does not end at its length": uncompressed.replace(
            b"Length: 7", b"Length: 6"
        ),
        "header malformed": uncompressed.replace(b"WARC-Date", b"Date"),
        "gzip member corrupt": compressed[:-8] + bytes(8),
        "record too large": record(3, bytes(5000), True),
        "no record starts here": b"<html>error</html>",
    }
    for error, invalid_bytes in cases.items():
        assert [
            s.fault
            for s in scan_archive(compressed + invalid_bytes + uncompressed, 1000)
        ] == [None, error, None]
    assert [s.fault for s in scan_archive(compressed[:-3])] == ["gzip member cut off"]
    assert [len(s.records) for s in scan_archive(gzip.compress(uncompressed * 3))] == [
        3
    ]


def test_split_scan_matches_unsplit_scan_and_gaps_are_logged(spark, tmp_path):
    embedded_warc = record("quoted", b"not a record of the archive", False)
    parts = [
        record(n, embedded_warc * (n % 7), n % 3 == 0) if n % 5 else b"junk" * n * 9
        for n in range(41)
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/large.warc").write_bytes(b"junk".join([b"", b"".join(parts)]))
    archives = warc.list_archives(spark, str(tmp_path / "crawl"))

    unsplit_df = warc.scan_archives(archives)
    split_df = warc.scan_archives(archives, split_bytes=500)

    assert values(split_df, *split_df.columns) == values(
        unsplit_df, *unsplit_df.columns
    )
    assert warc.recover_records(split_df, str(tmp_path / "gaps")).count() == 32
    gaps_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert values(gaps_df, "length") == [4, *(36 * n for n in range(5, 41, 5))]


def test_size_limit_applies_per_record_within_gzip_member(spark, tmp_path):
    payloads = [
        random.Random(n).randbytes(200_000 if n == 7 else 50_000) for n in range(60)
    ]
    member = gzip.compress(
        b"".join(record(n, payload, False) for n, payload in enumerate(payloads))
    )
    (tmp_path / "one.warc.gz").write_bytes(member + record(60, b"next", True))

    scan_df = warc.scan_archives(
        warc.list_archives(spark, str(tmp_path)), max_record_bytes=100_000
    )

    rows = scan_df.collect()
    assert [row.fault for row in rows if row.fault] == ["record too large"]
    assert [row.payload for row in rows if not row.fault] == [
        *payloads[:7],
        *payloads[8:],
        b"next",
    ]


def test_large_gzip_member_with_bad_checksum_yields_no_records():
    member = gzip.compress(record(1, bytes(50_000), False) * 60)
    assert [s.fault for s in scan_archive(member[:-8] + bytes(8))] == [
        "gzip member corrupt"
    ]


def test_empty_input_yields_no_records(spark, tmp_path):
    archives = warc.write_archives(
        create_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path / "crawl")
    )
    assert warc.scan_archives(archives).isEmpty()


def test_archive_pages_reports_payload_size_and_digest(spark, data_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(data_dir, "pages")
    }
    report_df = queries.archive_pages(spark, data_dir)
    assert values(report_df, "page_id", "payload_bytes", "payload_digest") == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in sorted(payloads.items())
    ]
