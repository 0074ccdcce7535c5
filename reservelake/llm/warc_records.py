"""Serialize WARC records (ISO 28500) and parse the valid records from an archive file."""

import base64
import hashlib
import re
import zlib
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START_PATTERN = re.compile(GZIP_MAGIC + b"|" + VERSION_LINE_PATTERN.pattern)
HEADER_END_PATTERN = re.compile(rb"\r\n(?:\r\n|" + VERSION_LINE_PATTERN.pattern + b")")
MAX_MARKER_BYTES = 12
REQUIRED_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
READ_BYTES = 1 << 20
STEP_BYTES = 1 << 13
TOO_LARGE = "record too large"


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


class ArchiveSegment(NamedTuple):
    """A byte range: a valid gzip member or uncompressed record, or a gap with its first error.

    For a large member, ``records`` can only be iterated once, while the file is open. Records over
    the size limit are excluded and counted in ``oversized``.
    """

    start: int
    stop: int
    records: Iterable[Record]
    fault: str | None = None
    oversized: int = 0


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, uncompressed or as its own gzip member, omitting ``None`` fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    return zlib.compress(record, wbits=GZIP_WBITS) if compress else record


class _RecordReader(ABC):
    """Base class for parsing and validating records from a byte source."""

    max_record_bytes: int

    @abstractmethod
    def _read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes from ``start``, or fewer at the end of the input."""

    def _header(self, start: int) -> tuple[dict[str, str], int, int]:
        """Parse a record header and return its fields, block offset and block length."""
        if not VERSION_LINE_PATTERN.match(self._read(start, MAX_MARKER_BYTES)):
            raise CorruptRecordError("no record starts here")
        header_end = self._find(
            HEADER_END_PATTERN, start, start + self.max_record_bytes + 1
        )
        if header_end - start > self.max_record_bytes or not self._has_blank_line(
            header_end
        ):
            raise CorruptRecordError("header has no end")
        fields = _parse_fields(self._read(start, header_end - start))
        return fields, header_end + len(BLANK_LINE), int(fields["content-length"])

    def _record_end(self, block_end: int) -> int:
        if not self._has_blank_line(block_end):
            raise CorruptRecordError("record does not end at its length")
        return block_end + len(BLANK_LINE)

    def _has_blank_line(self, position: int) -> bool:
        return self._read(position, len(BLANK_LINE)) == BLANK_LINE

    def _find(self, pattern: re.Pattern, start: int, stop: int) -> int:
        for position in range(start, stop, STEP_BYTES):
            if not (content := self._read(position, STEP_BYTES + MAX_MARKER_BYTES)):
                break
            if match := pattern.search(content):
                return position + match.start()
        return stop


class _GzipMemberReader(_RecordReader):
    """Decompresses a gzip member record by record. Offsets are relative to the buffer's start."""

    def __init__(
        self,
        read_compressed: Callable[[int, int], bytes],
        start: int,
        max_record_bytes: int,
    ):
        self.read_packed = read_compressed
        self.stop = start
        self.max_record_bytes = max_record_bytes
        self.passed_bytes, self.oversized = 0, 0
        self._inflater = zlib.decompressobj(GZIP_WBITS)
        self._held = bytearray()

    def records(self) -> Iterator[Record]:
        """Yield records within the size limit. The gzip checksum is only verified at the end."""
        try:
            while self._read(0, 1):
                fields, block_start, length = self._header(0)
                within_limit = length <= self.max_record_bytes
                block = self._read(block_start, length) if within_limit else b""
                self._pass(block_start + length)
                end = self._record_end(0)
                if within_limit:
                    yield _build_validated_record(fields, block)
                else:
                    self.oversized += 1
                self._pass(end)
        except CorruptRecordError:
            # Drain the stream: a gzip error would be the root cause, so it takes precedence.
            while not self._inflater.eof:
                self._inflate()
            raise

    def _read(self, start: int, length: int) -> bytes:
        while len(self._held) < start + length and not self._inflater.eof:
            self._held += self._inflate()
        return bytes(memoryview(self._held)[start : start + length])

    def _pass(self, length: int) -> None:
        self.passed_bytes += length
        while len(self._held) < length and not self._inflater.eof:
            length -= len(self._held)
            self._held = bytearray(self._inflate())
        del self._held[:length]

    def _inflate(self) -> bytes:
        compressed = self.read_packed(self.stop, STEP_BYTES)
        if not compressed:
            raise CorruptRecordError("gzip member cut off")
        try:
            content = self._inflater.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("gzip member corrupt") from error
        self.stop += len(compressed) - len(self._inflater.unused_data)
        return content


class TolerantArchiveReader(_RecordReader):
    """Reads an archive through a small buffer and resynchronizes after corrupt data."""

    def __init__(self, file: pa.NativeFile, max_record_bytes: int):
        self.file = file
        self.size = file.size()
        self.max_record_bytes = max_record_bytes
        self._window, self._window_start = b"", 0

    def stretches(self, start: int, stop: int) -> Iterator[ArchiveSegment]:
        """Yield contiguous segments from ``start`` to the first valid record at or past ``stop``."""
        position, gap_start, fault = start, start, None
        while position < self.size:
            try:
                segment = self._sound_stretch(position)
            except CorruptRecordError as error:
                fault = fault or str(error)
                position = self._find(RECORD_START_PATTERN, position + 1, self.size)
                continue
            if position >= stop:
                break
            if fault:
                yield ArchiveSegment(gap_start, position, [], fault)
            yield segment
            position = segment.stop
            gap_start = segment.stop
            fault = None
        if fault:
            yield ArchiveSegment(gap_start, position, [], fault)

    def _sound_stretch(self, start: int) -> ArchiveSegment:
        if self._read(start, len(GZIP_MAGIC)) != GZIP_MAGIC:
            return self._plain_stretch(start)
        member = _GzipMemberReader(self._read, start, self.max_record_bytes)
        records = []
        record_iter = member.records()
        for record in record_iter:
            if records and member.passed_bytes > READ_BYTES:
                # Too large to buffer: validate the rest now and decompress again lazily.
                records = _GzipMemberReader(
                    self._read, start, self.max_record_bytes
                ).records()
                deque(record_iter, maxlen=0)
                break
            records.append(record)
        if member.oversized and not records:
            raise CorruptRecordError(TOO_LARGE)
        return ArchiveSegment(start, member.stop, records, oversized=member.oversized)

    def _plain_stretch(self, start: int) -> ArchiveSegment:
        fields, block_start, length = self._header(start)
        stop = self._record_end(block_start + length)
        if length > self.max_record_bytes:
            raise CorruptRecordError(TOO_LARGE)
        return ArchiveSegment(
            start,
            stop,
            [_build_validated_record(fields, self._read(block_start, length))],
        )

    def _read(self, start: int, length: int) -> bytes:
        length = min(length, self.size - start)
        offset = start - self._window_start
        if length <= 0:
            return b""
        if offset < 0 or offset + length > len(self._window):
            self._window = self.file.read_at(
                min(max(length, READ_BYTES), self.size - start), start
            )
            self._window_start, offset = start, 0
        return self._window[offset : offset + length]


def _build_validated_record(fields: dict[str, str], block: bytes) -> Record:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    if "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _check_digest(fields["warc-payload-digest"], payload)
    return Record(fields, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptRecordError("header malformed")
        fields[name.lower()] = value.strip(" \t")
    if REQUIRED_FIELDS - fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("header malformed")
    return fields


def _check_digest(header_value: str, content: bytes) -> None:
    algorithm, _, expected = header_value.lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32_digest, digest.hex()):
            raise CorruptRecordError("digest differs")
