"""WARC record serialization (ISO 28500), and a reader that recovers valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 22
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record and its byte range in the archive. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """An unrecoverable byte range in an archive, with the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the content length and block digest to the given header fields."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **integrity_fields}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def compress_gzip_member(content: bytes) -> bytes:
    """Compress content as one gzip member, so it can be read independently and any corruption stays isolated."""
    return zlib.compress(content, 4, _GZIP_WBITS)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def scan_archive(
    archive: pa.NativeFile, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of an archive, which together cover all of its bytes.

    Records may be uncompressed or in gzip members. After a validation error, scanning resumes at the next valid gzip
    member or record. To bound memory, a record or member larger than ``max_record_bytes`` is reported as a gap.
    """
    return _scan_records(archive, max_record_bytes, in_member=False)


def _scan_records(
    source: pa.NativeFile, limit: int, in_member: bool
) -> Iterator[Record | Gap]:
    position, size, gap = 0, source.size(), None
    while position < size:
        try:
            if (
                not in_member
                and source.read_at(len(_GZIP_MAGIC), position) == _GZIP_MAGIC
            ):
                content, end = _decompress_member(source, position, limit)
                entries = _scan_records(pa.BufferReader(content), limit, in_member=True)
            else:
                entries = [_read_record(source, position, limit)]
                end = entries[0].end
        except _CorruptRecordError as error:
            gap = gap or Gap(position, size, str(error))
            position = _find_next_marker(source, position + 1)
            continue
        if gap:
            yield gap._replace(end=position)
        yield from (entry._replace(start=position, end=end) for entry in entries)
        position, gap = end, None
    if gap:
        yield gap


def _find_next_marker(source: pa.NativeFile, position: int) -> int:
    for start in range(position, source.size(), _READ_BYTES):
        if match := _RECORD_START.search(
            source.read_at(_READ_BYTES + len(b"WARC/1.1\r\n"), start)
        ):
            return start + match.start()
    return source.size()


def _decompress_member(
    source: pa.NativeFile, position: int, limit: int
) -> tuple[bytes, int]:
    """Decompress the gzip member at ``position`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := source.read_at(_READ_BYTES, position)):
            raise _CorruptRecordError("truncated gzip member")
        position += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if len(content) > limit:
            raise _CorruptRecordError("record too large")
    if not content:
        raise _CorruptRecordError("empty gzip member")
    return bytes(content), position - len(decompressor.unused_data)


def _read_record(source: pa.NativeFile, position: int, limit: int) -> Record:
    buffer = source.read_at(_READ_BYTES, position)
    if not _VERSION_LINE.match(buffer):
        raise _CorruptRecordError("no version line")
    if BLANK_LINE not in buffer:
        buffer = source.read_at(_MAX_HEADER_BYTES, position)
    header, blank_line, _ = buffer.partition(BLANK_LINE)
    fields = parse_header_fields(header)
    # A truncated header runs into the next record's header, which has its own version line and WARC-Type.
    is_truncated = not blank_line or re.search(
        _VERSION_LINE.pattern + rb"(?si:.*warc-type:)", header[1:]
    )
    if is_truncated or not all(map(fields.get, _REQUIRED_FIELDS)):
        raise _CorruptRecordError("incomplete header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong length")
    start = position + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    end = start + length + len(BLANK_LINE)
    if (
        end > source.size()
        or source.read_at(len(BLANK_LINE), start + length) != BLANK_LINE
    ):
        raise _CorruptRecordError("wrong length")
    if length > limit:
        raise _CorruptRecordError("record too large")
    block = source.read_at(length, start)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(position, end, fields, block)


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check a block against a hex or Base32 digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
