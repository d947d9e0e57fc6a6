"""Tests for reading and writing WARC archives. All corruption in these tests is synthetic."""

import gzip
from datetime import datetime
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carryover.llm.warc import read_archives, write_archives
from carryover.llm.warc_format import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_archive,
)
from tests.support import to_multiset, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 1, 2)
BLOCKS = [
    b"",
    b"plain",
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08 look alike",
    bytes(range(256)) * 80,
    b"last\r\n\r\n",
]


def record(block):
    return serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:x>",
            "WARC-Date": "2024-01-02",
        },
        block,
    )


def read(data, **options):
    return list(scan_archive(pa.BufferReader(data), **options))


@settings(max_examples=400, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 250),
    st.integers(0, 300),
    st.binary(max_size=20),
)
def test_scan_recovers_intact_records_and_covers_all_bytes(
    compressed, corrupt_index, offset, num_deleted, inserted_bytes
):
    parts = [
        compress_gzip_member(record(block)) if compressed else record(block)
        for block in BLOCKS
    ]
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + inserted_bytes
        + parts[corrupt_index][offset + num_deleted :]
    )
    entries = read(b"".join(parts))
    boundaries = list(accumulate(map(len, parts), initial=0))
    records = {
        (entry.start, entry.end, entry.block)
        for entry in entries
        if isinstance(entry, Record)
    }
    assert records >= {
        (boundaries[i], boundaries[i + 1], block)
        for i, block in enumerate(BLOCKS)
        if i != corrupt_index
    }
    assert {block for *_, block in records} <= set(BLOCKS)
    assert (entries[0].start, entries[-1].end) == (0, boundaries[-1]) and all(
        a.end == b.start for a, b in pairwise(entries)
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"\0" * 20_000, "no version line"),
        (record(b"abc").replace(b"abc\r", b"abd\r"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 999999999"), "wrong length"),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "incomplete header"),
        (compress_gzip_member(record(b"abc"))[:-8] + b"\0" * 8, "corrupt gzip member"),
        (compress_gzip_member(record(b"a" * 5000)), "record too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failure_reason(damaged, reason):
    gap, recovered = read(damaged + record(b"next"), max_record_bytes=1000)
    assert gap == Gap(0, len(damaged), reason) and recovered.block == b"next"


def test_reads_archive_compressed_as_single_gzip_member():
    assert [
        entry.block for entry in read(gzip.compress(b"".join(map(record, BLOCKS))))
    ] == BLOCKS


def test_pages_round_trip_and_corruption_is_reported(spark, tmp_path):
    long_html = "é" * 50
    folder = tmp_path / "web archives"
    rows = [
        (2, "http://a/ b\r\nX: y", long_html),
        (-1, None, long_html),
        (3, "u", "é" * 49),
        (4, "u", "é" * 49),
    ]
    rows += [
        (5, "u", None),
        (5, "u", None),
        (None, "u", long_html),
        (6, "u" * 9000, "x" * 5_000_000),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS refers_to"
    )
    assert write_archives(pages_df, str(folder), CAPTURE_TIME) == 8
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in folder.iterdir()
        )
        == 8
    )
    (folder / "cut off.warc").write_bytes(record(b"abc")[:-5])
    archives = read_archives(spark, str(folder))
    records_df = archives.records.selectExpr(
        "fields['warc-target-uri']", "fields['warc-refers-to']", "string(payload)"
    )
    assert to_multiset(records_df) == {
        ("http://a/%20b%0D%0AX:%20y", "<urn:page:-1>", ""): 1,
        ("about:blank", None, long_html): 1,
        ("u", None, "é" * 49): 2,
        ("u", None, ""): 2,
        ("u", None, long_html): 1,
        ("u" * 9000, None, "x" * 5_000_000): 1,
    }
    assert to_multiset(archives.gaps, "start", "end", "gap_reason") == {
        (0, len(record(b"abc")) - 5, "wrong length"): 1
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(folder), CAPTURE_TIME)


def test_page_sharing_id_with_revisit_keeps_its_payload(spark, tmp_path):
    duplicate_html, unique_html = "r" * 100, "o" * 100
    pages_df = spark.createDataFrame(
        [
            (1, "a", duplicate_html),
            (2, "b", duplicate_html),
            (2, "c", unique_html),
            (2, "d", "short"),
        ],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/archives", CAPTURE_TIME)
    records_df = read_archives(spark, f"{tmp_path}/archives").records
    assert to_multiset(
        records_df.selectExpr(
            "fields['warc-target-uri']", "fields['warc-type']", "string(payload)"
        )
    ) == {
        ("a", "response", duplicate_html): 1,
        ("b", "revisit", ""): 1,
        ("c", "response", unique_html): 1,
        ("d", "response", "short"): 1,
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/none", CAPTURE_TIME
        )
        == 0
    )
    assert collect_rows(read_archives(spark, f"{tmp_path}/none").entries) == []
