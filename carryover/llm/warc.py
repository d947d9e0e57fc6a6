"""Write pages to WARC archives with payload deduplication, and read archives that may be corrupt.

Tasks stream files through Arrow's file systems (local, HDFS, S3, GCS), so only a few records are held in memory
regardless of archive size. The folder must be accessible from all executors.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm import warc_format
from carryover.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_batch,
    text_or_empty,
)
from carryover.llm.warc_format import BLANK_LINE, MAX_RECORD_BYTES, Gap, Record
from carryover.operators.groups import aggregate_per_key
from carryover.operators.lineage import materialize
from carryover.sources.files import HadoopFileSystem

MIN_REVISIT_BYTES = 100

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ENTRY_SCHEMA = (
    "archive string, start long, end long, gap_reason string, "
    "fields map<string, string>, http_fields map<string, string>, payload binary"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archives:
    """Archive contents, with one row per record or gap. Write out ``entries`` to get both from a single scan."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records: ``archive``, ``start``, ``end``, ``fields``, ``http_fields`` and ``payload``."""
        return self.entries.where("gap_reason IS NULL").drop("gap_reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: ``archive``, ``start``, ``end`` and ``gap_reason`` for each skipped byte range."""
        return self.entries.where("gap_reason IS NOT NULL").select(
            "archive", "start", "end", "gap_reason"
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a response record
    and the rest are revisit records. Null html becomes an empty payload, and a null URL becomes ``about:blank``.
    Rows with a null id are always responses, duplicate rows produce duplicate records, and rows that share only an
    id are each classified by their own payload. Other columns are ignored. ``captured_at`` is in UTC.

    Each partition is written to one archive, which is renamed into place once complete, so task retries are safe.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    fs.make_new_folder(folder)
    df = pages.select(
        F.col("page_id").cast("long"), text_or_empty("url"), text_or_empty("html")
    )
    df = df.withColumn("digest", F.unhex(F.sha2("html", 256)))
    digests = materialize(
        df.where(F.octet_length("html") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    canonical_ids = aggregate_per_key(
        digests, ["digest"], F.min("page_id").alias("refers_to")
    )
    revisits = digests.join(canonical_ids, "digest").where("page_id > refers_to")
    join_keys = ["page_id", "digest"]
    records = df.join(
        aggregate_per_key(revisits, join_keys, F.min("refers_to").alias("refers_to")),
        join_keys,
        "left",
    )
    write = partial(
        _write_partition,
        folder=fs.uri_of(folder),
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )
    return (
        map_partitions(records, write, "records long")
        .agg(F.zeroifnull(F.sum("records")))
        .first()[0]
    )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> Archives:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, tolerating corruption (see ``warc_format.scan_archive``).

    The payload is the body as transferred for HTTP records, and the whole content block for all other records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return Archives(
        map_partitions(
            files.select("path"),
            partial(_read_files, limit=max_record_bytes),
            _ENTRY_SCHEMA,
        )
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[Columns]:
    pages = (
        page
        for batch in batches
        for batch_slice in slice_batch(batch)
        for page in batch_slice.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, base_path = FileSystem.from_uri(folder)
    path = f"{base_path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(
                warc_format.compress_gzip_member(
                    _serialize_page_record(date=date, **page)
                )
            )
            count += 1
    fs.move(temp_path, path)
    yield [[count]]


def _serialize_page_record(
    page_id: int | None,
    url: str,
    html: str,
    digest: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    payload = html.encode()
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
        }
    return warc_format.serialize_record(
        fields, header + BLANK_LINE + (payload if refers_to is None else b"")
    )


def _read_files(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        # Spark reports paths unescaped.
        fs, path = FileSystem.from_uri(quote(uri, safe=":/@"))
        with fs.open_input_file(path) as archive:
            for entry in warc_format.scan_archive(archive, limit):
                rows.append(
                    _gap_to_row(uri, entry)
                    if isinstance(entry, Gap)
                    else _record_to_row(uri, entry)
                )
                buffered_bytes += 1024 + len(rows[-1][-1] or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _gap_to_row(uri: str, gap: Gap) -> tuple:
    _log.warning(
        "Skipped bytes %d to %d of %s: %s", gap.start, gap.end, uri, gap.reason
    )
    return uri, gap.start, gap.end, gap.reason, None, None, None


def _record_to_row(uri: str, record: Record) -> tuple:
    http_fields, payload = {}, record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        header, _, payload = record.block.partition(BLANK_LINE)
        http_fields = warc_format.parse_header_fields(header)
    return uri, record.start, record.end, None, record.fields, http_fields, payload
