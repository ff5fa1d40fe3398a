"""Write web pages to WARC archives and read them back, tolerating corruption."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from homeroom.llm.batches import CHUNK_BYTES, iter_chunk_slices, sanitize_text
from homeroom.llm.warc_format import (
    WarcRecord,
    base32_sha1,
    gzip_member,
    serialize_record,
    recover_records,
)
from homeroom.operators.joins import salted_join
from homeroom.sources.storage import ScratchFolder, write_new_table

Item = TypeVar("Item")

ARCHIVE_BYTES = 8 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE
)
PLACEHOLDER_URL = "about:blank"

# Approximate size of a row, excluding its payload.
ROW_OVERHEAD_BYTES = 1000

# Size of a response lookup entry excluding its URL, and the broadcast limit for the lookup table.
RESPONSE_BYTES = 200
MAX_BROADCAST_BYTES = 32 << 20

SEGMENT_ARROW_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new directory at ``path``.

    Each file is a WARC 1.1 archive of about ``archive_bytes``, named by Spark, with one gzip member
    per record. Payloads of at least ``min_revisit_bytes`` are deduplicated: the copy with the
    largest ``page_id`` is stored as a response, and the others become revisits that refer to it.

    Null html is treated as empty and a null url becomes about:blank. Whitespace and non-ASCII
    characters in URLs are percent-encoded. Null ids sort lowest. Rows tied for the largest id are
    all written as responses.
    """
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    build_archives = partial(
        _build_archives,
        date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    rows = pages.select(
        col("page_id").cast("long"),
        coalesce(make_valid_utf8("url"), lit(PLACEHOLDER_URL)).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    duplicate_payloads = (
        rows.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("stored"), count("*").alias("copies")
        )
        .where(col("copies") > 1)
    )
    with ScratchFolder(pages.sparkSession, "shared-payloads") as scratch:
        joined = _with_revisit_targets(rows, scratch.table(duplicate_payloads))
        archives = joined.drop("digest", "copies").mapInArrow(
            build_archives, "value binary"
        )
        # The text writer commits files safely on any store and passes bytes through unchanged.
        # It appends a line separator to each value, which supplies the archive's last byte.
        writer = archives.select(col("value").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep="\0"
        )


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per valid record or corrupt byte range in the archives at ``path``.

    Every row has the ``archive`` path and ``start`` and ``end`` offsets. Corrupt ranges add only a
    ``fault``. Records add their type, header ``fields`` keyed by lowercase name, and ``payload``.
    For revisits, ``payload_bytes`` and ``payload_digest`` describe the referenced payload.
    Archives may be plain or gzipped. A task loads one at a time, and Spark limits each to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_scan_files, from_arrow_schema(SEGMENT_ARROW_SCHEMA))


def salvage_archives(
    spark: SparkSession, path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new table ``output``; return valid records and corrupt ranges."""
    segments = write_new_table(scan_archives(spark, path), output)
    is_corrupt = col("fault").isNotNull()
    corrupt_ranges = segments.where(is_corrupt).select(
        "archive", "start", "end", "fault"
    )
    return segments.where(~is_corrupt).drop("fault"), corrupt_ranges


def select_archived_pages(records: DataFrame) -> DataFrame:
    """Select the response and revisit records, with their page ids and URLs."""
    fields = col("fields")
    return records.where(col("record_type").isin("response", "revisit")).select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        fields["warc-refers-to-page-id"].try_cast("long").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        "payload",
    )


def _with_revisit_targets(rows: DataFrame, duplicate_payloads: DataFrame) -> DataFrame:
    """Join each duplicate payload to its canonical page, avoiding skew on common digests."""
    estimated_bytes = duplicate_payloads.agg(
        F.sum(octet_length("stored.url") + RESPONSE_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(duplicate_payloads), "digest", "left")
    return salted_join(rows, duplicate_payloads, "digest", "left")


def _build_archives(
    batches: Iterable[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield serialized archives, each without its trailing zero byte."""
    chunks = (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["payload"])
    )
    members = (
        gzip_member(_serialize_page_record(date, **row))
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    for group in _batch_by_size(members, len, archive_bytes):
        content = b"".join(group)
        # A gzip member ends with the high byte of its size. If nonzero, append an empty member.
        content += gzip_member(b"") if content[-1] else b""
        yield pa.record_batch({"value": [content[:-1]]})


def _serialize_page_record(
    date: str, page_id: int | None, url: str, payload: bytes, stored: dict | None
) -> bytes:
    digest = base32_sha1(payload)
    header = f"{HTTP_HEADER.format(len(payload))}\r\n".encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if stored is None or stored["page_id"] == page_id:
        return serialize_record(fields, header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **stored),
        "WARC-Refers-To-Target-URI": quote(stored["url"], safe=string.punctuation),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": stored["page_id"],
    }
    return serialize_record(fields | revisit_fields, header)


def _record_id(date: str, digest: str, page_id: int | None, url: str) -> str:
    """Return a deterministic record id that revisits and retried tasks can recompute."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id} {url}').urn}>"


def _scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "archive": path.as_py(),
            "start": start,
            "end": end,
            "fault": fault,
            **_record_to_row(record),
        }
        for batch in batches
        for path, content in zip(*batch.columns)
        for start, end, record, fault in recover_records(content.as_py())
    )
    for group in _batch_by_size(
        rows, lambda row: ROW_OVERHEAD_BYTES + len(row.get("payload", b"")), CHUNK_BYTES
    ):
        yield pa.RecordBatch.from_pylist(group, SEGMENT_ARROW_SCHEMA)


def _record_to_row(record: WarcRecord | None) -> dict:
    if record is None:
        return {}
    record_type, (header, payload) = record.fields["warc-type"], record.split_block()
    size, digest = len(payload), base32_sha1(payload)
    if record_type == "revisit":
        length_match = CONTENT_LENGTH_PATTERN.search(header)
        size = int(length_match[1]) if length_match else None
        digest = record.fields.get("warc-payload-digest", "").partition(":")[2] or None
    return {
        "record_type": record_type,
        "fields": record.fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
