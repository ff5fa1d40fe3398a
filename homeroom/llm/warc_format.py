"""Serialize and parse WARC records (ISO 28500), and recover valid records from corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"

VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
RESYNC_PATTERN = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE_PATTERN.pattern)

SUPPORTED_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
INFLATE_CHUNK_BYTES = 16 << 10


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a valid record or gzip member.

    ``inflated`` holds the bytes decompressed from the member before the error was detected.
    """

    def __init__(self, fault: str, inflated: bytes = b""):
        super().__init__(fault)
        self.inflated = inflated


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty for non-HTTP blocks) and payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, _, payload = self.block.partition(HEADER_TERMINATOR)
        return header, payload


class ArchiveSegment(NamedTuple):
    """A byte range that either holds a valid ``record`` or is quarantined due to a ``fault``."""

    start: int
    end: int
    record: WarcRecord | None = None
    fault: str | None = None


def base32_sha1(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest commonly used in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block digest and content length."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )


def gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into one gzip member, with a fixed mtime for deterministic output."""
    return gzip.compress(data, compresslevel=4, mtime=0)


def recover_records(data: bytes, in_member: bool = False) -> Iterator[ArchiveSegment]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive, in file order.

    After a validation failure, the scan resynchronizes at the next gzip header or version line
    that starts valid data. The skipped bytes form one corrupt range, reported with the first fault.
    Segments inside a gzip member use that member's offsets.

    A corrupt multi-record member, such as an archive that was gzipped whole and then truncated, is
    also reported as a corrupt range, preceded by any records that pass digest verification.
    """
    offset, corrupt_range = 0, None
    while offset < len(data):
        try:
            is_member = not in_member and data.startswith(GZIP_MAGIC, offset)
            segments, end = (_read_member if is_member else _read_record)(data, offset)
        except CorruptArchiveError as error:
            resync_match = RESYNC_PATTERN.search(data, offset + 1)
            end = resync_match.start() if resync_match else len(data)
            recovered = (
                ArchiveSegment(offset, end, record)
                for record in _recover_verified_records(error.inflated)
            )
            segments = chain(recovered, [ArchiveSegment(offset, end, fault=str(error))])
        for segment in segments:
            if segment.record is None:
                corrupt_range = (
                    corrupt_range._replace(end=segment.end)
                    if corrupt_range
                    else segment
                )
                continue
            if corrupt_range:
                yield corrupt_range
            corrupt_range = None
            yield segment
        offset = end
    if corrupt_range:
        yield corrupt_range


def _read_member(data: bytes, start: int) -> tuple[Iterator[ArchiveSegment], int]:
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    offset = start
    while not decompressor.eof:
        chunk = data[offset : offset + INFLATE_CHUNK_BYTES]
        if not chunk:
            raise CorruptArchiveError("gzip member is cut short", b"".join(parts))
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise CorruptArchiveError(
                "gzip member is corrupt", b"".join(parts)
            ) from None
        offset += len(chunk)
    end = offset - len(decompressor.unused_data)
    segments = recover_records(b"".join(parts), in_member=True)
    return (segment._replace(start=start, end=end) for segment in segments), end


def _recover_verified_records(inflated: bytes) -> Iterator[WarcRecord]:
    """Yield a corrupt member's records that have a valid block digest and precede another record.

    The member's checksum no longer protects their headers, so the scan stops at the first fault.
    """
    for segment in recover_records(inflated, in_member=True):
        if segment.record is None:
            return
        algorithm = (
            segment.record.fields.get("warc-block-digest", "").lower().partition(":")[0]
        )
        if algorithm in SUPPORTED_DIGEST_ALGORITHMS and VERSION_LINE_PATTERN.match(
            inflated, segment.end
        ):
            yield segment.record


def _read_record(data: bytes, start: int) -> tuple[list[ArchiveSegment], int]:
    line_match = VERSION_LINE_PATTERN.match(data, start)
    if not line_match:
        raise CorruptArchiveError("no version line")
    fields, offset = {}, line_match.end()
    while line_match := HEADER_FIELD_PATTERN.match(data, offset):
        name = line_match[1].decode().lower()
        offset = line_match.end()
        # A truncated header runs into the next record's header, producing duplicate fields.
        if name in fields and name in ("warc-type", "warc-record-id"):
            raise CorruptArchiveError("header is malformed")
        fields[name] = b" ".join(line_match[2].split()).decode(errors="replace")
    length = fields.get("content-length", "")
    has_required_fields = "warc-type" in fields and re.fullmatch("[0-9]{1,18}", length)
    if not has_required_fields or not data.startswith(b"\r\n", offset):
        raise CorruptArchiveError("header is malformed")

    block_end = offset + 2 + int(length)
    if not data.startswith(HEADER_TERMINATOR, block_end):
        raise CorruptArchiveError("block does not end at its stated length")
    record = WarcRecord(fields, data[offset + 2 : block_end])
    if not _verify_digest(fields.get("warc-block-digest", ""), record.block):
        raise CorruptArchiveError("block digest differs")
    is_complete_response = (
        fields["warc-type"] == "response" and "warc-truncated" not in fields
    )
    if is_complete_response and "warc-block-digest" not in fields:
        if not _verify_digest(
            fields.get("warc-payload-digest", ""), record.split_block()[1]
        ):
            raise CorruptArchiveError("payload digest differs")
    end = block_end + len(HEADER_TERMINATOR)
    return [ArchiveSegment(start, end, record)], end


def _verify_digest(labelled_digest: str, data: bytes) -> bool:
    """Verify a base32 or hex ``algorithm:digest``. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in SUPPORTED_DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))
