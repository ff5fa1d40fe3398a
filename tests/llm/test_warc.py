"""Tests for WARC round trips and record recovery from deliberately corrupted archives."""

import base64
import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeroom.llm import warc
from homeroom.llm.queries import archive_round_trip
from homeroom.llm.warc import (
    select_archived_pages,
    salvage_archives,
    scan_archives,
    write_archives,
)
from homeroom.llm.warc_format import (
    GZIP_MAGIC,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.corpora import make_df, random_text, read_stored_rows, write_corpus

BLOCKS = [random_text(seed, 60).encode() for seed in range(5)]
RECORDS = [serialize_record({"WARC-Type": "resource"}, block) for block in BLOCKS]
MEMBERS = [gzip_member(record) for record in RECORDS]


def recovered_blocks(data):
    return [segment.record.block for segment in recover_records(data) if segment.record]


def corrupt_ranges(data):
    return [
        (segment.start, segment.end)
        for segment in recover_records(data)
        if segment.fault
    ]


def page_metadata_row(page_id, html, record_type="response", refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, len(payload), digest, record_type, refers_to


@pytest.mark.parametrize("parts", [RECORDS, MEMBERS])
def test_recovery_skips_only_corrupt_records(parts):
    offset = len(parts[1]) * 2 // 3
    bit_flipped = (
        parts[1][:offset] + bytes([parts[1][offset] ^ 4]) + parts[1][offset + 1 :]
    )
    spurious_headers = b"junk" + GZIP_MAGIC + b"WARC/1.0\r\nmore junk"
    truncations = (parts[1][:length] for length in range(1, len(parts[1]) - 4))
    for corrupted in (bit_flipped, spurious_headers, *truncations):
        chunks = [parts[0], corrupted, *parts[2:4], parts[4][:-9]]
        ends = list(accumulate(map(len, chunks)))
        assert recovered_blocks(b"".join(chunks)) == [BLOCKS[0], *BLOCKS[2:4]]
        assert corrupt_ranges(b"".join(chunks)) == [
            (ends[0], ends[1]),
            (ends[3], ends[4]),
        ]


def test_records_nested_in_valid_block_are_treated_as_content():
    nested = serialize_record({"WARC-Type": "resource"}, RECORDS[0] + MEMBERS[1])
    assert recovered_blocks(nested) == [RECORDS[0] + MEMBERS[1]]


def test_recovers_valid_records_from_single_member_gzip():
    data = gzip_member(RECORDS[0] + RECORDS[1][:-30] + RECORDS[2])
    assert (recovered_blocks(data), corrupt_ranges(data)) == (
        [BLOCKS[0], BLOCKS[2]],
        [(0, len(data))],
    )


def test_recovers_leading_records_from_truncated_single_member_gzip():
    blocks = [random_text(seed, 400).encode() for seed in range(100)]
    archive = gzip_member(
        b"".join(serialize_record({"WARC-Type": "resource"}, b) for b in blocks)
    )
    truncated = archive[: len(archive) * 3 // 4]
    recovered = recovered_blocks(truncated)
    assert len(recovered) >= 70 and recovered == blocks[: len(recovered)]
    assert corrupt_ranges(truncated) == [(0, len(truncated))]

    *recovered, last_block = recovered_blocks(truncated + MEMBERS[0])
    assert (
        len(recovered) >= 40
        and recovered == blocks[: len(recovered)]
        and last_block == BLOCKS[0]
    )


def test_drops_records_without_digest_from_corrupt_gzip_member():
    record_without_digest = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    assert recovered_blocks(gzip_member(record_without_digest * 3)) == [b"ok"] * 3
    assert recovered_blocks(gzip_member(record_without_digest * 3)[:-4]) == []


@given(
    st.lists(st.sampled_from(RECORDS + MEMBERS) | st.binary(max_size=20), max_size=8)
)
def test_records_and_corrupt_ranges_cover_every_byte(chunks):
    data = b"".join(chunks)
    bounds = [
        0,
        *(offset for segment in recover_records(data) for offset in segment[:2]),
        len(data),
    ]
    assert bounds[::2] == bounds[1::2]
    assert len(recovered_blocks(data)) == sum(len(chunk) > 20 for chunk in chunks)


def test_edge_case_pages_round_trip(spark, tmp_path):
    adversarial_html = "é\0\r\n\r\nWARC/1.1\r\n"
    large_html = "<p>long</p>" * 1_600_000
    pages = [
        (1, "http://example.org/a b\r\nX: é", adversarial_html),
        (2, None, None),
        (3, "u", ""),
    ]
    pages += [(4, "u", "same"), (6, "u", "same"), (6, "u", "same"), (None, "u", "same")]
    write_archives(
        make_df(spark, "pages", [*pages, (7, "u", large_html)]), str(tmp_path / "all")
    )
    scanned_df = scan_archives(spark, str(tmp_path / "all"))
    rows = select_archived_pages(scanned_df).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        [
            page_metadata_row(1, adversarial_html),
            page_metadata_row(2, "", "revisit", 3),
            page_metadata_row(3, ""),
            page_metadata_row(7, large_html),
        ]
        + [page_metadata_row(6, "same")] * 2
        + [page_metadata_row(page_id, "same", "revisit", 6) for page_id in (4, None)]
    )
    by_id = {row.page_id: row for row in rows}
    assert by_id[1][5:] == (
        "http://example.org/a%20b%0D%0AX:%20%C3%A9",
        adversarial_html.encode(),
    )
    assert (by_id[2].url, by_id[4].payload) == ("about:blank", b"")

    headers = [row.fields for row in scanned_df.select("fields").collect()]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert {
        header["warc-refers-to"]
        for header in headers
        if header["warc-type"] == "revisit"
    } <= response_ids
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("all/part-*")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_respects_revisit_and_archive_size_thresholds(spark, tmp_path):
    pages_df = make_df(
        spark, "pages", [(n, "u", "ab" if n % 2 else "abc") for n in range(40)], 1
    )
    write_archives(
        pages_df, str(tmp_path / "all"), min_revisit_bytes=3, archive_bytes=2000
    )
    revisits_df = select_archived_pages(
        scan_archives(spark, str(tmp_path / "all"))
    ).filter("refers_to = 38")
    assert sorted(row.page_id for row in revisits_df.collect()) == list(range(0, 38, 2))
    assert all(file.stat().st_size < 2700 for file in tmp_path.glob("all/part-*"))


def test_revisits_of_skewed_payload_are_spread_across_tasks(
    spark, configured, monkeypatch, tmp_path
):
    configured({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", 0)
    pages_df = make_df(spark, "pages", [(n, "u", "not found") for n in range(800)])
    write_archives(pages_df, str(tmp_path / "all"))
    scanned_df = scan_archives(spark, str(tmp_path / "all"))
    reference_counts = Counter(
        row.refers_to for row in select_archived_pages(scanned_df).collect()
    )
    assert reference_counts == {799: 799, None: 1}
    assert (
        max(count for _, count in scanned_df.groupBy("archive").count().collect()) < 150
    )


def test_logs_corrupt_ranges_by_archive_and_offset(spark, tmp_path):
    (tmp_path / "damaged.warc.gz").write_bytes(MEMBERS[0] + b"\xff" * 10 + MEMBERS[1])
    records_df, corrupt_df = salvage_archives(
        spark, str(tmp_path / "*.gz"), str(tmp_path / "salvaged")
    )
    assert sorted(row.payload for row in records_df.collect()) == sorted(BLOCKS[:2])
    [(archive, *corrupt_range)] = corrupt_df.collect()
    assert archive.endswith("damaged.warc.gz")
    assert corrupt_range == [len(MEMBERS[0]), len(MEMBERS[0]) + 10, "no version line"]


def test_round_trip_report_includes_every_page(spark, network_dir, tmp_path):
    expected = [
        page_metadata_row(p["page_id"], p["html"])
        for p in read_stored_rows(network_dir, "pages")
    ]
    assert (
        sorted(row[:5] for row in archive_round_trip(spark, network_dir).collect())
        == expected
    )
    assert archive_round_trip(spark, write_corpus(tmp_path)).collect() == []
