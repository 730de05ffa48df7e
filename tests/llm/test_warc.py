"""Tests for web archives: round trips, the WARC and seekable Zstandard formats, and lookups by record ID."""

import base64
import hashlib
import io
import re
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from starmill.llm.__main__ import main
from starmill.llm.seekable import FrameReader, FrameWriter
from starmill.llm.warc import WebArchive
from tests.llm.support import generate_text, read_rows, add_conflicting_columns
from tests.support import assert_same_rows, frame, to_tuples

# Synthetic pages, including a URL and a payload that mimic WARC headers.
PAGES = [
    (5, "https://a.example/5", "<p>same</p>"),
    (2, "https://a.example/2", "<p>same</p>"),
    (2, "https://a.example/2", "<p>same</p>"),
    (2, "https://b.example/2", "<p>same</p>"),
    (None, "https://a.example/none", "<p>same</p>"),
    (3, None, None),
    (4, "https://a.example/é x\r\nWARC-Type: revisit", ""),
    (6, "https://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🙂"),
    (7, "https://a.example/7", generate_text(0, 300_000)),
]


def pages(spark, rows):
    return add_conflicting_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )


def compute_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("min_revisit_bytes, empty_refers_to", [(0, 3), (1, None)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, min_revisit_bytes, empty_refers_to
):
    size_options = {"frame_bytes": 900, "bundle_bytes": 2000}
    archive = WebArchive.write(
        pages(spark, PAGES), str(tmp_path), min_revisit_bytes, **size_options
    )
    records = archive.records().collect()
    original_ids = [2, None, 2, 2, None, empty_refers_to, None, None]
    expected = [
        (
            page_id,
            *compute_size_and_digest(html),
            original_id,
            None if original_id else (html or "").encode(),
        )
        for (page_id, _, html), original_id in zip(
            dict.fromkeys(PAGES), original_ids, strict=True
        )
    ]
    actual = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload)
        for r in records
    ]
    assert_same_rows(actual, expected)
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    revisits = [r for r in records if r.record_type == "revisit"]
    assert [responses[r.refers_to_record].page_id for r in revisits] == [
        r.refers_to for r in revisits
    ]
    assert {"about:blank", "https://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"} < {
        r.url for r in records
    }


def test_bundle_is_standard_compressed_warc_file(spark, tmp_path):
    captured_at = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    WebArchive.write(
        pages(spark, PAGES), str(tmp_path), captured_at=captured_at, frame_bytes=900
    )
    compressed = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    n_records = 0
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-01T12:00:00Z" in header
        )
        length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
        assert (
            rest.startswith(b"HTTP/1.1 200 OK\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        content = rest[length + 4 :]
        n_records = n_records + 1
    assert n_records == len(set(PAGES))


def test_lookup_reads_only_target_frame(spark, tmp_path):
    rows = [
        (page_id, "https://a.example/", generate_text(page_id, 50))
        for page_id in range(60)
    ]
    archive = WebArchive.write(pages(spark, rows), str(tmp_path), frame_bytes=1500)
    target = archive.index().where("frame > 0 AND offset > 0").first()
    with open(tmp_path / target.bundle, "r+b") as bundle:
        bundle.seek(30)
        bundle.write(b"damaged for the test")

    result = archive.records(archive.index().where(f"record_id = '{target.record_id}'"))
    assert to_tuples(result.select("page_id", "payload")) == [
        (target.page_id, rows[target.page_id][2].encode())
    ]
    with pytest.raises(Exception, match="ZstdError"):
        archive.records().collect()


def test_seek_table_matches_specification():
    writer = FrameWriter(file := io.BytesIO())
    assert [writer.add(content) for content in (b"first", b"second frame")] == [0, 1]
    frames_end = file.tell()
    writer.finish()
    magic, size, compressed_a, decompressed_a, compressed_b, decompressed_b, *footer = (
        struct.unpack("<7IBI", file.getvalue()[frames_end:])
    )
    assert (
        magic,
        size,
        decompressed_a,
        decompressed_b,
        compressed_a + compressed_b,
    ) == (0x184D2A5E, 25, 5, 12, frames_end)
    assert footer == [2, 0, 0x8F92EAB1]
    assert FrameReader(file).frame(1) == b"second frame"
    with pytest.raises(ValueError, match="cut off"):
        FrameReader(io.BytesIO(file.getvalue()[:-1]))


def test_cli_job_writes_metadata_for_every_page(spark, small_dir, tmp_path):
    rows = sorted(read_rows(small_dir, "pages", "page_id", "html"))
    first_id_by_html = {html: page_id for page_id, html in reversed(rows)}
    types_and_refs = [
        (
            ("response", None)
            if first_id_by_html[html] == page_id
            else ("revisit", first_id_by_html[html])
        )
        for page_id, html in rows
    ]
    expected = [
        (page_id, *compute_size_and_digest(html), *type_and_ref)
        for (page_id, html), type_and_ref in zip(rows, types_and_refs, strict=True)
    ]
    main(["web_archive_round_trip", small_dir, str(tmp_path / "records")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "records")), expected)


def test_empty_input_creates_empty_archive(spark, tmp_path):
    assert to_tuples(WebArchive.write(pages(spark, []), str(tmp_path)).records()) == []
