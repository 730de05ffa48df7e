"""Web pages stored as WARC 1.1 records in seekable Zstandard bundles, with payload deduplication.

Records are grouped into independent frames (see `seekable`). The `index` Parquet table in the same folder maps each
record ID to its bundle, frame and offset within the frame, so a lookup only decompresses one frame.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.salting import salted_join
from starmill.llm.seekable import FrameReader, FrameWriter
from starmill.llm.tasks import (
    bounded_batches,
    create_file,
    open_file,
    ship_library,
    text_or_empty,
)
from starmill.runtime import Materializer, scratch_tables

T = TypeVar("T")

# WARC 1.1 profile for a revisit record whose payload digest matches an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_TARGET_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """WARC bundles and their index in `folder`, which must be accessible to all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        frame_bytes: int = 1 << 20,
        bundle_bytes: int = 1 << 30,
    ) -> WebArchive:
        """Write one record per (`page_id`, `url`, `html`) to a new folder. Other columns are ignored.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID (ties broken by URL)
        becomes the response record and the rest become revisit records. Null HTML is written as an empty payload
        and a null URL as `about:blank`. Null IDs are preserved and sort last. Duplicate rows produce one record.
        Frames and bundles roll over once their records reach `frame_bytes` and `bundle_bytes`; records are never
        split. An empty input produces an empty index. `captured_at` defaults to the current time.
        """
        ship_library(pages.sparkSession)
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_bundles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in bounded_batches(batches, "payload")
                for row in batch.to_pylist()
            )
            records = (
                (row["page"]["page_id"], *_format_record(date=date, **row))
                for row in rows
            )
            for bundle in _batch_by_size(
                records, lambda record: len(record[-1]), bundle_bytes
            ):
                yield from _write_bundle(folder, bundle, frame_bytes)

        with scratch_tables(pages.sparkSession) as materialize:
            captures_df = _deduplicate_captures(pages, min_revisit_bytes, materialize)
            captures_df.mapInArrow(
                write_bundles, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet(f"{folder}/index")
        return cls(pages.sparkSession, folder)

    def index(self) -> DataFrame:
        """Return each record's `record_id`, `page_id`, `bundle`, `frame`, and `offset` and `length` in the frame."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the records referenced by `index_df` (all by default), fetching only the frames that contain them.

        `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload even for revisit records,
        whose `payload` is null. A corrupt frame or payload raises an error.
        """
        ship_library(self.spark)
        folder = self.folder

        def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
                with open_file(f"{folder}/{bundle}") as file:
                    reader = FrameReader(file)
                    for frame_index, frame_rows in groupby(
                        bundle_rows, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        records = [
                            _parse_record(
                                frame[r["offset"] : r["offset"] + r["length"]]
                            )
                            for r in frame_rows
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

        locations_df = (self.index() if index_df is None else index_df).select(
            "bundle", "frame", "offset", "length"
        )
        # Set the partition count explicitly, or Spark would base it on the size of the index rather than the frames.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = locations_df.repartition(
            n_partitions, "bundle", "frame"
        ).sortWithinPartitions("bundle", "frame")
        return partitioned_df.mapInArrow(
            read_frames, from_arrow_schema(_RECORDS_SCHEMA)
        )


def _deduplicate_captures(
    pages: DataFrame, min_revisit_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return one row per record with `page`, `sha1`, `size`, and either the `payload` or the `original` page.

    Duplicates are combined map-side, so even a payload shared by a third of the pages is shuffled only once per
    task. The revisit join is salted to spread the records of such a hot key across all tasks.
    """
    page_id = col("page_id").cast("long")
    payload = text_or_empty("html").cast("binary")
    page = struct(page_id.isNull().alias("unnamed"), page_id.alias("page_id"), "url")
    size = octet_length(payload)
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    sha256 = unhex(sha2(payload, 256))
    dedup_key = struct(
        sha256.alias("sha256"), when(size < min_revisit_bytes, page).alias("own")
    )
    hashed_df = pages.select(
        page.alias("page"),
        dedup_key.alias("content"),
        unhex(F.sha1(payload)).alias("sha1"),
        size.alias("size"),
        payload.alias("payload"),
    )
    by_content = hashed_df.groupBy("content", "sha1", "size")
    responses_df = by_content.agg(
        F.min("page").alias("page"), any_value("payload").alias("payload")
    )
    visits_df = materialize(hashed_df.drop("payload").distinct())
    originals_df = visits_df.groupBy("content").agg(
        F.min("page").alias("original"), count("*").alias("n_visits")
    )
    duplicated_df = originals_df.where("n_visits > 1").drop("n_visits")
    revisits_df = salted_join(
        visits_df, duplicated_df, "content", spread_by="page"
    ).where("page != original")
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).drop(
        "content"
    )


def _batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[Iterator[T]]:
    """Split `items` into consecutive batches, ending each once its total size reaches or exceeds `target_size`."""
    items = iter(items)

    def iter_batch(item: T) -> Iterator[T]:
        batch_size = size_fn(item)
        yield item
        while batch_size < target_size and (item := next(items, None)) is not None:
            batch_size += size_fn(item)
            yield item

    return map(iter_batch, items)


def _write_bundle(
    folder: str, records: Iterable[tuple[int | None, str, bytes]], frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    filename = f"pages-{uuid.uuid4().hex}.warc.zst"
    with create_file(f"{folder}/{filename}") as file:
        writer = FrameWriter(file)
        for frame_records in _batch_by_size(
            records, lambda record: len(record[-1]), frame_bytes
        ):
            buffer, entries = bytearray(), []
            for page_id, record_id, record in frame_records:
                byte_range = {"offset": len(buffer), "length": len(record)}
                entries.append(
                    {"record_id": record_id, "page_id": page_id, **byte_range}
                )
                buffer += record
            frame_location = {"bundle": filename, "frame": writer.add(buffer)}
            yield pa.RecordBatch.from_pylist(
                [entry | frame_location for entry in entries], _INDEX_SCHEMA
            )
        writer.finish()


def _format_record(
    page: dict,
    sha1: bytes,
    size: int,
    payload: bytes | None,
    original: dict | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a record's ID and serialized bytes. A revisit's content block holds only the HTTP response header."""
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (payload or b"")
    record_id = _make_record_id(page, sha1)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_make_record_id(original, sha1)}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: get_int_field("Content-Length")])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload if is_response else None,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _make_record_id(page: dict, sha1: bytes) -> str:
    """Derive a deterministic ID from the capture, so a revisit can reference a response written by another task."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, ascii((page["page_id"], page["url"], sha1.hex()))
    ).urn


def _encode_target_uri(page: dict) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters in the URL to prevent header injection."""
    return quote(page["url"] or _DEFAULT_TARGET_URI, safe=string.punctuation)
