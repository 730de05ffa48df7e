"""Utilities for Python tasks on a cluster: code distribution, size-bounded batches and shared file access."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starmill.filesystem import Folder
from starmill.llm.arrays import split_by_weight
from starmill.runtime import get_shared_root

BATCH_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship Starmill to the executors so they can import it without installing it. No-op when running from a zip."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        # Avoid scratch directories, which a run may delete: executors added later still need to fetch the archive.
        folder = Folder(
            spark, f"{get_shared_root(spark)}/starmill-code-{uuid.uuid4().hex}"
        )
        folder.create_file("starmill.zip", buffer.getvalue())
        sc.addPyFile(folder.path("starmill.zip"))
        _shipped_to.add(sc.applicationId)


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns. Null text becomes empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def bounded_slices(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of about `max_bytes`. Oversized values are not split."""
    return split_by_weight(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `max_bytes` of `column`, which bounds the size of derived arrays."""
    for batch in batches:
        for row_slice in bounded_slices(batch[column], max_bytes):
            yield batch[row_slice]


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing on any file system supported by Arrow.

    Callers use unique file names per task attempt and record completed files in a table that Spark commits, so
    output from failed attempts is never read.
    """
    fs, fs_path = _locate(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    return fs.open_output_stream(fs_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


def _locate(path: str) -> tuple[FileSystem, str]:
    if path.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
