"""A tokenized corpus stored as one wavelet matrix per shard, searchable without a separate index.

Each shard file is a single checksummed Zstandard frame. It contains, in little-endian byte order, `_HEADER`, the
bit planes, and the document IDs, null flags and token counts. The `shards` Parquet table in the same folder is a
manifest of the shard files and their start positions in the corpus.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starmill.llm.arrays import to_binary_array, lengths_to_offsets
from starmill.llm.tasks import (
    bounded_batches,
    create_file,
    select_id_and_text,
    open_file,
    ship_library,
)
from starmill.llm.tokens import broadcast_encoder
from starmill.llm.wavelet import BitPlane, WaveletMatrix
from starmill.runtime import scratch_tables

_MAGIC = b"WAVELET1"
# Magic bytes, token count, plane count and document count.
_HEADER = struct.Struct("<8sQQQ")


@dataclass(frozen=True)
class TokenShard:
    """A shard of complete documents. `start` is the corpus position of its first token."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    start: int = 0

    def to_bytes(self) -> bytes:
        columns = [
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            np.diff(self.doc_offsets),
        ]
        parts = [
            _HEADER.pack(
                _MAGIC, self.matrix.size, len(self.matrix.planes), len(self.doc_ids)
            ),
            *(plane.words for plane in self.matrix.planes),
            *(np.asarray(column).astype("<i8") for column in columns),
        ]
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            b"".join(parts)
        )

    @classmethod
    def read(cls, path: str, start: int = 0) -> TokenShard:
        with open_file(path) as file:
            content = zstandard.decompress(file.read())
        magic, n_tokens, n_planes, n_documents = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError(f"{path} is no token shard")
        words = np.frombuffer(
            content, "<u8", n_planes * BitPlane.words_for(n_tokens), _HEADER.size
        )
        ids, nulls, lengths = np.frombuffer(
            content, "<i8", offset=_HEADER.size + words.nbytes
        ).reshape(3, n_documents)
        matrix = WaveletMatrix(
            [BitPlane(plane, n_tokens) for plane in words.reshape(n_planes, -1)]
        )
        return cls(
            matrix, pa.array(ids, mask=nulls > 0), lengths_to_offsets(lengths), start
        )

    def locate(self, positions: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        """Return `_LOCATIONS_SCHEMA` rows for the tokens at the shard-relative `positions`."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return pa.record_batch(
            {
                "position": self.start + positions,
                "token": tokens,
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.doc_offsets[doc_indices],
            }
        )


_LOCATIONS_SCHEMA = "position long, token long, doc_id long, offset long"


@dataclass(frozen=True)
class TokenStore:
    """Token shards in `folder`, which must be accessible to all executors. Positions are corpus-wide token offsets."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int = 0,
        shard_tokens: int = 1 << 22,
    ) -> TokenStore:
        """Tokenize each `text`, append `end_id`, and write the token IDs to a new folder in ascending `doc_id` order.

        A shard is flushed once it reaches `shard_tokens` tokens; documents are never split across shards. A null
        or empty text is encoded as `end_id` alone. Rows are not deduplicated. Null IDs sort first, and ties on
        `doc_id` are broken by a hash of the text. Other columns are ignored, and an empty input produces a
        store with no shards.
        """
        spark = docs_df.sparkSession
        ship_library(spark)
        get_encoder = broadcast_encoder(spark, tokenizer_path)

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            sub_batches = bounded_batches(
                batches, max_bytes=min(shard_tokens, 1 << 22) * 2
            )
            encoded = (
                (batch["doc_id"], *get_encoder().encode(batch["text"], end_id))
                for batch in sub_batches
            )
            for shard in _build_shards(encoded, shard_tokens):
                filename = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.wm"
                with create_file(f"{folder}/{filename}") as file:
                    file.write(shard.to_bytes())
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": partition_id,
                            "file": filename,
                            "start": shard.start,
                            "n_tokens": shard.matrix.size,
                        }
                    ]
                )

        sort_keys = ("doc_id", xxhash64("text"))
        sorted_df = (
            select_id_and_text(docs_df)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with scratch_tables(spark) as materialize:
            shards_df = materialize(
                sorted_df.mapInArrow(
                    write_shards, "part long, file string, start long, n_tokens long"
                )
            )
            # The unpartitioned window only processes one row per task.
            sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
            offsets_df = sizes_df.select(
                "part",
                (F.sum("size").over(Window.orderBy("part")) - col("size")).alias(
                    "before"
                ),
            )
            manifest_df = shards_df.join(offsets_df, "part").selectExpr(
                "file", "before + start AS start", "n_tokens"
            )
            manifest_df.write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def shards(self) -> DataFrame:
        return self.spark.read.schema("file string, start long, n_tokens long").parquet(
            f"{self.folder}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers)."""

        def decode_shard(shard: TokenShard) -> Iterator[pa.RecordBatch]:
            offsets = shard.doc_offsets
            ids = to_binary_array(shard.matrix.ids(), offsets).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": shard.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )

        return self._ask(
            self.shards(),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return `token`, `doc_id` and `offset` per `position` in [start, stop), reading only overlapping shards."""

        def read_range(shard: TokenShard) -> Iterator[pa.RecordBatch]:
            positions = np.arange(
                max(start - shard.start, 0), min(stop - shard.start, shard.matrix.size)
            )
            yield shard.locate(positions, shard.matrix.access(positions))

        overlaps_range = (col("start") < stop) & (
            col("start") + col("n_tokens") > start
        )
        return self._ask(
            self.shards().where(overlaps_range), read_range, _LOCATIONS_SCHEMA
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` per `token` without decoding the shards. An empty store returns no rows."""
        tokens = sorted(set(tokens))

        def count_tokens(shard: TokenShard) -> Iterator[pa.RecordBatch]:
            token_counts = [
                shard.matrix.rank(token, shard.matrix.size) for token in tokens
            ]
            yield pa.record_batch(
                {
                    "token": np.array(tokens, np.int64),
                    "found": np.array(token_counts, np.int64),
                }
            )

        shard_counts_df = self._ask(
            self.shards(), count_tokens, "token long, found long"
        )
        return shard_counts_df.groupBy("token").agg(
            F.sum("found").alias("n_occurrences")
        )

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return `position`, `doc_id` and `offset` per occurrence of each `token`, without decoding the shards."""

        def find_occurrences(shard: TokenShard) -> Iterator[pa.RecordBatch]:
            for token in set(tokens):
                positions = shard.matrix.occurrences(token)
                yield shard.locate(positions, np.full(len(positions), token))

        return self._ask(self.shards(), find_occurrences, _LOCATIONS_SCHEMA)

    def _ask(
        self,
        shards_df: DataFrame,
        query_fn: Callable[[TokenShard], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        ship_library(self.spark)
        folder = self.folder

        def query_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from query_fn(
                        TokenShard.read(f"{folder}/{row['file']}", row["start"])
                    )

        # Set the partition count explicitly, or Spark would coalesce the partitions because the manifest is small.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return shards_df.repartition(n_partitions, "file").mapInArrow(
            query_partition, schema
        )


def _build_shards(
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], shard_tokens: int
) -> Iterator[TokenShard]:
    """Group (doc IDs, token IDs, offsets) batches into shards, with start positions relative to the first shard."""

    def build_shard() -> TokenShard:
        doc_ids, token_ids, offsets = zip(*buffer, strict=True)
        lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
        return TokenShard(
            WaveletMatrix.of(np.concatenate(token_ids)),
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(lengths),
            start,
        )

    buffer, start, end = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        end += len(batch[1])
        if end - start >= shard_tokens:
            yield build_shard()
            buffer, start = [], end
    if buffer:
        yield build_shard()
