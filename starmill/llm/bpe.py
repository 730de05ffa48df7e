"""Byte-level BPE tokenizer that reads a rank file and produces the same token ids as tiktoken.

The distinct pre-tokenized pieces of a batch are bucketed by length into padded matrices. Each iteration merges the
leftmost lowest-rank pair in every row. Pair ranks are looked up in a hash table, and finished rows and unused columns
are dropped from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_by_weight,
)
from starmill.llm.tasks import (
    BATCH_BYTES,
    bounded_batches,
    bounded_slices,
    select_id_and_text,
    ship_library,
    text_or_empty,
)

# Pre-tokenization pattern of the public 50,000-token vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)


class BytePairCodec:
    """Encodes and decodes columns using a rank file with one base64-encoded token and its rank per line.

    `encode` and `decode` return a Column, so other columns are preserved. Each row, even a duplicate, is independent.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        ship_library(spark)
        self._ranks = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or special tokens. Null or empty text gives an empty array."""
        ranks, pattern = self._ranks, self._pattern

        @arrow_udf("array<int>")
        def encode_bytes(texts: pa.Array) -> pa.Array:
            vocabulary = _load_vocabulary(ranks.value)
            return pa.concat_arrays(
                [
                    vocabulary.encode_texts(texts[rows], pattern)
                    for rows in bounded_slices(texts)
                ]
            )

        return encode_bytes(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Nulls decode to empty bytes; an unknown id raises an error."""
        ranks = self._ranks

        @arrow_udf("binary")
        def decode_bytes(id_lists: pa.Array) -> pa.Array:
            vocabulary = _load_vocabulary(ranks.value)
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            slices = split_by_weight(lengths, BATCH_BYTES // 4)
            return pa.concat_arrays(
                [vocabulary.decode(id_lists[rows]) for rows in slices]
            )

        return decode_bytes(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row's `text`, returning `doc_id`, `ids` and `decoded`. Other columns are ignored.

        Both steps run in one Python worker, a few megabytes at a time, using less memory than `encode` plus `decode`.
        """
        ranks, pattern = self._ranks, self._pattern

        def encode_and_decode(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = _load_vocabulary(ranks.value)
            for batch in bounded_batches(batches):
                ids = vocabulary.encode_texts(batch["text"], pattern)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "decoded": vocabulary.decode(ids),
                    }
                )

        return select_id_and_text(docs).mapInArrow(
            encode_and_decode, "doc_id long, ids array<int>, decoded binary"
        )


@lru_cache(maxsize=1)
def _load_vocabulary(rank_file: bytes) -> Vocabulary:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


class PairTable:
    """An open-addressing hash table that maps token id pairs to their merge rank, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (8 * len(ranks) + 1).bit_length()
        self._keys, self._ranks = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).astype(
            np.int64
        )


class Vocabulary:
    """A BPE vocabulary in which a token's rank is its id. It must include all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def encode_texts(self, texts: pa.Array, pattern: str) -> pa.ListArray:
        """Pre-tokenize each text with `pattern` and concatenate the token ids of its pieces."""
        pieces = pa.array(
            map(regex.compile(pattern).findall, texts.to_pylist()),
            pa.list_(pa.string()),
        )
        distinct = pieces.values.dictionary_encode()
        ids = self.encode(distinct.dictionary.cast(pa.binary())).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        data, offsets = flatten_bytes(self.tokens.take(id_lists.flatten()))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, offsets[lengths_to_offsets(lengths)]).cast(
            pa.binary()
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        rows, ids = zip(*self._encode_in_buckets(pieces), strict=True)
        lengths = np.concatenate([np.full(*matrix.shape) for matrix in ids])
        encoded = to_list_array(
            np.concatenate([matrix.ravel() for matrix in ids]),
            lengths_to_offsets(lengths),
        )
        return encoded.take(np.argsort(np.concatenate(rows)))

    def _encode_in_buckets(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (piece indices, token id matrix) for groups of pieces with the same token count."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        yield np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None]

        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_MATRIX_WIDTHS, lengths))
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            if len(rows):
                # Pad with one column on each side so that every pair has two neighbours.
                columns = np.arange(-1, width + 1)
                matrix = self._byte_ids[
                    data.take(offsets[rows, None] + columns, mode="clip")
                ]
                matrix[(columns < 0) | (columns >= lengths[rows, None])] = _NO_RANK
                yield from self._merge_rows(rows, matrix, lengths[rows])
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            yield np.array([row]), np.array(
                [self._merge_long(pieces[row].as_py())], np.int32
            )

    def _merge_rows(
        self, rows: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            active = merged != _NO_RANK
            for length in np.unique(lengths[~active]):
                finished = ~active & (lengths == length)
                yield rows[finished], ids[finished, 1 : length + 1]
            rows, ids, ranks, merge_pos, merged = (
                values[active] for values in (rows, ids, ranks, merge_pos, merged)
            )
            lengths = lengths[active] - 1

            in_prefix = np.arange(ranks.shape[1]) <= merge_pos[:, None]
            row_idx = np.arange(len(rows))
            ids, ranks = np.where(in_prefix, ids[:, :-1], ids[:, 1:]), np.where(
                in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:]
            )
            ids[row_idx, merge_pos] = merged
            ranks[row_idx, merge_pos - 1] = self._pairs.ranks(
                ids[row_idx, merge_pos - 1], merged
            )
            ranks[row_idx, merge_pos] = self._pairs.ranks(
                merged, ids[row_idx, merge_pos + 1]
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply the same merges to a long piece using a heap, as the matrix approach is quadratic in piece length."""
        size = len(piece)
        stops = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and stops[start] < size:
                stop = stops[stops[start]]
                if (rank := self._ranks.get(piece[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, stop))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            right_start = stops[start]
            if 0 < right_start < size and stops[right_start] == stop:
                stops[start], stops[right_start], prev_starts[stop] = stop, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:stop]] for start, stop in enumerate(stops) if stop
        ]
