"""Candidate filters for the Jaccard similarity join, vectorized across tiles. None produces false negatives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_by_weight,
)

POSTINGS_SCHEMA = "shingle long, node long, size long, position long, suffix binary"
CANDIDATES_SCHEMA = "group_a long, group_b long, a long, b long, bound double"

_SUFFIX_WORDS = 8
_PAIRS_PER_BATCH = 1 << 17
_SHINGLES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class JaccardThreshold:
    """Filter bounds derived from a minimum Jaccard `similarity`, computed in exact integer arithmetic."""

    similarity: Fraction

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the length of the prefix that must share a shingle with any similar set."""
        return (
            sizes
            + -sizes * self.similarity.numerator // self.similarity.denominator
            + 1
        )

    def least_overlap(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles two similar sets must share, given the sum of their sizes."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return -(-total_sizes * numerator // (numerator + denominator))

    def postings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a posting for each shared shingle in a node's prefix, with its position in the set and a suffix sketch.

        The shingles that follow it are hashed into 512 buckets. `suffix` holds one parity bit per bucket, which is
        set if the bucket contains an odd number of shingles.
        """
        for batch in batches:
            lengths = batch["shared"].value_lengths().to_numpy()
            for rows in split_by_weight(lengths, _SHINGLES_PER_BATCH):
                yield self._postings(batch[rows], lengths[rows])

    def candidates(
        self, batches: Iterable[pa.RecordBatch], limit: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Emit the candidate pairs in each tile that pass the filters, with the smaller group's node as `a`.

        Each tile lists its `n_visitors` probe-side postings, followed by its build-side postings. The two sides are
        cross-joined, and in a single-chunk tile the build side is self-joined. If a group has more than `limit`
        pairs, at least its top `limit` are emitted.
        """
        for batch in batches:
            offsets = lengths_to_offsets(batch["postings"].value_lengths().to_numpy())
            postings = _Postings.of(batch["postings"].flatten())
            tile_indices = offsets_to_parent_indices(offsets)
            indices = np.arange(offsets[-1])
            build_start = (offsets[:-1] + batch["n_visitors"].to_numpy())[tile_indices]
            right_start = np.maximum(indices + 1, build_start)
            should_probe = (indices < build_start) | batch["is_single"].to_numpy(
                zero_copy_only=False
            )[tile_indices]
            n_pairs = (offsets[1:][tile_indices] - right_start) * should_probe
            for rows in split_by_weight(n_pairs, _PAIRS_PER_BATCH):
                left = np.repeat(indices[rows], n_pairs[rows])
                right = concat_ranges(right_start[rows], n_pairs[rows])
                yield postings.best_pairs(*self._filter(postings, left, right), limit)

    def _postings(self, batch: pa.RecordBatch, n_shared: np.ndarray) -> pa.RecordBatch:
        shingles = batch["shared"].flatten().to_numpy()
        offsets = lengths_to_offsets(n_shared)
        sizes = batch["n_shingles"].to_numpy()
        row_indices = offsets_to_parent_indices(offsets)
        positions = concat_ranges(sizes - n_shared, n_shared)
        prefix_indices = np.flatnonzero(
            positions < self.prefix_length(sizes)[row_indices]
        )
        row_indices = row_indices[prefix_indices]

        parities = np.zeros((len(shingles), _SUFFIX_WORDS), np.int64)
        parities[np.arange(len(shingles)), (shingles >> 6) % _SUFFIX_WORDS] = 1 << (
            shingles & 63
        )
        np.bitwise_xor.accumulate(parities, out=parities)
        suffixes = (
            parities[offsets[row_indices + 1] - 1] ^ parities[prefix_indices]
        ).ravel()
        return pa.record_batch(
            {
                "shingle": shingles[prefix_indices],
                "node": batch["node"].take(row_indices),
                "size": sizes[row_indices],
                "position": positions[prefix_indices],
                "suffix": to_binary_array(
                    suffixes, np.arange(len(row_indices) + 1) * _SUFFIX_WORDS
                ).cast(pa.binary()),
            }
        )

    def _filter(
        self, postings: _Postings, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate pairs with similarity upper bounds, assuming this is each pair's first common shingle."""
        size, (numerator, denominator) = (
            postings.size,
            self.similarity.as_integer_ratio(),
        )
        size_left, size_right = size[left], size[right]
        length_mask = (
            np.minimum(size_left, size_right) * denominator
            >= np.maximum(size_left, size_right) * numerator
        )

        # Positional filter: the overlap cannot exceed the number of shingles remaining in either set.
        remaining_left = size_left - postings.position[left]
        remaining_right = size_right - postings.position[right]
        total_sizes = size_left + size_right
        min_overlap = self.least_overlap(total_sizes)
        position_mask = np.minimum(remaining_left, remaining_right) >= min_overlap
        pair_indices = np.flatnonzero(
            length_mask
            & position_mask
            & (postings.group[left] != postings.group[right])
        )
        left = left[pair_indices]
        right = right[pair_indices]
        remaining = (remaining_left + remaining_right)[pair_indices]

        # Suffix filter: each bucket whose parities differ contains a shingle that is in only one of the sets.
        parity_diff = postings.suffix.take(left, axis=0) ^ postings.suffix.take(
            right, axis=0
        )
        max_overlap = (
            remaining - np.bitwise_count(parity_diff).sum(axis=1, dtype=np.int64)
        ) // 2
        passed = max_overlap >= min_overlap[pair_indices]
        return (
            left[passed],
            right[passed],
            (max_overlap / (total_sizes[pair_indices] - max_overlap))[passed],
        )


@dataclass(frozen=True)
class _Postings:
    node: np.ndarray
    group: np.ndarray
    size: np.ndarray
    position: np.ndarray
    suffix: np.ndarray
    # Dense rank of each posting's group, ordered by node count and then by group id.
    standing: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> _Postings:
        node, group, weight, size, position = (
            rows.field(name).to_numpy()
            for name in ("node", "group", "weight", "size", "position")
        )
        suffix = (
            flatten_bytes(rows.field("suffix"))[0]
            .view(np.uint64)
            .reshape(-1, _SUFFIX_WORDS)
        )
        order = np.lexsort((group, weight))
        group_rank = np.empty(len(rows), np.int64)
        group_rank[order] = offsets_to_parent_indices(find_run_offsets(group[order]))
        return cls(node, group, size, position, suffix, group_rank)

    def best_pairs(
        self, left: np.ndarray, right: np.ndarray, bound: np.ndarray, limit: int | None
    ) -> pa.RecordBatch:
        """Convert posting pairs to node pairs. If `limit` is set, deduplicate and keep the top `limit` per group."""
        swap = self.standing[left] > self.standing[right]
        a = np.where(swap, right, left)
        b = np.where(swap, left, right)
        if limit is not None:
            order = np.lexsort((-bound, self.node[b], self.node[a]))
            distinct = order[
                find_run_offsets(self.node[a[order]], self.node[b[order]])[:-1]
            ]
            order = distinct[np.lexsort((-bound[distinct], self.standing[a[distinct]]))]
            top_indices = order[
                concat_ranges(0, np.diff(find_run_offsets(self.standing[a[order]])))
                < limit
            ]
            a = a[top_indices]
            b = b[top_indices]
            bound = bound[top_indices]
        return pa.record_batch(
            {
                "group_a": self.group[a],
                "group_b": self.group[b],
                "a": self.node[a],
                "b": self.node[b],
                "bound": bound,
            }
        )
