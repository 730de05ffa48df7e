"""Polynomial prefix hashes for constant-time substring equality and longest common extension by binary search.

Entry i of a text's prefix array is the sum of (code point + 1) * base^j over its first i characters j, modulo a
prime. Two primes just below 2^32 are used, so the collision probability is about 2^-64 per comparison. The bases
are fixed, so this bound does not hold for adversarial input.

All public functions take and return columns, so they preserve other columns and treat duplicate rows identically.
Positions are 0-based code point offsets, null text is treated as empty, and long texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    expr,
    greatest,
    lit,
    substring,
    substring_index,
    try_divide,
    when,
)

from starmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_by_weight,
)
from starmill.llm.tasks import ship_library, text_or_empty

# The two largest primes below 2^32, each with an arbitrary base.
_PRIMES_AND_BASES = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))
_CHARS_PER_BATCH = 1 << 18
_HASH_DIGITS = 16


def _build_prefix_lengths() -> list[int]:
    lengths = [4]
    while lengths[-1] < 1 << 31:
        lengths.append(lengths[-1] + max(lengths[-1] // 8, 4))
    return lengths


# Lengths of the prefixes whose hashes are stored in a fingerprint. Each is about 1/8 longer than the previous one.
PREFIX_LENGTHS = _build_prefix_lengths()


def fingerprint(text: Column | str) -> Column:
    """Return a digest of the prefix array, formatted as `length:full text hash:prefix hashes at PREFIX_LENGTHS`.

    Equal texts have equal fingerprints. The fingerprint of a million-character text is under 1.6 KB.
    """
    return _apply_in_batches(
        lambda texts: PrefixHashes.of(texts).fingerprints(), "string", [text]
    )


def prefix_similarity(left: Column, right: Column) -> Column:
    """Estimate the common prefix length from two fingerprints, as a fraction of the longer text.

    The result is 1 for equal texts and less than 1 otherwise. For unequal texts, the common prefix length is
    rounded down to an entry of `PREFIX_LENGTHS`, or to 0.
    """
    (left_length, left_hashes), (right_length, right_hashes) = (
        (substring_index(digest, ":", 1).cast("long"), substring_index(digest, ":", -1))
        for digest in (left, right)
    )

    def advance_if_equal(n_matched: Column, step: Column) -> Column:
        start = (n_matched + step - 1) * _HASH_DIGITS + 1
        left_hash = substring(left_hashes, start, _HASH_DIGITS)
        right_hash = substring(right_hashes, start, _HASH_DIGITS)
        return when(
            (left_hash == right_hash) & (left_hash != ""), n_matched + step
        ).otherwise(n_matched)

    steps = lit(
        [1 << power for power in reversed(range(len(PREFIX_LENGTHS).bit_length()))]
    )
    common_length = expr(f"array(0, {', '.join(map(str, PREFIX_LENGTHS))})")[
        aggregate(steps, lit(0), advance_if_equal)
    ]
    return when(left == right, 1.0).otherwise(
        try_divide(common_length, greatest(left_length, right_length))
    )


def spans_equal(
    text: Column | str,
    start: Column | int,
    other: Column | str,
    other_start: Column | int,
    length: Column | int,
) -> Column:
    """Return whether the substrings of `length` characters at the given start positions are equal.

    The result is false if either span is out of bounds, and null if a position or the length is null.
    """

    def compare_spans(texts, others, starts, other_starts, lengths) -> np.ndarray:
        left = PrefixHashes.of(texts).spans(starts)
        right = PrefixHashes.of(others).spans(other_starts)
        in_bounds = (lengths >= 0) & (lengths <= np.minimum(left.room, right.room))
        return in_bounds & left.equal(right, lengths * in_bounds)

    return _apply_in_batches(
        compare_spans, "boolean", [text, other], [start, other_start, length]
    )


def common_extension(
    text: Column | str,
    other: Column | str,
    start: Column | int = 0,
    other_start: Column | int = 0,
) -> Column:
    """Return the length of the longest common extension: 0 if a start position is out of bounds, null if it is null."""

    def find_extension_lengths(texts, others, starts, other_starts) -> np.ndarray:
        return (
            PrefixHashes.of(texts)
            .spans(starts)
            .common_extension(PrefixHashes.of(others).spans(other_starts))
        )

    return _apply_in_batches(
        find_extension_lengths, "long", [text, other], [start, other_start]
    )


@dataclass(frozen=True)
class PrefixHashes:
    """Prefix hash arrays, one per prime, for a batch of concatenated texts."""

    sums: list[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PrefixHashes:
        codes = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        sums = []
        for prime, base in _PRIMES_AND_BASES:
            prefix_sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(
                codes * _get_powers(prime, base, len(codes))[: len(codes)] % prime,
                out=prefix_sums[1:],
            )
            sums.append((prefix_sums % prime).astype(np.uint32))
        return cls(sums, lengths_to_offsets(pc.utf8_length(texts).to_numpy()))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span."""
        combined = np.zeros(len(starts), np.uint64)
        for sums, (prime, base) in zip(self.sums, _PRIMES_AND_BASES, strict=True):
            span_sums = (
                sums[starts + lengths] + np.uint64(prime) - sums[starts]
            ) % prime
            combined = (
                combined << 32
                | span_sums
                * _get_powers(prime, pow(base, -1, prime), len(sums))[starts]
                % prime
            )
        return combined

    def spans(self, starts: np.ndarray) -> _Spans:
        """Return the spans beginning at each text's position in `starts`."""
        lengths = np.diff(self.offsets)
        in_bounds = (starts >= 0) & (starts <= lengths)
        return _Spans(
            self,
            self.offsets[:-1] + starts * in_bounds,
            np.where(in_bounds, lengths - starts, -1),
        )

    def fingerprints(self) -> list[str]:
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        n_prefixes = np.searchsorted(PREFIX_LENGTHS, lengths, side="right")
        hash_offsets = lengths_to_offsets(n_prefixes)
        prefix_hashes = self.hashes(
            starts[offsets_to_parent_indices(hash_offsets)],
            np.array(PREFIX_LENGTHS)[concat_ranges(0, n_prefixes)],
        )
        hex_digits, hash_offsets = (
            prefix_hashes.astype(">u8").tobytes().hex(),
            (hash_offsets * _HASH_DIGITS).tolist(),
        )
        return [
            f"{length}:{text_hash:016x}:{hex_digits[hash_offsets[row] : hash_offsets[row + 1]]}"
            for row, (length, text_hash) in enumerate(
                zip(lengths, self.hashes(starts, lengths), strict=True)
            )
        ]


@dataclass(frozen=True)
class _Spans:
    prefixes: PrefixHashes
    starts: np.ndarray
    room: np.ndarray

    def equal(self, other: _Spans, lengths: np.ndarray) -> np.ndarray:
        return self.prefixes.hashes(self.starts, lengths) == other.prefixes.hashes(
            other.starts, lengths
        )

    def common_extension(self, other: _Spans) -> np.ndarray:
        max_lengths = np.minimum(self.room, other.room).clip(min=0)
        match_lengths = np.zeros(len(max_lengths), np.int64)
        for power in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
            probe_lengths = np.minimum(match_lengths + (1 << power), max_lengths)
            match_lengths = np.where(
                self.equal(other, probe_lengths), probe_lengths, match_lengths
            )
        return match_lengths


def _get_powers(prime: int, base: int, count: int) -> np.ndarray:
    """Return at least `count` powers of `base` modulo `prime`. The table for normal-sized batches is cached."""
    bits = _CHARS_PER_BATCH.bit_length()
    return (
        _cached_power_table(prime, base, bits)
        if count <= 1 << bits
        else _build_power_table(prime, base, count.bit_length())
    )


def _build_power_table(prime: int, base: int, times: int) -> np.ndarray:
    powers = np.ones(1, np.uint32)
    for _ in range(times):
        powers = np.concatenate(
            (
                powers,
                (powers * np.uint64(pow(base, len(powers), prime)) % prime).astype(
                    np.uint32
                ),
            )
        )
    return powers


_cached_power_table = cache(_build_power_table)


def _apply_in_batches(
    func: Callable,
    return_type: str,
    text_cols: list[Column | str],
    int_cols: list[Column | int] = (),
) -> Column:
    """Apply `func` in size-limited batches, passing `text_cols` as Arrow arrays and `int_cols` as NumPy arrays."""
    ship_library(SparkSession.active())
    n_text_cols = len(text_cols)

    @arrow_udf(return_type)
    def prefix_hashes(*columns: pa.Array) -> pa.Array:
        sizes = np.max(
            [pc.binary_length(column).to_numpy() for column in columns[:n_text_cols]],
            axis=0,
        )
        args = [
            *columns[:n_text_cols],
            *(column.fill_null(0).to_numpy() for column in columns[n_text_cols:]),
        ]
        slices = split_by_weight(sizes, _CHARS_PER_BATCH)
        return pa.concat_arrays(
            [pa.array(func(*(values[rows] for values in args))) for rows in slices]
        )

    int_cols = [lit(int_col).cast("long") for int_col in int_cols]
    result = prefix_hashes(*map(text_or_empty, text_cols), *int_cols)
    for int_col in int_cols:
        result = when(int_col.isNotNull(), result)
    return result
