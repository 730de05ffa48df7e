"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed sequence of integer IDs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from starmill.llm.arrays import lengths_to_offsets

# Planes are reordered in blocks small enough to fit in the CPU cache.
_BLOCK = 1 << 15
_WORDS_PER_SUPERBLOCK = 4


class BitPlane:
    """A bit vector of `size` bits in 64-bit words, with O(1) rank. The lazily built rank directory adds 25% memory."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self.zeros = size - int(np.bitwise_count(words).sum())

    @staticmethod
    def words_for(size: int) -> int:
        """Return the word count, padded to superblocks covering bit `size` so rank at the end needs no special case."""
        return (size // (64 * _WORDS_PER_SUPERBLOCK) + 1) * _WORDS_PER_SUPERBLOCK

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros(8 * cls.words_for(len(bits)), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, bit: np.ndarray | bool, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position in `ends`."""
        superblock_ranks, word_ranks = self._directory
        word_idx = ends >> 6
        ones_in_word = np.bitwise_count(
            self.words[word_idx] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - 1)
        )
        ones = (
            superblock_ranks[word_idx // _WORDS_PER_SUPERBLOCK].astype(np.int64)
            + word_ranks[word_idx]
            + ones_in_word
        )
        return np.where(bit, ones, ends - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th `bit` for each zero-based k in `ranks`, using binary search on rank."""
        positions = np.zeros(len(ranks), np.int64)
        for shift in reversed(range(self.size.bit_length())):
            candidates = np.minimum(positions + (1 << shift), self.size)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions

    def descend(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map `positions` to the next plane, which orders this plane's zeros before its ones."""
        return self.rank(bit, positions) + self.zeros * bit

    @cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        ones = (
            np.bitwise_count(self.words)
            .reshape(-1, _WORDS_PER_SUPERBLOCK)
            .astype(np.int64)
        )
        return (
            lengths_to_offsets(ones.sum(axis=1)).astype(np.uint32),
            (ones.cumsum(axis=1) - ones).astype(np.uint8).ravel(),
        )


class WaveletMatrix:
    """A sequence of fewer than 2^32 IDs, stored as one plane per bit, most significant bit first.

    Access, rank and select take one step per plane, regardless of the sequence length.
    """

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes, self.size = planes, planes[0].size

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            reordered = np.empty_like(ids)
            for block, indices, target in _stable_partition_steps(
                bits, planes[-1].zeros
            ):
                ids[block].take(indices, out=reordered[target], mode="clip")
            ids = reordered
        return cls(planes)

    def ids(self) -> np.ndarray:
        """Decode the full sequence. Inverting each plane's permutation is far cheaper than accessing every position."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            restored = np.empty_like(ids)
            for block, indices, target in _stable_partition_steps(
                plane.bits(), plane.zeros
            ):
                restored[block][indices] = ids[target]
            ids = restored
        return ids.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at `positions`."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def rank(self, token: int, end: int) -> int:
        """Count the occurrences of `token` before position `end`."""
        start, stop = self._final_range(token, end)
        return stop - start

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        positions = np.arange(*self._final_range(token, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> shift & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def _final_range(self, token: int, end: int) -> list[int]:
        """Return the range of `token` occurrences before `end` at the leaf level, where equal IDs are contiguous."""
        if not 0 <= token < 1 << len(self.planes):
            return [0, 0]
        bounds = np.array([0, end])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(bool(token >> shift & 1), bounds)
        return bounds.tolist()


def _stable_partition_steps(
    bits: np.ndarray, n_zeros: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (block, indices in block, target slice) per block and bit value for a stable partition by `bits`."""
    cursors = [0, n_zeros]
    for start in range(0, len(bits), _BLOCK):
        block = slice(start, start + _BLOCK)
        for bit, mask in enumerate((~bits[block], bits[block])):
            (indices,) = mask.nonzero()
            yield block, indices, slice(cursors[bit], cursors[bit] + len(indices))
            cursors[bit] += len(indices)
