"""Front coding and merging of sorted suffix runs, using a loser tree that tracks longest common prefix (LCP) lengths.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

from starmill.llm.shards import BytePlaneCodec

_LENGTH = struct.Struct("<Q")


def as_matrix(strings: np.ndarray) -> np.ndarray:
    """Return fixed-width byte strings as a matrix with one column per byte."""
    return (
        np.ascontiguousarray(strings)
        .view(np.uint8)
        .reshape(len(strings), strings.itemsize)
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length of each fixed-width string with its predecessor, or 0 for the first."""
    matrix = as_matrix(strings)
    mismatches = np.ones((len(strings), strings.itemsize + 1), bool)
    mismatches[1:, :-1] = matrix[1:] != matrix[:-1]
    return mismatches.argmax(axis=1)


def front_code(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Encode sorted strings as their LCP lengths and the concatenated bytes that follow those prefixes."""
    lcps = common_prefix_lengths(strings)
    return (
        lcps,
        as_matrix(strings)[np.arange(strings.itemsize) >= lcps[:, None]].tobytes(),
    )


def front_decode(
    lcps: Sequence[int], tails: bytes, width: int
) -> Iterator[tuple[int, bytes]]:
    string, start = b"", 0
    for lcp in lcps:
        stop = start + width - lcp
        string = string[:lcp] + tails[start:stop]
        start = stop
        yield lcp, string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (LCP length, string) into a single run of (run index, LCP length, string).

    Each tree node stores the loser of its last comparison and that string's LCP with the winner. When the winner is
    emitted, the next string in its run already has its LCP with it. Of two strings, the one with the longer LCP
    against a smaller third string sorts first, so bytes are compared only when the LCPs are equal, and then only
    after the common prefix.
    """
    n_runs, sentinel = len(runs), (-1, b"")
    heads = [b""] * n_runs
    losers = [-1] * n_runs
    loser_lcps = [0] * n_runs
    from_bytes = int.from_bytes

    def advance(run: int) -> tuple[int, int]:
        """Push the run's next string up the tree and return the winner. Stops at an empty node while initializing."""
        lcp, heads[run] = next(runs[run], sentinel)
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run < 0:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                tail = from_bytes(heads[run][lcp:], "big")
                other_tail = from_bytes(heads[other_run][lcp:], "big")
                loser_lcps[node] = width - ((tail ^ other_tail).bit_length() + 7 >> 3)
                if other_tail < tail:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, winner_lcp = 0, -1
    for run in range(n_runs):
        winner, winner_lcp = advance(run)
    while winner_lcp >= 0:
        yield winner, winner_lcp, heads[winner]
        winner, winner_lcp = advance(winner)


_METADATA_CODEC = BytePlaneCodec(
    np.dtype(
        [
            ("to", "<u4"),
            ("sender", "<u4"),
            ("entry", "<u4"),
            ("doc_id", "<i8"),
            ("nearest", "u1"),
            ("furthest", "u1"),
            ("shared", "<u2"),
        ]
    )
)


@dataclass(frozen=True)
class SuffixRunCodec:
    """Encodes sorted suffixes as a front-coded block, and decodes any number of blocks into one sorted run.

    Each record holds the first `depth` bytes of the suffix (`suffix`), the preceding `reach` bytes in reverse order
    (`before`), and the `_METADATA_CODEC` fields. After a merge, `shared` is its LCP length with the previous record.
    """

    depth: int
    reach: int

    @cached_property
    def dtype(self) -> np.dtype:
        return np.dtype(
            [
                *_METADATA_CODEC.dtype.descr,
                ("suffix", f"S{self.depth}"),
                ("before", f"S{self.reach}"),
            ]
        )

    def encode(self, records: np.ndarray) -> bytes:
        lcps, tails = front_code(records["suffix"])
        fields = {name: records[name] for name in _METADATA_CODEC.dtype.names} | {
            "shared": lcps
        }
        metadata = _METADATA_CODEC.encode(_METADATA_CODEC.records(**fields))
        return (
            _LENGTH.pack(len(metadata))
            + metadata
            + zstandard.compress(records["before"].tobytes() + tails, 1)
        )

    def decode(self, blocks: Sequence[bytes]) -> np.ndarray:
        parts, tails = zip(*map(self._unpack, blocks), strict=True)
        runs = [
            front_decode(p["shared"].tolist(), t, self.depth)
            for p, t in zip(parts, tails, strict=True)
        ]
        merged = np.fromiter(
            merge_runs(runs, self.depth),
            [("run", "<u4"), ("shared", "<u2"), ("suffix", f"S{self.depth}")],
        )
        records = np.empty(len(merged), self.dtype)
        records[np.argsort(merged["run"], kind="stable")] = np.concatenate(parts)
        records["shared"], records["suffix"] = merged["shared"], merged["suffix"]
        return records

    def _unpack(self, block: bytes) -> tuple[np.ndarray, bytes]:
        offset = _LENGTH.size + _LENGTH.unpack_from(block)[0]
        metadata = _METADATA_CODEC.decode([block[_LENGTH.size : offset]])
        strings = zstandard.decompress(block[offset:])
        records = np.zeros(len(metadata), self.dtype)
        records[list(metadata.dtype.names)] = metadata
        records["before"] = np.frombuffer(strings, f"S{self.reach}", len(metadata))
        return records, strings[len(metadata) * self.reach :]
