"""Exact substring deduplication across documents, using a distributed sparse suffix array.

Shuffling every suffix would cost dozens of times the corpus size. Two steps reduce that without missing any match:

* A *window* is a substring of the minimum duplicate length. Its *anchor* is the offset in its first half with the
  smallest hash (a minimizer). Equal windows have their anchor at the same offset, and about a dozen adjacent
  windows share one. So only suffixes at anchors are sorted, each with a few bytes of left context.
* An anchor's *core* is the substring that starts at the anchor and is contained in all its windows. Cores are
  counted across the corpus by hash, and suffixes with a unique core are filtered out before the shuffle.

Each shard sorts its remaining suffixes and range-partitions the run using global bounds. The front-coded blocks are
shuffled and merged (`suffix_runs`), producing a range of the suffix array with its longest common prefix (LCP)
lengths. Matches are derived from those lengths, so they rely on the actual bytes and never on a hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sliding_uint64_view,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    hash_spans,
    sum_by_item,
)
from starmill.llm.shards import (
    BLOCKS_SCHEMA,
    FAN_OUT,
    SHARD_BYTES,
    BytePlaneCodec,
    CorpusCounts,
    Shards,
    get_shard_id,
)
from starmill.llm.suffix_runs import SuffixRunCodec, common_prefix_lengths

_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 1 << 20
_MINIMIZER_BLOCK = 1 << 15

# Bit k of `windows` is set if the window starting k bytes before the entry's suffix is a duplicate.
_MATCH_CODEC = BytePlaneCodec(
    np.dtype([("to", "<u4"), ("entry", "<u4"), ("windows", "<u4")])
)


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, **shard_options: int
) -> DataFrame:
    """Remove every byte covered by a `min_bytes` substring that also occurs in a document with a smaller `doc_id`.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are all evaluated against the
    original input. For each row, returns `doc_id`, `n_bytes`, the `kept` bytes, and the maximal `removed` spans as
    (`start`, `length`).

    Null text is treated as empty. A text can be any length that fits in a task. Rows with the same id, such as
    duplicate rows, are not matched against each other, and rows with a null id are excluded from matching. Other
    columns are ignored, and empty input returns no rows.

    The `shard_options` (`shard_bytes`, `fan_out` and `common_core`) control partitioning and don't affect the result.
    To avoid skew, the windows of a core with more than `common_core` occurrences are sorted individually, which
    spreads them across many tasks.
    """
    result = _find_and_remove_spans(
        docs, octet_length("text"), min_bytes, whole_characters=False, **shard_options
    )
    return result.select(
        "doc_id", zeroifnull("carried").cast("long").alias("n_bytes"), "kept", "removed"
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, **shard_options: int
) -> DataFrame:
    """Remove the spans found by `remove_duplicate_spans` from `text`, preserving all columns of `docs`.

    A character is removed if any of its bytes is. Rows whose text is removed entirely are dropped, while rows that
    were already null or empty are unchanged. If present, `n_chars` is recomputed for modified rows.
    """
    other_columns = docs.drop("text").columns
    row = struct(*(docs[f"`{name}`"] for name in other_columns))
    payload = struct(row.alias("row"), isnull("text").alias("blank"))
    result = _find_and_remove_spans(
        docs, payload, min_bytes, whole_characters=True, **shard_options
    )
    text = col("kept").cast("string")
    is_unchanged = F.size("removed") == 0
    columns = {name: col("carried.row")[name] for name in other_columns}
    if "n_chars" in columns:
        new_n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            new_n_chars
        )
    retained = result.where(is_unchanged | (length("kept") > 0))
    return retained.select(
        *(
            columns.get(name, when(~col("carried.blank"), text)).alias(name)
            for name in docs.columns
        )
    )


def _find_and_remove_spans(
    docs: DataFrame,
    payload: Column,
    min_bytes: int,
    whole_characters: bool,
    common_core: int = 20_000,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `doc_id`, `kept` and `removed` for each row. `payload` is passed through as `carried` to avoid a join."""
    windows = _Windows(min_bytes, common_core)
    df = docs.select(col("doc_id").cast("long"), "text", payload.alias("carried"))
    shards = Shards.of(df, shard_bytes, fan_out)
    counter = CorpusCounts.over(shards)
    run_router = shards.route(windows.runs)
    match_router = shards.route(_MATCH_CODEC)
    range_bounds = docs.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(df, shards, min_bytes)
    )

    def sort_suffixes(corpus: _Corpus, core_counts: pa.Table) -> _LocalRun:
        anchors = windows.anchors(corpus)
        return windows.sort(
            corpus,
            anchors,
            counter.look_up(windows.core_hashes(corpus, anchors), core_counts),
        )

    def hash_cores(table: pa.Table) -> np.ndarray:
        corpus = _Corpus.of(table)
        return windows.core_hashes(corpus, windows.anchors(corpus))

    def send_run(table: pa.Table, core_counts: pa.Table) -> pa.Table:
        run = sort_suffixes(_Corpus.of(table), core_counts)
        records = run.records[run.leaders]
        records["sender"], records["entry"] = get_shard_id(table), np.arange(
            len(records)
        )
        records["to"] = np.searchsorted(
            range_bounds.value, run.routing_keys[run.leaders], side="right"
        )
        return run_router.send(records, get_shard_id(table))

    def merge_and_match(blocks: pa.Table) -> pa.Table:
        merged = run_router.receive(blocks)
        matches = _MATCH_CODEC.records(
            to=merged["sender"],
            entry=merged["entry"],
            windows=windows.repeats_in(merged),
        )
        return match_router.send(matches[matches["windows"] > 0], get_shard_id(blocks))

    def remove_spans(table: pa.Table, blocks: pa.Table) -> pa.Table:
        corpus = _Corpus.of(table)
        run = sort_suffixes(corpus, blocks.filter(~pc.field("is_verdict")))
        start_mask = run.repeated_windows(
            match_router.receive(blocks.filter(pc.field("is_verdict"))),
            len(corpus.data),
        )
        return corpus.without(start_mask, min_bytes, whole_characters)

    core_counts = counter.request(shards, hash_cores)
    run_blocks = shards.deliver(
        shards.apply_with(core_counts, send_run, BLOCKS_SCHEMA), run_router
    )
    match_blocks = shards.deliver(
        shards.gather(run_blocks).applyInArrow(merge_and_match, BLOCKS_SCHEMA),
        match_router,
    )
    tagged = core_counts.withColumn("is_verdict", lit(False)).union(
        match_blocks.withColumn("is_verdict", lit(True))
    )
    new_fields = StructType.fromDDL(
        "copies long, kept binary, removed array<struct<start: long, length: long>>"
    )
    return shards.per_input_row(
        shards.apply_with(
            tagged, remove_spans, StructType([*df.drop("text").schema, *new_fields])
        )
    )


def _sample_range_bounds(df: DataFrame, shards: Shards, depth: int) -> np.ndarray:
    """Sample bounds that partition the suffixes into one range per shard. Returns fewer than `_MAX_RANGES` bounds."""
    n_ranges = min(shards.n_shards, _MAX_RANGES)
    stride = max(
        shards.n_bytes // min(n_ranges * _SAMPLES_PER_RANGE, 2 * _MAX_RANGES), 1
    )
    first = pmod(xxhash64("doc_id", "text"), lit(stride)) + 1
    last = octet_length("text").cast("long")
    positions = df.where(first <= last).select(
        "text", explode(sequence(first, last, lit(stride))).alias("at")
    )
    sample = positions.select(
        substring(col("text").cast("binary"), col("at").cast("int"), depth)
    ).toArrow()
    strings = np.sort(np.array(sample.column(0).to_pylist(), f"S{depth}"))
    return (
        strings[np.arange(1, n_ranges) * len(strings) // n_ranges]
        if len(strings)
        else strings
    )


@dataclass(frozen=True)
class _Corpus:
    """A shard's concatenated texts, sorted so that their order is independent of the shuffle."""

    table: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Corpus:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(table, *flatten_bytes(table["text"]))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def without(
        self, start_mask: np.ndarray, width: int, whole_characters: bool
    ) -> pa.Table:
        """Build the output rows, removing each window whose first byte is set in `start_mask`."""
        edges = np.flatnonzero(np.diff(start_mask, prepend=False, append=False))
        starts = edges[::2]
        stops = edges[1::2] - 1 + width
        if whole_characters:
            is_continuation = np.append(self.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                stops = stops + is_continuation[stops]

        rows = self.rows_at(starts)
        span_offsets = find_run_offsets(rows, np.cumsum(starts > np.roll(stops, 1)))
        rows = rows[span_offsets[:-1]]
        starts = starts[span_offsets[:-1]]
        stops = stops[span_offsets[1:] - 1]
        row_offsets = np.searchsorted(rows, np.arange(len(self.offsets)))
        removed = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], stops - starts], ["start", "length"]
        )

        segment_lengths = np.diff(
            np.column_stack((starts, stops)).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        kept = to_binary_array(
            self.data[keep_mask],
            lengths_to_offsets(
                np.diff(self.offsets) - sum_by_item(stops - starts, row_offsets)
            ),
        )
        result = self.table.select(["doc_id", "carried", "copies"]).append_column(
            "kept", kept.cast(pa.binary())
        )
        return result.append_column("removed", to_list_array(removed, row_offsets))


@dataclass(frozen=True)
class _Anchors:
    """Anchor positions, with the start positions of the first and last window sharing each anchor."""

    positions: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


@dataclass(frozen=True)
class _LocalRun:
    """A shard's sorted suffixes, grouped by identical windows. Only each group's first (its *leader*) is shuffled."""

    records: np.ndarray
    positions: np.ndarray
    routing_keys: np.ndarray
    twin_offsets: np.ndarray

    @property
    def leaders(self) -> np.ndarray:
        return self.twin_offsets[:-1]

    def repeated_windows(self, matches: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return a mask marking the start of every duplicate window, given the leaders' `matches`."""
        leader_masks = np.zeros(len(self.leaders), np.int64)
        leader_masks[matches["entry"]] = matches["windows"]
        group_ids = offsets_to_parent_indices(self.twin_offsets)
        doc_ids = self.records["doc_id"]
        min_shift, max_shift = (
            self.records[field].astype(np.int64) for field in ("nearest", "furthest")
        )
        full_masks = (2 << max_shift) - (1 << min_shift)
        window_masks = np.where(
            doc_ids > doc_ids[self.leaders][group_ids],
            full_masks,
            leader_masks[group_ids],
        )
        start_mask = np.zeros(n_bytes, bool)
        for shift in range(int(window_masks.max(initial=0)).bit_length()):
            start_mask[self.positions[window_masks >> shift & 1 > 0] - shift] = True
        return start_mask


@dataclass(frozen=True)
class _Windows:
    """Finds, sorts and compares sliding windows of `width` bytes."""

    width: int
    common_core: int

    def __post_init__(self):
        if not 4 <= self.width < 1 << 16:
            raise ValueError("min_bytes must be from 4 to 65,535")

    @property
    def choices(self) -> int:
        """The number of candidate anchor offsets in a window."""
        return min(self.width // 2, 32)

    @property
    def core(self) -> int:
        return self.width - self.choices + 1

    @property
    def runs(self) -> SuffixRunCodec:
        return SuffixRunCodec(self.width, self.choices - 1)

    def anchors(self, corpus: _Corpus) -> _Anchors:
        shifts = self._anchor_offsets(corpus.data)
        starts = corpus.offsets[:-1]
        has_id = corpus.table["doc_id"].is_valid().to_numpy()
        stops = np.where(
            has_id, np.maximum(corpus.offsets[1:] - self.width + 1, starts), starts
        )
        is_boundary = np.ones(len(shifts) + 1, bool)
        is_boundary[1:-1] = shifts[1:] + 1 != shifts[:-1]
        is_boundary[starts] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        in_text = boundaries[:-1] < stops[corpus.rows_at(boundaries[:-1])]
        first_starts = boundaries[:-1][in_text]
        return _Anchors(
            first_starts + shifts[first_starts],
            first_starts,
            boundaries[1:][in_text] - 1,
        )

    def core_hashes(self, corpus: _Corpus, anchors: _Anchors) -> np.ndarray:
        return hash_spans(
            corpus.data, anchors.positions, np.full(len(anchors.positions), self.core)
        )

    def sort(
        self, corpus: _Corpus, anchors: _Anchors, core_counts: np.ndarray
    ) -> _LocalRun:
        """Sort the suffixes at anchors with a non-unique core. For hot cores, use one suffix per window instead."""
        is_hot = core_counts > max(self.common_core, 1)
        is_sparse = (core_counts > 1) & ~is_hot
        hot_positions = concat_ranges(
            anchors.firsts[is_hot], (anchors.lasts - anchors.firsts + 1)[is_hot]
        )
        positions = np.concatenate((anchors.positions[is_sparse], hot_positions))
        n_sparse = len(positions) - len(hot_positions)

        records = np.zeros(len(positions), self.runs.dtype)
        records["nearest"][:n_sparse] = (anchors.positions - anchors.lasts)[is_sparse]
        records["furthest"][:n_sparse] = (anchors.positions - anchors.firsts)[is_sparse]
        records["doc_id"] = (
            corpus.table["doc_id"].fill_null(0).to_numpy()[corpus.rows_at(positions)]
        )
        lengths = self.width - records["nearest"].astype(np.int64)
        records["suffix"] = _extract_padded_strings(
            corpus.data, positions, lengths, self.width
        )
        records["before"] = _extract_padded_strings(
            corpus.data[::-1],
            len(corpus.data) - positions,
            records["furthest"],
            self.choices - 1,
        )
        # Anchor suffixes must be co-located by core, while individual windows only need to be with identical windows.
        routing_keys = records["suffix"].copy()
        routing_keys[:n_sparse] = routing_keys[:n_sparse].astype(f"S{self.core}")

        fields = ("suffix", "before", "nearest", "furthest")
        order = np.lexsort([records[name] for name in ("doc_id", *reversed(fields))])
        records = records.take(order)
        return _LocalRun(
            records,
            positions[order],
            routing_keys[order],
            find_run_offsets(*(records[f] for f in fields)),
        )

    def repeats_in(self, merged: np.ndarray) -> np.ndarray:
        """Return a bitmask for each suffix of a merged run, marking its windows that occur in an earlier document.

        The windows starting `shift` bytes before two suffixes are equal if the suffixes share their first
        `width - shift` bytes and the preceding `shift` bytes also match. In sorted order, each condition holds exactly
        within a contiguous range of sufficiently high LCP values.
        """
        context_order = np.argsort(merged["before"])
        context_lcps = common_prefix_lengths(merged["before"][context_order])
        min_shift, max_shift, lcps, doc_ids = (
            merged[f].copy() for f in ("nearest", "furthest", "shared", "doc_id")
        )
        duplicate_masks = np.zeros(len(merged), np.uint32)
        context_groups = np.empty(len(merged), np.int64)
        for shift in range(self.choices):
            context_groups[context_order] = np.cumsum(context_lcps < shift)
            window_keys = np.cumsum(lcps < self.width - shift) << 32 | context_groups
            rows = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
            rows = rows[np.argsort(window_keys[rows], kind="stable")]
            group_offsets = find_run_offsets(window_keys[rows])
            min_doc_ids = np.minimum.reduceat(doc_ids[rows], group_offsets[:-1])
            duplicate_masks[
                rows[doc_ids[rows] > np.repeat(min_doc_ids, np.diff(group_offsets))]
            ] |= (1 << shift)
        return duplicate_masks

    def _anchor_offsets(self, data: np.ndarray) -> np.ndarray:
        """Return the minimizer offset of the window at each byte: the leftmost candidate with the smallest hash."""
        words = sliding_uint64_view(
            np.concatenate((data, np.zeros(self.choices, np.uint8)))
        )
        excess_bits = 8 * max(8 - self.core, 0)
        positions = np.arange(_MINIMIZER_BLOCK + self.choices, dtype=np.uint32)
        offsets = np.empty(len(data), np.uint8)
        for start in range(0, len(data), _MINIMIZER_BLOCK):
            size = min(_MINIMIZER_BLOCK, len(data) - start)
            hashes = (
                words[start : start + size + self.choices - 1] << excess_bits
            ) * GOLDEN_GAMMA >> 48
            minima = hashes.astype(np.uint32) << 16 | positions[: len(hashes)]
            covered = 1
            while covered < self.choices:
                step = min(covered, self.choices - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            offsets[start : start + size] = (minima & 0xFFFF) - positions[:size]
        return offsets


def _extract_padded_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract the substrings given by `starts` and `lengths`, zero-padded to `width` bytes."""
    matrix = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )[starts]
    matrix *= np.arange(width) < lengths[:, None]
    return matrix.view(f"S{width}").ravel()
