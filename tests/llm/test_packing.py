"""Tests for sequence packing: each token is placed exactly once, and the genetic algorithm beats best-fit decreasing."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.grouping import Island
from starmill.llm.jobs import pack_with_word_tokenizer, sequence_packing_plan
from starmill.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    assign_bins,
)
from starmill.llm.tokens import get_tokenizer_path
from starmill.runtime import write_scratch
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    read_rows,
)
from tests.support import assert_same_rows, get_executed_plan, frame, to_tuples


def compute_expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    encoded = encode_with_reference_tokenizer(
        "word_bpe_49k.json", [text for _, text in rows]
    )
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            pack_token_ids(ids[start : start + capacity]),
        )
        for (doc_id, _), ids in zip(rows, encoded, strict=True)
        for start in range(0, len(ids), capacity)
    ]


def count_valid_sequences(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Assert that (sequence, offset, length) rows are contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (
        zip(*chunks, strict=True) for chunks in sequences.values()
    ):
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 99))
@settings(deadline=None, max_examples=50)
def test_offspring_are_valid_packings_and_best_cost_never_increases(sizes, seed):
    island = Island(np.array(sizes), 20, np.random.default_rng(seed))
    population = [island.founder(noise) for noise in (0, 0.5, 2)]
    offspring = [
        island.crossover(*population[1:]),
        island.mutate(population[2]),
        *island.evolve(population, 3, 20),
    ]
    for child in offspring:
        assert child.loads.tolist() == np.bincount(child.bins, sizes).tolist()
        assert 0 < child.loads.min() and child.loads.max() <= 20
    assert offspring[2].cost <= min(individual.cost for individual in population)


def test_crossover_copies_full_bin_and_reinserts_displaced_items():
    island = Island(np.array([6, 4, 5, 3, 9]), 10, np.random.default_rng(0))
    recipient = island.packing(np.array([0, 1, 1, 0, 2]))
    donor = island.packing(np.array([0, 0, 1, 2, 3]))
    assert sorted(island.crossover(recipient, donor).loads.tolist()) == [8, 9, 10]


def test_assign_bins_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = sorted(
        np.random.default_rng(0).integers(20, 51, 240).tolist(), reverse=True
    )
    items_df = frame(
        spark,
        "item long, length long, rank long",
        [(n, size, n) for n, size in enumerate(sizes)],
    )
    config = EvolutionConfig(pool_size=120, children_per_epoch=300)
    placements = to_tuples(assign_bins(items_df, 100, config))
    n_bins = count_valid_sequences(
        [(bin_id, offset, sizes[item]) for item, bin_id, offset in placements], 100
    )
    assert n_bins < len(
        Island(np.array(sizes), 100, np.random.default_rng(0)).founder(0).loads
    )
    assert_same_rows(assign_bins(items_df.repartition(5), 100, config), placements)


def test_items_are_shuffled_once_regardless_of_epoch_count(spark, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        "starmill.llm.packing.write_scratch",
        lambda df: written_dfs.append(df) or write_scratch(df),
    )
    items_df = spark.range(40).selectExpr(
        "string(id) AS item", "60 - id AS length", "id AS rank"
    )
    placements = to_tuples(
        assign_bins(items_df, 100, EvolutionConfig(pool_size=15, epochs=5))
    )
    assert sorted(int(item) for item, _, _ in placements) == list(range(40))
    count_valid_sequences(
        [(bin_id, offset, 60 - int(item)) for item, bin_id, offset in placements], 100
    )
    assert (
        get_executed_plan(*written_dfs).partition("Initial Plan")[0].count("Exchange")
        == 1
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    rows = make_edge_case_rows()
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks_df = pack_documents(
        documents(spark, rows),
        tokenizer_path,
        capacity=64,
        evolution=EvolutionConfig(pool_size=5),
    )
    assert_same_rows(
        chunks_df.select("doc_id", "piece", "start", "length", "ids"),
        compute_expected_chunks(rows, 64),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df).collect()
    }
    assert count_valid_sequences(
        to_tuples(chunks_df.select("sequence_id", "offset", "length")), 64
    ) == len(sequences)
    for chunk in chunks_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_job_is_within_one_sequence_of_lower_bound(spark, small_dir):
    packing_df = sequence_packing_plan(spark, small_dir)
    expected = compute_expected_chunks(
        read_rows(small_dir, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        packing_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    n_sequences = count_valid_sequences(
        to_tuples(packing_df.select("sequence_id", "offset", "length")), 2048
    )
    assert n_sequences <= math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1


def test_checksums_do_not_require_reading_or_shuffling_token_ids(spark, as_if_large):
    rows = make_edge_case_rows()
    packing_df = pack_with_word_tokenizer(documents(spark, rows), capacity=64).drop(
        "ids"
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(rows, 64)
    ]
    assert_same_rows(packing_df.drop("sequence_id", "offset"), expected)
    assert "ids#" not in get_executed_plan(packing_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        to_tuples(
            pack_documents(
                documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
            )
        )
        == []
    )
