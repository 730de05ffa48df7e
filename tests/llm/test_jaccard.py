"""Test the Jaccard join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from starmill.llm.jaccard import JaccardJoin
from starmill.llm.jobs import near_duplicate_components
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    compute_expected_components,
    generate_text,
    build_shingle_set,
    run_expected_sql,
)
from tests.support import assert_same_rows, assert_same_table, to_tuples


def test_chains_borderline_pairs_and_edge_cases_match_brute_force(spark):
    rows = make_edge_case_rows()
    text = generate_text(10, 150)
    for step in range(12):
        rows.append((300 - step, text := apply_random_edits(text, step, 2)))
    rows += [
        (400 + seed, apply_random_edits(generate_text(11, 120), seed, seed % 5))
        for seed in range(60)
    ]
    # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 19 falls just below it.
    for base_id, words, prefix_length in (
        (500, generate_text(12, 23).split(), 20),
        (502, generate_text(13, 22).split(), 19),
    ):
        rows += [
            (base_id, " ".join(words)),
            (base_id + 1, "\n\t".join(words[:prefix_length])),
        ]
    rows += [
        (600, "Two Words"),
        (601, "two  words "),
        (602, "two words more"),
        (603, "É"),
        (604, "é"),
        (605, ""),
    ]
    result = JaccardJoin(4, 0.85, tile_size=8).components(documents(spark, rows))
    assert_same_rows(result, compute_expected_components(rows, 4, "0.85"))


@pytest.mark.parametrize("similarity", [0.5, 0.75])
def test_finds_all_similar_pairs_without_rare_shingles(spark, similarity):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(1, 25))))
        for doc_id in range(150)
    ]
    links, membership = JaccardJoin(2, similarity, tile_size=10).links(
        documents(spark, rows)
    )
    canonical_ids = {
        build_shingle_set(text, 2): doc_id for doc_id, text in reversed(rows)
    }
    pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    assert_same_rows(links, [pair for pair in pairs if pair[2] >= similarity])
    assert_same_rows(
        membership,
        [(doc_id, canonical_ids[build_shingle_set(text, 2)]) for doc_id, text in rows],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    spark, reported, caplog
):
    rows = [
        (seed, apply_random_edits(generate_text(20, 200), seed, 1))
        for seed in range(1500)
    ]
    result = JaccardJoin(tile_size=64).components(documents(spark, rows))
    assert {component for _, _, component in to_tuples(result)} == {0}
    assert sum(
        r.figures["verified"] for r in caplog.records if r.subject == "jaccard_join"
    ) < 3 * len(rows)


def test_unrelated_documents_and_exact_duplicates_skip_verification(
    spark, reported, caplog
):
    rows = [(doc_id, generate_text(doc_id % 10, 60)) for doc_id in range(20)]
    assert_same_rows(
        JaccardJoin().components(documents(spark, rows)),
        compute_expected_components(rows, 5, "0.8"),
    )
    assert not [
        record
        for record in caplog.records
        if getattr(record, "subject", None) == "jaccard_join"
    ]


def test_drop_near_duplicates_keeps_one_document_per_component_with_all_columns(spark):
    text = generate_text(30, 200)
    rows = [
        (7, text),
        *[(3, apply_random_edits(text, 0, 1))] * 2,
        (None, text),
        (7, "other"),
        (8, None),
        (None, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = JaccardJoin().drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated, documents(spark, [rows[1], *rows[4:]]))


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        near_duplicate_components(spark, medium_dir),
        run_expected_sql(near_duplicate_components, medium_dir),
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(JaccardJoin().components(documents(spark, []))) == []
