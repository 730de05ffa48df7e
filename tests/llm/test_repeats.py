"""Tests for substring deduplication against a brute-force reference, and for merging front-coded runs."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmill.llm.jobs import repeated_passage_report
from starmill.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from starmill.llm.suffix_runs import front_code, front_decode, merge_runs
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    compute_expected_span_removal,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, get_executed_plan, frame, to_tuples

STRINGS = st.lists(st.sampled_from(b"\0a\xff"), min_size=5, max_size=5).map(bytes)


@given(st.lists(st.lists(STRINGS, max_size=12).map(sorted), max_size=9))
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    encoded_runs = [front_code(np.array(run, "S5")) for run in runs]
    merged = list(
        merge_runs(
            [
                front_decode(prefix_lens.tolist(), tails, 5)
                for prefix_lens, tails in encoded_runs
            ],
            5,
        )
    )
    strings = [string for _, _, string in merged]
    assert strings == sorted(string for run in runs for string in run)
    assert [prefix_len for _, prefix_len, _ in merged] == [
        len(commonprefix(pair)) for pair in pairwise([b"", *strings])
    ]
    assert [
        [string for run_index, _, string in merged if run_index == i]
        for i in range(len(runs))
    ] == runs


def test_merge_runs_skips_known_common_prefixes():
    # The prefix bytes are deliberately wrong: comparing them would give the opposite order.
    runs = [iter([(0, b"aaa0"), (3, b"zzz2")]), iter([(0, b"aaa1"), (3, b"bbb3")])]
    assert [string[3:] for _, _, string in merge_runs(runs, 4)] == [
        b"0",
        b"1",
        b"2",
        b"3",
    ]


def make_rows_with_repeats() -> list[tuple]:
    rng = random.Random(0)
    source = generate_text(50, 300)
    line = generate_text(51, 12)
    rows = [
        (20, source),
        (21, source),
        (19, source[:200]),
        (None, source),
        (22, apply_random_edits(source, 0, 9)),
    ]
    rows += [
        (30, "ab" * 200),
        (31, "ba" * 30),
        (32, "\0" * 60),
        (33, "\0" * 49),
        (34, "x" + "\0" * 50),
    ]
    rows += [
        (40, generate_text(52, 20)[:80]),
        (41, generate_text(52, 20)[:40]),
        (42, generate_text(52, 20)[40:80]),
    ]
    for i, length in enumerate([*range(40, 60), 75, 99, 300]):
        start = rng.randrange(1000)
        rows.append(
            (
                200 + i,
                f"{generate_text(60 + i, 5)}#{source[start : start + length]}#{line}{i}",
            )
        )
    return rows + make_edge_case_rows()


@pytest.mark.parametrize("division", [{}, {"fan_out": 3, "common_core": 4}])
def test_duplicate_and_edge_case_rows_match_brute_force(spark, division):
    rows = make_rows_with_repeats()
    assert_same_rows(
        remove_duplicate_spans(documents(spark, rows), **division),
        compute_expected_span_removal(rows, 50),
    )


@pytest.mark.parametrize("width", [4, 9, 80])
def test_custom_span_lengths_match_brute_force_on_small_alphabet(spark, width):
    rng = random.Random(width)
    fragments = ["".join(rng.choices("ab\0é", k=width // 3)) for _ in range(6)]
    rows = [
        (rng.randrange(50), "".join(rng.choices(fragments, k=rng.randrange(12))))
        for _ in range(80)
    ]
    assert_same_rows(
        remove_duplicate_spans(documents(spark, rows), width, common_core=30),
        compute_expected_span_removal(rows, width),
    )


def test_job_matches_brute_force_and_scans_input_once(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, retained, spans in compute_expected_span_removal(
            read_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    result = repeated_passage_report(spark, small_dir)
    assert get_executed_plan(result).split("Initial Plan")[0].count("FileScan") == 1
    assert_same_rows(result, expected)


def test_deduplication_preserves_utf8_boundaries_and_other_columns(spark):
    shared = generate_text(1, 20)
    rows = [
        (1, f"é{shared}é", 0, "a"),
        (2, f"x©{shared}èy", 0, "b"),
        (3, shared, 0, "c"),
    ]
    rows += [(4, None, None, None), (5, "", 0, "e")]
    docs_df = frame(spark, "doc_id long, text string, n_chars long, kept string", rows)
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, [rows[0], (2, "xy", 2, "b"), rows[3], rows[4]])


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(remove_duplicate_spans(documents(spark, []))) == []
