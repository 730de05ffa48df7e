"""Test byte-level BPE against the tiktoken library."""

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary
from starmill.llm.jobs import byte_pair_round_trip
from starmill.llm.tokens import get_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, frame, to_tuples

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=15),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=10),
)
@settings(deadline=None)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    reference = tiktoken.Encoding(
        "whole", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [*pieces, pieces[0] * (300 // len(pieces[0]) + 1)]
    encoded = Vocabulary(ranks).encode(pa.array(pieces, pa.binary()))
    assert encoded.to_pylist() == list(map(reference.encode_ordinary, pieces))


def test_round_trips_edge_cases_and_long_pieces(spark, library):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("a'sZ9½ \n\t\x1c\x85\u00a0\u180e\u200b.é\u0301語🙂", k=30))
        for _ in range(300)
    ]
    long_pieces = [
        "a" * 100_000,
        " " * 5_000 + "x",
        generate_text(1, 3_000).replace(" ", ""),
        "é" * 128,
        "-" * 257,
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts + long_pieces))
    codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE))
    result = documents(spark, rows).select(
        "doc_id", codec.encode("text"), codec.decode(codec.encode("text"))
    )
    assert_same_rows(
        result,
        [
            (i, library.encode_ordinary(text or ""), (text or "").encode())
            for i, text in rows
        ],
    )
    assert_same_rows(codec.round_trip(documents(spark, rows)), result)
    empty_docs = documents(spark, [])
    assert (
        to_tuples(empty_docs.select(codec.encode("text")))
        == to_tuples(codec.round_trip(empty_docs))
        == []
    )


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, library):
    codec = BytePairCodec(spark, get_tokenizer_path(RANK_FILE))
    token_ids = frame(spark, "ids array<int>", [(None,), ([],), ([300, None, 301],)])
    assert to_tuples(token_ids.select(codec.decode("ids"))) == [
        (b"",),
        (b"",),
        (library.decode_bytes([300, 301]),),
    ]
    with pytest.raises(Exception, match="out of bounds"):
        frame(spark, "ids array<int>", [([60_000],)]).select(
            codec.decode("ids")
        ).collect()


def test_round_trip_job_matches_tiktoken(spark, small_dir, library):
    def compute_count_and_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    rows = read_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        byte_pair_round_trip(spark, small_dir),
        [(doc_id, *compute_count_and_digests(text)) for doc_id, text in rows],
    )
