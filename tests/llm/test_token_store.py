"""Tests comparing the word-level encoder with the tokenizers library, and wavelet matrices with NumPy arrays."""

import json
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm.jobs import token_store_round_trip
from starmill.llm.token_store import TokenStore
from starmill.llm.tokens import TextEncoder, get_tokenizer_path
from starmill.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, to_tuples

TOKENIZER = "byte_bpe_50k.json"

FRAGMENTS = [
    *"aZs19 \n\t.,'<é\u0301İΣ\u00a0\u2003\u3000\x85\x1c🙂",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "the",
]
WORDS = st.text(st.characters(max_codepoint=0x540, categories=["L"]), max_size=5)
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | WORDS | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.mark.parametrize(
    ("name", "prefix_space"),
    [("byte_bpe_50k", False), ("word_bpe_49k", False), ("byte_bpe_50k", True)],
)
def test_encoder_matches_reference_tokenizer(name, prefix_space):
    config = json.loads(Path(get_tokenizer_path(f"{name}.json")).read_text("utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config), max_words=200)
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))

    @given(st.lists(TEXTS, min_size=1, max_size=8))
    @settings(max_examples=300, deadline=None)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_reference()


@pytest.mark.parametrize(
    "size, n_ids",
    [(0, 2), (1, 1), (256, 3), (1000, 256), (70_000, 50_000), (500, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, n_ids):
    ids = np.random.default_rng(size).zipf(1.2, size) % n_ids
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.ids().tolist() == matrix.access(np.arange(size)).tolist() == ids.tolist()
    )
    for token in {0, 1, -1, n_ids - 1, 1 << 20, *ids[:5].tolist()}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        for end in (0, size // 3, size):
            assert matrix.rank(token, end) == np.sum(ids[:end] == token)


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, as_if_large
):
    rows = make_edge_case_rows()
    store = TokenStore.write(
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER),
        shard_tokens=50,
    )
    stored_rows = to_tuples(store.documents().orderBy("start"))
    expected_ids = encode_with_reference_tokenizer(
        TOKENIZER, [text for _, text in rows]
    )
    expected_rows = [
        (doc_id, len(ids), pack_token_ids(ids))
        for (doc_id, _), ids in zip(rows, expected_ids, strict=True)
    ]
    assert_same_rows(
        [(doc_id, n_tokens, ids) for doc_id, _, n_tokens, ids in stored_rows],
        expected_rows,
    )
    assert [row[0] for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row[1] for row in stored_rows] == list(
        accumulate((row[2] for row in stored_rows[:-1]), initial=0)
    )


def test_store_is_searchable_without_decoding(spark, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(20)]
    TokenStore.write(
        documents(spark, list(enumerate(texts))),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER),
        0,
        300,
    )
    (tmp_path / "tokens-000000-of-a-failed-task.wm").write_bytes(b"cut off")
    store = TokenStore(spark, str(tmp_path))
    ordered_tokens = [
        (token, doc_id, offset)
        for doc_id, ids in enumerate(encode_with_reference_tokenizer(TOKENIZER, texts))
        for offset, token in enumerate(ids)
    ]
    token_rows = [(position, *row) for position, row in enumerate(ordered_tokens)]
    query_tokens = [0, token_rows[5][1], 60_000]

    assert store.shards().count() > 3
    assert_same_rows(store.tokens(250, 900), token_rows[250:900])
    assert_same_rows(
        store.occurrences(query_tokens),
        [row for row in token_rows if row[1] in query_tokens],
    )
    assert_same_rows(
        store.counts(query_tokens),
        [(token, sum(row[1] == token for row in token_rows)) for token in query_tokens],
    )


def test_job_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_rows(small_dir, "documents", "doc_id", "text")), strict=True
    )
    encoded = encode_with_reference_tokenizer(TOKENIZER, texts)
    columns = (
        doc_ids,
        accumulate(map(len, encoded[:-1]), initial=0),
        map(len, encoded),
        (zlib.crc32(pack_token_ids(ids)) for ids in encoded),
    )
    assert_same_rows(
        token_store_round_trip(spark, small_dir), list(zip(*columns, strict=True))
    )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER)
    )
    assert to_tuples(store.documents()) == []
