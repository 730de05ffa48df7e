"""Small synthetic test corpora and reference implementations of the operators."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmill.catalog import load_reference_sql
from starmill.llm.tokens import get_tokenizer_path
from tests.support import frame, to_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12,5°C\u00a0 in  Zürich's  café, they've said.\n\n  Ünd   SO\u2003 on \n",
    "日本語のテキスト 🙂🙂 e\u0301 \u0301 İ, ΟΔΟΣ. \x00\x1c\x85 tail",
    "before <|endoftext|> after<|startoftext|>, <|im_end|>",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "shard row key carried kept removed node group item length start ids page content place part".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstuü", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts and null ids."""
    regular_rows = [
        (100, generate_text(1, 60)),
        (100, generate_text(1, 60)),
        (101, generate_text(2, 60)),
        (101, generate_text(3, 60)),
        (-5, generate_text(4, 60)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *regular_rows,
        (None, generate_text(5, 60)),
        (None, None),
        (2**62, generate_text(6, 60_000)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with those the operators use."""
    return add_conflicting_columns(frame(spark, "doc_id long, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def run_expected_sql(job, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(load_reference_sql(job)).to_arrow_table()


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode each text with the tokenizers library and append token id 0."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def compute_expected_components(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    shingle_sets = [build_shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]

    def get_min_doc_id(component: int) -> int | None:
        ids = {
            doc_id
            for (doc_id, _), label in zip(rows, labels, strict=True)
            if label == component
        }
        return min(ids - {None}, default=None)

    return [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, shingle_sets, labels, strict=True)
    ]


def compute_expected_span_removal(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's id, original size in bytes, retained bytes and removed spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"x" * width
        spans = [
            {"start": run.start(), "length": len(run[0])}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                bytes(
                    b
                    for b, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


def compute_expected_text_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
