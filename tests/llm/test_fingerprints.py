"""Test prefix hashes against direct string comparison."""

import random
from os.path import commonprefix

from pyspark.sql.functions import coalesce, lit

from starmill.llm.fingerprints import (
    PREFIX_LENGTHS,
    common_extension,
    fingerprint,
    prefix_similarity,
    spans_equal,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame, to_tuples


def test_spans_equal_and_common_extension_match_string_comparison(spark):
    rng = random.Random(0)

    def make_random_text() -> str:
        return "".join(rng.choices("\0🙂", weights=[5, 1], k=rng.randrange(30)))

    rows = [
        (
            make_random_text(),
            rng.randint(-1, 12),
            make_random_text(),
            rng.randint(-1, 12),
            rng.randint(-1, 8),
        )
        for _ in range(2000)
    ]
    long_text = generate_text(0, 120_000)
    rows += [
        (long_text, 5, "x" + long_text[:-9] + "#", 6, 600_000),
        (None, 0, "", 0, 0),
    ]
    df = frame(
        spark,
        "a string, i long, b string, j long, n long",
        [*rows, ("a", None, "a", 0, 1)],
    )
    i, j = df.i, df.j
    result = df.select(
        spans_equal("a", i, "b", j, df.n), common_extension("a", "b", i, j)
    )

    def compute_expected(
        a: str | None, i: int, b: str, j: int, n: int
    ) -> tuple[bool, int]:
        a = a or ""
        in_bounds = 0 <= i <= len(a) and 0 <= j <= len(b)
        extension = len(commonprefix([a[i:], b[j:]])) if in_bounds else 0
        return in_bounds and 0 <= n <= extension, extension

    assert to_tuples(result) == [
        *(compute_expected(*row) for row in rows),
        (None, None),
    ]


def test_fingerprints_match_iff_texts_match_regardless_of_row_position(spark):
    rows = (
        make_edge_case_rows()
        + make_edge_case_rows()[::-1]
        + [(0, "\0"), (0, "\0\0"), (0, "ab"), (0, "ba")]
    )
    pairs = set(
        to_tuples(
            documents(spark, rows).select(
                coalesce("text", lit("")), fingerprint("text")
            )
        )
    )
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert to_tuples(documents(spark, []).select(fingerprint("text"))) == []


def test_prefix_similarity_rounds_common_prefix_down_to_hashed_length(spark):
    text = generate_text(1, 500)
    pairs = [
        (text, text[:length] + suffix)
        for length in (0, 3, 4, 100, 2000, len(text))
        for suffix in ("", "#" * 900)
    ]
    pairs += [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]

    def compute_expected(a: str, b: str) -> float:
        prefix_length = max(
            length
            for length in [0, *PREFIX_LENGTHS]
            if length <= len(commonprefix([a, b]))
        )
        return 1.0 if a == b else prefix_length / max(len(a), len(b))

    fingerprints = frame(spark, "a string, b string", pairs).select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    assert to_tuples(
        fingerprints.select(prefix_similarity(fingerprints.a, fingerprints.b))
    ) == [(compute_expected(a or "", b or ""),) for a, b in pairs]
