"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import numpy as np

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_CASE = np.frombuffer(_BYTES.tobytes().lower(), np.uint8)

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in _BYTES])
LETTER_OR_DIGIT = np.array([bytes([byte]).isalnum() or byte >= 0x80 for byte in _BYTES])


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of concatenated texts after ASCII lowercasing. Return the hashes and per-text offsets."""
    in_word = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    return hash_spans(
        _LOWER_CASE.take(data), starts, last_indices + 1 - starts
    ), np.searchsorted(starts, offsets)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A non-empty text under `ngram_size` words yields one n-gram."""
    n_words = np.diff(offsets)
    ngram_counts = np.maximum(n_words - ngram_size + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], ngram_counts)
    lengths = np.repeat(np.minimum(n_words, ngram_size), ngram_counts)
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for i in range(ngram_size):
        ngram_hashes = mix64(
            ngram_hashes
            + GOLDEN_GAMMA
            + word_hashes.take(starts + i, mode="clip") * (i < lengths)
        )
    return ngram_hashes, lengths_to_offsets(ngram_counts)
