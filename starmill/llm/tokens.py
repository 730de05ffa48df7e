"""Text encoding with a `tokenizers` file, caching token IDs so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starmill.llm.arrays import to_binary_array, flatten_bytes

# Normalizer and pre-tokenizer steps that guarantee no token spans a boundary from `_find_word_boundaries`.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL_MAPPING = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}

# Latin, Greek and Cyrillic letters, which none of the normalizers above combine with an adjacent letter.
_ALPHABETS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's cached encoder."""
    definition = spark.sparkContext.broadcast(Path(path).read_text("utf-8"))
    return lambda: _load_encoder(definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


class TextEncoder:
    """Produces the same token IDs as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Texts are split at boundaries where the tokenizer would also split, and token IDs are cached for up to
    `max_words` words. Purely alphabetic words are passed directly to the tokenizer's model. Texts are encoded
    without splitting if the tokenizer configuration is unsupported or if they contain an added token.
    """

    def __init__(self, definition: str, max_words: int = 1_500_000):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._wordwise = _is_wordwise(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._spellings = _build_char_mapping(self._tokenizer) if self._wordwise else {}
        self._max_words = max_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` appended to each text, and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._wordwise
            else np.zeros(len(data) + 1, bool)
        )
        for token in self._added_tokens:
            if token.encode() in data.tobytes():
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        packed_ids, byte_offsets = flatten_bytes(
            self._ids_of(to_binary_array(data, word_offsets))
        )
        offsets = byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return np.insert(
            packed_ids.view("<u4"), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        # Looking up cached words in the batch dictionary is faster than the reverse because its hash table is small.
        batch_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._ask_library(uncached_words.cast(pa.large_string()))]
        )

        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        if (
            len(self._words) > self._max_words
            or self._words.nbytes > 32 * self._max_words
        ):
            # Evict the newer half of the cache, since the earliest words tend to be the most frequent.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        return ids

    def _ask_library(self, words: pa.Array) -> pa.Array:
        letters = "".join(map(chr, self._spellings)).strip()
        alpha_mask = (
            pc.match_substring_regex(words, f"^ ?[{letters}]+$").to_pylist()
            if letters
            else [False] * len(words)
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids_per_word = (
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if is_alpha
                else encode(word, add_special_tokens=False).ids
            )
            for word, is_alpha in zip(words.to_pylist(), alpha_mask, strict=True)
        )
        ids = pa.array(ids_per_word, pa.list_(pa.uint32()))
        return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a word's leading space and each letter within a word to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pieces_by_codepoint = {
        ord(letter): pre_tokenize(f"a{letter}a") for letter in _ALPHABETS
    }
    letter_map = {
        codepoint: pieces[0][1:-1]
        for codepoint, pieces in pieces_by_codepoint.items()
        if len(pieces) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_map}


def _is_wordwise(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def is_supported(step: dict, supported_specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in supported_specs)

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            is_supported(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(is_supported(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(
            is_supported(step, (_BYTE_LEVEL_MAPPING,)) for step in pre_tokenizers[1:]
        )
        and not any(
            t["normalized"] or t["content"].replace(" ", "a").isalpha()
            for t in config["added_tokens"]
        )
        and not (
            config["truncation"] or config["padding"] or config["model"].get("dropout")
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where an ASCII non-letter follows an ASCII letter, or where whitespace begins."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_non_space = data > ord(" ")
    is_non_space[1:] &= (data[1:] < 0x80) | np.logical_and.reduce(
        [data[:-1] != byte for byte in _WIDE_SPACE_BYTES]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)) | (
        is_non_space[:-1] & is_space[1:]
    )
    return is_boundary
