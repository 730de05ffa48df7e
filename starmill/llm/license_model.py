"""A paragraph classifier for license families: multinomial logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    sum_by_item,
)
from starmill.llm.license_notices import (
    CLAUSES,
    GRANTS,
    HARD_NEGATIVES,
    NAMES,
    OTHER_NAMES,
    UNKNOWN,
    generate_notices,
)
from starmill.llm.words import LETTER_OR_DIGIT, hash_ngrams, hash_words

CLASSES = (UNKNOWN, *NAMES)

_FEATURE_BITS = 22
_EXAMPLES_PER_FAMILY = 400
_HOLDOUT_FRACTION = 0.25
_STEPS, _STEP_SIZE, _L1_PENALTY = 120, 1.0, 0.15


@dataclass(frozen=True)
class Paragraphs:
    """Word hashes for a batch of paragraphs, lowercased and stripped of punctuation."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str]) -> Paragraphs:
        return cls(
            *hash_words(*flatten_bytes(pa.array(texts, pa.string())), LETTER_OR_DIGIT)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def features(
        self, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct unigram and bigram feature ids as a flat array with offsets."""
        keys = []
        for ngrams, offsets in (
            (self.words, self.offsets),
            hash_ngrams(self.words, self.offsets, 2),
        ):
            feature_ids = (ngrams >> 64 - _FEATURE_BITS).astype(np.int64)
            ngram_keys = (
                offsets_to_parent_indices(offsets) << _FEATURE_BITS | feature_ids
            )
            keys.append(
                ngram_keys
                if feature_mask is None
                else ngram_keys[feature_mask[feature_ids]]
            )
        keys = np.sort(np.concatenate(keys))
        keys = keys[find_run_offsets(keys)[:-1]]
        return keys & (1 << _FEATURE_BITS) - 1, lengths_to_offsets(
            np.bincount(keys >> _FEATURE_BITS, minlength=len(self))
        )

    def word_pairs(self, index: int) -> frozenset[tuple[int, int]]:
        return frozenset(
            pairwise(self.words[self.offsets[index] : self.offsets[index + 1]].tolist())
        )


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier: sorted `features`, their per-class `weights`, and the bigrams of each family's notices.

    A family is predicted only if its probability is at least `min_probability`. `held_out` stores the calibration
    metrics.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[frozenset]]
    min_probability: float = 0.5
    held_out: dict[str, float] | None = None

    @classmethod
    def train(
        cls,
        negative_texts: Sequence[str],
        target_precision: float = 0.99,
        seed: int = 0,
    ) -> LicenseModel:
        """Train on variants of the known notices, against ordinary paragraphs (`negative_texts`) and hard negatives.

        Paragraphs in `negative_texts` that contain a known notice are excluded. A quarter of the examples is held out
        for temperature scaling and to find the lowest probability threshold that achieves `target_precision`.
        """
        rng = np.random.default_rng(seed)
        templates = {
            family: _extract_bigrams(generate_notices(family)) for family in NAMES
        }
        all_templates = [
            template
            for family_templates in templates.values()
            for template in family_templates
        ]
        negative_texts = list(
            compress(
                negative_texts,
                (
                    not any(map(bigrams.issuperset, all_templates))
                    for bigrams in _extract_bigrams(negative_texts)
                ),
            )
        )
        texts, labels = _generate_examples(negative_texts, rng)
        is_holdout = rng.random(len(texts)) < _HOLDOUT_FRACTION
        model = cls(
            *_fit(Paragraphs.of(texts[~is_holdout]), labels[~is_holdout]), templates
        )
        return model._calibrated(
            Paragraphs.of(texts[is_holdout]), labels[is_holdout], target_precision
        )

    def predict(self, paragraphs: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's predicted index in `CLASSES` (0 for unknown) and its highest class probability."""
        probabilities = _softmax(self._scores(paragraphs))
        confidence = probabilities.max(axis=1)
        return (
            probabilities.argmax(axis=1) * (confidence >= self.min_probability),
            confidence,
        )

    def template_match(self, family: str, bigrams: frozenset) -> float:
        """Return the highest fraction of a notice's bigrams found in a paragraph, across the family's notices."""
        return max(
            len(template & bigrams) / len(template)
            for template in self.templates[family]
        )

    def _scores(self, paragraphs: Paragraphs) -> np.ndarray:
        feature_mask = np.zeros(1 << _FEATURE_BITS, bool)
        feature_mask[self.features] = True
        features, offsets = paragraphs.features(feature_mask)
        return (
            sum_by_item(self.weights[np.searchsorted(self.features, features)], offsets)
            + self.bias
        )

    def _calibrated(
        self, paragraphs: Paragraphs, labels: np.ndarray, target_precision: float
    ) -> LicenseModel:
        logits = self._scores(paragraphs)

        def log_loss(temperature: float) -> float:
            return -np.log(
                _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
            ).mean()

        temperature = float(min(np.geomspace(0.25, 4, 41), key=log_loss))
        calibrated = replace(
            self, weights=self.weights / temperature, bias=self.bias / temperature
        )
        predicted, confidence = calibrated.predict(paragraphs)
        positive_indices = np.flatnonzero(predicted)[
            np.argsort(-confidence[predicted > 0])
        ]
        precision_at_k = np.cumsum(
            predicted[positive_indices] == labels[positive_indices]
        ) / np.arange(1, len(positive_indices) + 1)
        calibrated = replace(
            calibrated,
            min_probability=float(
                confidence[positive_indices][precision_at_k >= target_precision].min(
                    initial=1
                )
            ),
        )
        accuracy = float((calibrated.predict(paragraphs)[0] == labels).mean())
        metrics = {
            "examples": len(labels),
            "accuracy": accuracy,
            "temperature": temperature,
        }
        return replace(
            calibrated,
            held_out=metrics | {"min_probability": calibrated.min_probability},
        )


def _extract_bigrams(texts: Sequence[str]) -> list[frozenset]:
    paragraphs = Paragraphs.of(texts)
    return [paragraphs.word_pairs(index) for index in range(len(paragraphs))]


def _generate_examples(
    negative_texts: Sequence[str], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate labeled paragraphs, randomly adding a copyright line or filler text to notices and hard negatives."""
    fillers = [*negative_texts, *HARD_NEGATIVES]

    def pick(texts: Sequence[str]) -> str:
        return texts[rng.integers(len(texts))]

    def add_context(notice: str) -> str:
        copyright_holder = " ".join(pick(fillers).split()[:2])
        prefix = pick(
            [
                "",
                "",
                f"Copyright (c) {rng.integers(1990, 2030)} {copyright_holder}.",
                pick(fillers),
            ]
        )
        return f"{prefix} {notice} {pick(['', '', pick(fillers)])}"

    variants = {
        family: [
            generate_notices(family),
            generate_notices(family),
            CLAUSES.get(family, generate_notices(family)),
        ]
        for family in NAMES
    }
    variants[UNKNOWN] = [
        HARD_NEGATIVES,
        [grant.format(name) for name in OTHER_NAMES for grant in GRANTS],
    ]
    examples = [(text, 0) for text in negative_texts] + [
        (add_context(pick(pick(variants[name]))), label)
        for label, name in enumerate(CLASSES)
        for _ in range(_EXAMPLES_PER_FAMILY * (3 if name == UNKNOWN else 1))
    ]
    texts, labels = zip(*examples, strict=True)
    return np.array(texts, object), np.array(labels)


def _fit(
    paragraphs: Paragraphs, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize L1-regularized log loss with proximal AdaGrad. Features whose weights are all zero are dropped."""
    feature_ids, offsets = paragraphs.features()
    features, column_indices = np.unique(feature_ids, return_inverse=True)
    feature_order = np.argsort(column_indices, kind="stable")
    row_indices = offsets_to_parent_indices(offsets)[feature_order]
    column_offsets = find_run_offsets(column_indices[feature_order])

    # The last row is the bias, which isn't penalized.
    weights = np.zeros((len(features) + 1, len(CLASSES)), np.float32)
    squared_grad_sum = np.ones_like(weights)
    penalty = np.append(np.full(len(features), _L1_PENALTY), 0).astype(np.float32)
    for _ in range(_STEPS):
        errors = _softmax(
            sum_by_item(weights.take(column_indices, axis=0), offsets) + weights[-1]
        )
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack(
            (
                sum_by_item(errors.take(row_indices, axis=0), column_offsets),
                errors.sum(axis=0),
            )
        )
        squared_grad_sum += gradient**2
        step = _STEP_SIZE / np.sqrt(squared_grad_sum)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step * penalty[:, None], 0
        )
    is_nonzero = weights[:-1].any(axis=1)
    return features[is_nonzero], weights[:-1][is_nonzero], weights[-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
