"""License detection: a classifier predicts each paragraph's license family, and template matching confirms it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from starmill.llm.license_model import CLASSES, LicenseModel, Paragraphs
from starmill.llm.license_notices import UNKNOWN
from starmill.llm.tasks import bounded_slices, ship_library, text_or_empty
from starmill.runtime import log_metrics

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int64(),
            "family": pa.string(),
            "probability": pa.float64(),
            "template_match": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)


def train_license_model(
    docs: DataFrame, sample_paragraphs: int = 2_000, max_chars: int = 600
) -> LicenseModel:
    """Train the classifier on the known notices, using lines sampled from `docs` as negative examples.

    Uses at most `sample_paragraphs` lines of up to `max_chars` characters. Sampling is based on the text hash and
    takes at most one line per distinct text, so the model is independent of row order and partitioning.
    """
    lines = split("text", "\n")
    candidates = docs.select(
        xxhash64("text").alias("draw"),
        lines[pmod(F.hash("text"), size(lines))].alias("line"),
    )
    sample_modulus = max(docs.count() // (4 * sample_paragraphs), 1)
    eligible = candidates.where(
        (pmod("draw", lit(sample_modulus)) == 0) & length("line").between(1, max_chars)
    )
    sample = eligible.distinct().orderBy("draw", "line").limit(sample_paragraphs)
    model = LicenseModel.train([row.line for row in sample.collect()])
    log_metrics("license_model", features=len(model.features), **model.held_out)
    return model


def scan_licenses(
    docs: DataFrame, model: LicenseModel, separator: str = "\n", min_match: float = 0.8
) -> DataFrame:
    """Detect license notices in each paragraph of `text`. For hard-wrapped text, pass a blank line as `separator`.

    Returns all input rows with two added columns, replacing any existing columns of the same name:

    * `findings`: one entry per paragraph with a predicted family, holding the zero-based `paragraph` index, `family`,
      calibrated `probability`, `template_match` score, and `confirmed` (true if the score is at least `min_match`);
    * `license`: the family of the first confirmed finding, or `unknown`.

    Each row is classified independently on its full text, so duplicate rows get identical results and ids are
    ignored. Null or empty text has no findings, and empty input returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    # Safe to broadcast: the model only holds features from its bounded training set.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(texts, 1 << 20)
        return pa.concat_arrays(
            [
                _detect_licenses(
                    texts[rows], broadcast_model.value, separator, min_match
                )
                for rows in slices
            ]
        )

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    scanned = docs.drop("findings", "license").withColumn(
        "findings", find_notices(text_or_empty())
    )
    return scanned.withColumn(
        "license", coalesce(get(confirmed, 0)["family"], lit(UNKNOWN))
    )


def _detect_licenses(
    texts: pa.Array, model: LicenseModel, separator: str, min_match: float
) -> pa.Array:
    split_texts = pc.split_pattern(texts, separator)
    paragraphs = Paragraphs.of(split_texts.values)
    offsets = split_texts.offsets.to_numpy()
    predictions, probabilities = model.predict(paragraphs)
    findings = [[] for _ in range(len(texts))]
    for idx in np.flatnonzero(predictions):
        row = np.searchsorted(offsets, idx, side="right") - 1
        family = CLASSES[predictions[idx]]
        score = model.template_match(family, paragraphs.word_pairs(idx))
        findings[row].append(
            (
                idx - offsets[row],
                family,
                float(probabilities[idx]),
                score,
                score >= min_match,
            )
        )
    return pa.array(findings, _FINDINGS_TYPE)
