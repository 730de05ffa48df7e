"""Theme discovery in review and tip text, using spherical k-means on weighted, hashed word features.

Every iteration uses all texts, with no sampling or vocabulary pruning. Stop words and words with very high or
very low document frequency are down-weighted rather than removed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starmill.functions.text import words
from starmill.operators.frames import compute_once, top_n_per_group
from starmill.plans.star import keyed_feedback
from starmill.runtime import materialize, write_scratch
from starmill.sinks.target import replace_tables
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table_repartitioned, read_table

# Words are hashed into this many features, which bounds the model size regardless of the vocabulary.
NUM_FEATURES = 1 << 16
TEXTS_PER_TASK = 20_000
MAX_ITERATIONS = 15
STOP_WORD_WEIGHT = 0.1

TERMS_PER_THEME = 8
TERMS_PER_LABEL = 3

# Default dimension member for texts that contain no words.
NO_THEME = 0


def discover_themes(
    texts: DataFrame, themes: int = 12, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return a dimension of up to `themes` themes, and `texts` with `text` replaced by its `theme_id`.

    The result is independent of input row order and partitioning.
    """
    documents = write_scratch(
        compute_once(texts, words=sort_array(array_distinct(words("text")))).drop(
            "text"
        )
    )
    non_empty_docs = documents.where(size("words") > 0)
    empty_docs = (
        documents.where(size("words") == 0)
        .drop("words")
        .withColumn("theme_id", lit(NO_THEME))
    )
    default_theme = texts.sparkSession.sql(
        f"SELECT {NO_THEME} AS theme_id, 'none' AS theme, array()::ARRAY<STRING> AS terms"
    )
    if non_empty_docs.isEmpty():
        return default_theme, empty_docs
    assignments = write_scratch(_with_theme(non_empty_docs, themes, seed))
    return default_theme.union(_label_themes(assignments)), assignments.drop(
        "words"
    ).union(empty_docs)


def _with_theme(documents: DataFrame, themes: int, seed: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="present"
    )
    n_docs, doc_freq = (
        hashing_tf.transform(documents)
        .agg(count("*"), Summarizer.sum(col("present")))
        .first()
    )
    doc_freq = np.maximum(doc_freq.toArray(), 1)
    weights = np.log1p(doc_freq) ** 2 * np.log((n_docs + 1) / doc_freq)
    weights[
        list({hashing_tf.indexOf(word) for word in _stop_words()})
    ] *= STOP_WORD_WEIGHT
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="features"
    )

    # Initial centroids are sampled per partition, so partitioning and row order must be deterministic.
    distinct_docs = documents.groupBy("words").agg(
        count("*").cast("double").alias("copies")
    )
    partitioned = distinct_docs.repartition(
        math.ceil(n_docs / TEXTS_PER_TASK), "words"
    ).sortWithinPartitions("words")
    kmeans = KMeans(
        k=themes,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        distanceMeasure="cosine",
        weightCol="copies",
    )
    model = kmeans.fit(
        materialize(
            scaler.transform(hashing_tf.transform(partitioned)).select(
                "features", "copies"
            )
        )
    )
    predictions = model.transform(scaler.transform(hashing_tf.transform(documents)))
    return predictions.select(
        *documents.columns, (col("prediction") + 1).alias("theme_id")
    )


def _label_themes(assignments: DataFrame) -> DataFrame:
    """Label each theme with the words that are both frequent in it and specific to it."""
    counts = materialize(
        assignments.select("theme_id", explode("words").alias("word"))
        .groupBy("theme_id", "word")
        .count()
    )
    term_stats = counts.join(
        counts.groupBy("word").agg(F.sum("count").alias("everywhere")), "word"
    )
    weight = when(col("word").isin(_stop_words()), STOP_WORD_WEIGHT).otherwise(1)
    relevance = weight * col("count") * col("count") / col("everywhere")
    top_terms = top_n_per_group(
        term_stats, ["theme_id"], [relevance.desc(), "word"], TERMS_PER_THEME
    )
    terms = sort_array(collect_list(struct("position", "word")))["word"]
    label = array_join(F.slice(terms, 1, TERMS_PER_LABEL), ", ")
    return top_terms.groupBy("theme_id").agg(label.alias("theme"), terms.alias("terms"))


def _stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")


def review_themes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    themes: int = 12,
) -> DataFrame:
    """Cluster reviews and tips by their text, so that facts can be grouped by their main theme.

    The `theme` dimension holds each theme's label and top terms. `review_theme` links it to the fact table
    on `review_id`. Both tables are written to the warehouse, and their join is returned.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    facts = keyed_feedback(
        read_table_repartitioned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "tips"),
    )
    dimension, assignments = discover_themes(
        facts.select("review_id", "is_tip", "business_id", "text"), themes
    )
    replace_tables(warehouse, {"theme": dimension, "review_theme": assignments})
    joined = warehouse.read("review_theme").join(warehouse.read("theme"), "theme_id")
    return joined.select("review_id", "is_tip", "business_id", "theme_id", "theme")
