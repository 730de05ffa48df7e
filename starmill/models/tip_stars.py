"""Star rating prediction from text, using ridge regression on hashed unigrams and bigrams."""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    make_date,
    octet_length,
    sqrt,
)

from starmill.functions.text import words
from starmill.plans.scope import feedback
from starmill.runtime import (
    materialize,
    run_with_metrics,
    log_metrics,
    make_scratch_path,
)
from starmill.sources.tables import read_table_repartitioned, read_table

NUM_FEATURES = 1 << 17
REG_PARAM = 0.05
MAX_ITERATIONS = 15

# The solver caches a task's features, which are several times the size of its text, and reads them every iteration.
TEXT_BYTES_PER_TASK = 16 << 20
# Per-row overhead, so that empty texts also count towards partition size.
ROW_BYTES = 16

LOWEST_STARS, HIGHEST_STARS = 1.0, 5.0


def with_text_features(texts: DataFrame) -> DataFrame:
    """Add `features`: the L2-normalized unigram and bigram counts of each text.

    Bigrams distinguish 'not bad' from 'bad'. Feature hashing needs no vocabulary, so there is no fit step.
    """
    with_bigrams = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        texts.withColumn("_words", words("text"))
    )
    terms = with_bigrams.withColumn("_terms", concat("_words", "_pairs"))
    counts = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="_terms", outputCol="_counts"
    ).transform(terms)
    return (
        Normalizer(inputCol="_counts", outputCol="features")
        .transform(counts)
        .select(*texts.columns, "features")
    )


def _repartition_by_text_size(texts: DataFrame) -> DataFrame:
    """Deal the rows evenly into tasks of up to about `TEXT_BYTES_PER_TASK`, equally many for each core.

    The files' splits are no measure of the work, since they count compressed bytes.
    """
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)).first()[0]
        or 1
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(
        cores * math.ceil(total_bytes / (cores * TEXT_BYTES_PER_TASK))
    )


def train_star_model(training: DataFrame, path: str) -> None:
    """Train a model that predicts `stars` from `text` and save it to `path`, which must not exist yet."""
    estimator = LinearRegression(
        labelCol="stars", regParam=REG_PARAM, maxIter=MAX_ITERATIONS, solver="l-bfgs"
    )
    examples = _repartition_by_text_size(training.select("stars", "text"))
    estimator.fit(materialize(with_text_features(examples).drop("text"))).save(path)


def predict_stars(texts: DataFrame, path: str) -> DataFrame:
    """Add `predicted_stars`, clipped to the range 1 to 5, using the model saved at `path`."""
    scored = LinearRegressionModel.load(path).transform(with_text_features(texts))
    clipped = least(greatest("prediction", lit(LOWEST_STARS)), lit(HIGHEST_STARS))
    return scored.select(*texts.columns, clipped.alias("predicted_stars"))


def tip_star_estimates(
    spark: SparkSession,
    data_dir: str,
    test_year: int = 2024,
    model_path: str | None = None,
) -> DataFrame:
    """Predict star ratings for tips with a model trained on the text of reviews dated before `test_year`.

    Held-out reviews are also scored, and their RMSE is logged with that of a baseline that predicts the
    training mean. If there is no training data, every prediction is the midpoint of the scale.
    """
    reviews, tips = (
        read_table_repartitioned(spark, data_dir, name) for name in ("reviews", "tips")
    )
    is_rated = col("stars").between(LOWEST_STARS, HIGHEST_STARS)
    is_training = col("date") < make_date(lit(test_year), lit(1), lit(1))
    training = read_table(spark, data_dir, "reviews").where(is_rated & is_training)
    held_out = reviews.where(is_rated & ~is_training)
    texts = feedback(held_out, tips).select(
        "is_tip", "review_id", "business_id", "text", "stars"
    )

    mean_stars = training.agg(avg("stars")).first()[0]
    if mean_stars is None:
        return texts.withColumn(
            "predicted_stars", lit((LOWEST_STARS + HIGHEST_STARS) / 2)
        )
    model_path = model_path or make_scratch_path(spark, "star-model")
    train_star_model(training, model_path)
    predictions, metrics = run_with_metrics(
        predict_stars(texts, model_path),
        materialize,
        test_reviews=count("stars"),
        test_rmse=sqrt(avg((col("predicted_stars") - col("stars")) ** 2)),
        baseline_rmse=sqrt(avg((mean_stars - col("stars")) ** 2)),
    )
    log_metrics("star estimates", **metrics)
    return predictions
