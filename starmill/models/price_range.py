"""Predict a business's price range from its categories and other attributes using naive Bayes.

The model consists only of counts, so each business's own label can be subtracted from them. This gives
exact leave-one-out predictions at the cost of a single fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    ln,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from starmill.functions.lists import distinct_pieces
from starmill.functions.literals import plain_word
from starmill.plans.scope import filter_food_businesses
from starmill.runtime import materialize, run_with_metrics, log_metrics, write_scratch
from starmill.schemas import PLAIN_ATTRIBUTES
from starmill.sources.tables import read_table

PRICE_FIELD = "RestaurantsPriceRange2"
RANGES = (1, 2, 3, 4)

# Pseudocount, in businesses, that smooths each feature's price range distribution toward the class priors.
SMOOTHING = 20.0


def extract_business_features() -> Column:
    """Return a business's distinct categories and attribute values as an array of strings."""
    fields = [field for field in PLAIN_ATTRIBUTES if field != PRICE_FIELD]
    values = F.expr(
        "array(" + ", ".join(f"attributes.{field}" for field in fields) + ")"
    )
    attributes = transform(
        values,
        lambda text, index: concat(index.cast("string"), lit("="), plain_word(text)),
    )
    categories = transform(
        distinct_pieces("categories"), lambda name: concat(lit("category="), name)
    )
    return concat(coalesce(categories, array()), array_compact(attributes))


def predict_price_ranges(examples_df: DataFrame) -> DataFrame:
    """Replace the `traits` feature array with `predicted_range`, learned from the `stated_range` of all other rows."""
    count_exprs = {
        f"n_{price}": F.expr(f"count_if(stated_range = {price})") for price in RANGES
    }
    examples_df, class_counts = run_with_metrics(
        examples_df, materialize, **count_exprs
    )
    exploded_df = examples_df.select(
        "business_id", "stated_range", explode_outer("traits").alias("trait")
    )
    feature_counts_df = write_scratch(
        exploded_df.groupBy("trait").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )

    is_labeled = isnotnull("stated_range").cast("int")
    n_others = sum(class_counts.values()) - is_labeled
    n_others_with_feature = F.expr(" + ".join(count_exprs)) - is_labeled

    def score_class(price: int) -> Column:
        """Return the price range's leave-one-out log prior plus the sum of its features' log lifts."""
        own_count = col("stated_range").eqNullSafe(price).cast("int")
        prior = (class_counts[f"n_{price}"] + 1 - own_count) / (n_others + len(RANGES))
        prob_given_feature = (col(f"n_{price}") - own_count + SMOOTHING * prior) / (
            n_others_with_feature + SMOOTHING
        )
        return ln(prior) + zeroifnull(F.sum(ln(prob_given_feature / prior)))

    scored_df = (
        exploded_df.join(feature_counts_df, "trait", "left")
        .groupBy("business_id", "stated_range")
        .agg(array(*map(score_class, RANGES)).alias("scores"))
    )
    prediction_col = array_position("scores", array_max("scores")).cast("int")
    return scored_df.select(
        "business_id", "stated_range", prediction_col.alias("predicted_range")
    )


def price_range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price range of every food business and impute it where it is missing.

    Logs the accuracy on labeled rows, along with that of a majority-class baseline.
    """
    raw_price = col("attributes")[PRICE_FIELD]
    label_col = when(
        raw_price.isin(*map(str, RANGES)), raw_price.try_cast("int")
    ).alias("stated_range")
    food_df = filter_food_businesses(read_table(spark, data_dir, "businesses"))
    n_labeled = count("stated_range")
    predictions_df, metrics = run_with_metrics(
        predict_price_ranges(
            food_df.select(
                "business_id", label_col, extract_business_features().alias("traits")
            )
        ),
        materialize,
        stated=n_labeled,
        accuracy=try_divide(
            F.expr("count_if(predicted_range = stated_range)"), n_labeled
        ),
        baseline=try_divide(
            greatest(
                *(F.expr(f"count_if(stated_range = {price})") for price in RANGES)
            ),
            n_labeled,
        ),
    )
    log_metrics("price ranges", **metrics)
    return predictions_df.withColumn(
        "filled_range", coalesce("stated_range", "predicted_range")
    )
