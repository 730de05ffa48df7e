"""Rating reports. Facts are pre-aggregated per business before dimension joins to avoid skew from hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    unix_date,
    when,
    year,
    zeroifnull,
)

from starmill.functions.lists import distinct_pieces
from starmill.functions.literals import plain_word
from starmill.functions.measures import pooled_mean, total
from starmill.operators.asof import as_of_join
from starmill.operators.feeds import prefilter_matches
from starmill.operators.frames import top_n_per_group
from starmill.operators.nested import unpivot_struct
from starmill.plans.scope import (
    feedback,
    build_feedback_aggregates,
    filter_food_businesses,
    filter_in_scope_businesses,
    rating_totals,
)
from starmill.schemas import PLAIN_ATTRIBUTES
from starmill.sources.tables import read_table, read_tables


def geography_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up in-scope businesses and their feedback by postal code, city and state, with a grand total.

    `level` identifies each row's aggregation level. Every level sums to the same totals.
    """
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    per_business = (
        feedback(reviews, tips).groupBy("business_id").agg(*build_feedback_aggregates())
    )
    hierarchy = ("state", "city", "postal_code")
    # In-scope businesses have no null location values, so a null marks a rolled-up column.
    level = coalesce(
        *(when(isnotnull(column), column) for column in reversed(hierarchy)), lit("all")
    )
    return (
        filter_in_scope_businesses(businesses)
        .join(per_business, "business_id", "left")
        .rollup(*hierarchy)
        .agg(
            F.count("*").alias("n_businesses"),
            total("n_reviews").alias("n_reviews"),
            total("n_tips").alias("n_tips"),
            pooled_mean("star_sum", "n_ratings").alias("avg_stars"),
        )
        .select(level.alias("level"), "*")
    )


def category_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feedback, distinct users and ratings by category and year, counting each fact once per category.

    Only dated reviews and tips of in-scope businesses are included. `n_users` is an exact distinct count.
    """
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    business_categories = filter_in_scope_businesses(businesses).select(
        "business_id", distinct_pieces("categories").alias("categories")
    )
    # Distinct user counts aren't additive across businesses, so this join relies on AQE skew handling.
    facts = (
        feedback(reviews, tips)
        .where("date IS NOT NULL")
        .join(business_categories, "business_id")
    )
    return (
        facts.select(
            explode("categories").alias("category"), year("date").alias("year"), "*"
        )
        .groupBy("category", "year", "user_id")
        .agg(*build_feedback_aggregates())
        .groupBy("category", "year")
        .agg(
            total("n_reviews").alias("n_reviews"),
            total("n_tips").alias("n_tips"),
            F.count("user_id").alias("n_users"),
            pooled_mean("star_sum", "n_ratings").alias("avg_stars"),
        )
    )


def top_businesses_per_city(
    spark: SparkSession, data_dir: str, count: int = 5, min_ratings: int = 5
) -> DataFrame:
    """Return the top `count` in-scope businesses in each city by average rating.

    A business needs at least `min_ratings` ratings to qualify. Ties are broken by most ratings, then lowest id.
    """
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    ratings = reviews.groupBy("business_id").agg(
        F.count("stars").alias("n_ratings"), avg("stars").alias("avg_stars")
    )
    eligible = filter_in_scope_businesses(businesses).join(
        ratings.where(col("n_ratings") >= min_ratings), "business_id"
    )
    ranked = top_n_per_group(
        eligible,
        ["state", "city"],
        [desc("avg_stars"), desc("n_ratings"), "business_id"],
        count,
    )
    return ranked.select(
        "state", "city", "position", "business_id", "n_ratings", "avg_stars"
    )


def attribute_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating of food businesses by attribute and value.

    Quoted variants such as u'free' and 'free' are normalized to one value. Dictionary attributes are excluded.
    """
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    ratings = reviews.groupBy("business_id").agg(*rating_totals())
    businesses_with_ratings = filter_food_businesses(businesses).join(
        ratings, "business_id", "left"
    )
    return (
        unpivot_struct(
            businesses_with_ratings,
            ["n_ratings", "star_sum"],
            "attributes",
            PLAIN_ATTRIBUTES,
        )
        .groupBy(
            col("field").alias("attribute"), plain_word(col("text")).alias("value")
        )
        .agg(
            F.count("*").alias("n_businesses"),
            total("n_ratings").alias("n_ratings"),
            pooled_mean("star_sum", "n_ratings").alias("avg_stars"),
        )
        .where("value IS NOT NULL")
    )


def rolling_business_rating(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Compute each business's trailing and lifetime average rating for every day on which it was rated.

    Ratings are pre-aggregated by day, so a window partition has at most one row per calendar day. Trailing
    sums are differences of cumulative sums, so the cost per row is constant regardless of the window size.
    """
    ratings = read_table(spark, data_dir, "reviews").dropna(
        subset=["business_id", "date", "stars"]
    )
    business_window = Window.partitionBy("business_id").orderBy("day")
    lifetime_window, expired_window = (
        business_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -days)
    )
    rating_count = F.sum("n_ratings")
    star_sum = F.sum("star_sum")
    trailing_count, trailing_sum = (
        agg.over(lifetime_window) - zeroifnull(agg.over(expired_window))
        for agg in (rating_count, star_sum)
    )
    return (
        ratings.groupBy("business_id", "date")
        .agg(unix_date("date").alias("day"), *rating_totals())
        .select(
            "business_id",
            "date",
            trailing_count.alias("n_trailing"),
            (trailing_sum / trailing_count).alias("trailing_stars"),
            (star_sum.over(lifetime_window) / rating_count.over(lifetime_window)).alias(
                "lifetime_stars"
            ),
        )
    )


def tip_prior_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tip to the same user's latest review of the business on or before the tip date.

    Tips without a match are kept with null review columns. Same-day reviews are tie-broken by highest id.
    """
    tips, reviews = read_tables(spark, data_dir, "tips", "reviews")
    join_keys = ["business_id", "user_id"]
    dated_reviews = reviews.where("date IS NOT NULL").select(
        *join_keys, "date", "review_id", "stars"
    )
    candidates = prefilter_matches(dated_reviews, tips, join_keys)
    joined = as_of_join(
        tips.select(*join_keys, "date", "text"),
        candidates,
        join_keys,
        "date",
        "review_id",
        "review",
    )
    days_since = datediff("date", "review.date").alias("days_since")
    return joined.select(
        *join_keys, "date", "text", "review.review_id", "review.stars", days_since
    )
