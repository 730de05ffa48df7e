"""Analytics jobs on the bipartite graph of users and the businesses they review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starmill.operators.bipartite import solve_bipartite
from starmill.operators.feeds import semi_join
from starmill.operators.overlap import nearest_by_overlap
from starmill.plans.scope import filter_food_businesses
from starmill.runtime import materialize, run_with_metrics
from starmill.sources.tables import read_table, read_tables

DAMPING = 0.85
# Maximum relative error of an influence score.
SCORE_TOLERANCE = 0.0005

# Regularization strength: shrinks each bias towards zero, equivalent to this many ratings at the global mean.
SHRINKAGE = 5.0
# Maximum absolute error of an adjusted rating, in stars.
RATING_TOLERANCE = 0.0005


def filter_reviews_with_keys(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a non-null `business_id` and `user_id`."""
    return reviews.dropna(subset=["business_id", "user_id"])


def shared_audience_businesses(
    spark: SparkSession, data_dir: str, top_k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each food business's closest competitors by reviewer overlap.

    Return up to `top_k` matches per business, ranked by descending similarity, each sharing at least
    `min_shared` reviewers. The ranking is exact.

    `similarity` is the Jaccard similarity of the two businesses' reviewer sets.
    """
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    edges = (
        filter_reviews_with_keys(reviews).select("business_id", "user_id").distinct()
    )
    food_edges = semi_join(edges, filter_food_businesses(businesses), "business_id")
    nearest = nearest_by_overlap(food_edges, top_k, min_shared)
    return nearest.withColumnsRenamed({"item": "business_id", "other": "other_id"})


def business_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank businesses by PageRank in the undirected graph of users and the businesses they reviewed.

    Scores average 1 over all nodes. Solving for each node's score divided by its degree makes the linear
    system symmetric.
    """
    reviews = filter_reviews_with_keys(read_table(spark, data_dir, "reviews"))
    edges = materialize(
        reviews.selectExpr("business_id AS left", "user_id AS right").distinct()
    )

    def build_nodes(side: str) -> DataFrame:
        degrees = edges.groupBy(col(side).alias("name")).agg(count("*").alias("degree"))
        return degrees.withColumns(
            {"diagonal": col("degree"), "load": lit(1 - DAMPING)}
        )

    weighted_edges = edges.withColumn("weight", lit(DAMPING))
    solution = solve_bipartite(
        weighted_edges,
        build_nodes("left"),
        build_nodes("right"),
        tolerance=SCORE_TOLERANCE * (1 - DAMPING),
    )
    return solution.selectExpr(
        "name AS business_id", "degree AS n_reviewers", "value * degree AS score"
    )


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each business's mean rating for reviewer bias and small sample size.

    Stars are modelled as the global mean plus a user bias and a business bias, fitted by ridge regression.
    The adjusted rating is the global mean plus the business bias.
    """
    ratings = filter_reviews_with_keys(read_table(spark, data_dir, "reviews")).where(
        "stars BETWEEN 1 AND 5"
    )
    ratings_by_pair = ratings.groupBy(
        col("business_id").alias("left"), col("user_id").alias("right")
    )
    edges, global_stats = run_with_metrics(
        ratings_by_pair.agg(
            count("*").alias("weight"), F.sum("stars").alias("star_sum")
        ),
        materialize,
        mean=expr("coalesce(sum(star_sum) / sum(weight), 0)"),
    )

    def build_nodes(side: str, sign: int) -> DataFrame:
        n_ratings = F.sum("weight")
        star_sum = F.sum("star_sum")
        return edges.groupBy(col(side).alias("name")).agg(
            count("*").alias("degree"),
            (n_ratings + SHRINKAGE).alias("diagonal"),
            (sign * (star_sum - global_stats["mean"] * n_ratings)).alias("load"),
            n_ratings.alias("n_ratings"),
            (star_sum / n_ratings).alias("raw_stars"),
        )

    # Solve for the negated user biases so that the normal equations have positive weights.
    solution = solve_bipartite(
        edges,
        build_nodes("left", 1),
        build_nodes("right", -1),
        tolerance=RATING_TOLERANCE * SHRINKAGE,
    )
    adjusted_stars = (global_stats["mean"] + col("value")).alias("adjusted_stars")
    return solution.select(
        col("name").alias("business_id"), "n_ratings", "raw_stars", adjusted_stars
    )
