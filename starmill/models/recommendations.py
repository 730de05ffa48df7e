"""Business recommendations based on recent popularity in the towns a user has visited.

A business's score for a user is the greater of two values: its share of the recency-weighted visits in
its town times the user's share of visits to that town, and a fifth of its share of the recency-weighted
visits globally. Within a ranking, scores follow popularity order for every user. The top entries of the
visited towns' rankings and the global ranking therefore contain a user's exact top N, so no user has to
be scored against all businesses.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    lower,
    trim,
)

from starmill.operators.feeds import semi_join
from starmill.operators.frames import repeat_rows, top_n_per_group
from starmill.operators.keys import assign_dense_keys
from starmill.plans.scope import filter_food_businesses
from starmill.runtime import materialize, log_metrics, run_concurrently
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_tables

HALF_LIFE_DAYS = 365

# Weight of the global ranking, relative to town weights that sum to 1 per user.
GLOBAL_WEIGHT = 0.2

# Cannot collide with a town key, which always contains a separator.
_GLOBAL_SCOPE = ""

USER_BUSINESS_KEY = ["user_id", "business_id"]


def get_past_visits(
    reviews: DataFrame, businesses: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return one row per user and business reviewed before `cutoff`, with its `town` and recency `weight`."""
    town = concat_ws(
        "|", *(lower(trim(coalesce(column, lit("")))) for column in ("state", "city"))
    )
    age_days = datediff(lit(cutoff), F.max("date"))
    # Integer weights sum to the same total in any order, which keeps tie-breaking deterministic.
    weight = ceil(1_000_000 * F.pow(0.5, age_days / HALF_LIFE_DAYS)) + 1
    return (
        reviews.where(isnotnull("user_id") & (col("date") < cutoff))
        .groupBy(*USER_BUSINESS_KEY)
        .agg(weight.alias("weight"))
        .join(businesses.select("business_id", town.alias("town")), "business_id")
    )


def recommend(visits: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unvisited businesses for each user, ranked by `position`."""
    town_visits = visits.select(
        *USER_BUSINESS_KEY, "weight", col("town").alias("chart"), lit(1.0).alias("pull")
    )
    global_visits = town_visits.withColumns(
        {"chart": lit(_GLOBAL_SCOPE), "pull": lit(GLOBAL_WEIGHT)}
    )
    interactions = town_visits.unionByName(global_visits)
    return _recommend_from_rankings(
        interactions, _compute_user_affinities(interactions), visits, count
    )


def recommend_most_popular(
    visits: DataFrame, users: DataFrame, count: int
) -> DataFrame:
    """Return the popularity baseline: for each of `users`, the unvisited businesses with the most visitors."""
    interactions = visits.selectExpr(
        *USER_BUSINESS_KEY, "1L AS weight", f"'{_GLOBAL_SCOPE}' AS chart", "1D AS pull"
    )
    return _recommend_from_rankings(
        interactions,
        semi_join(_compute_user_affinities(interactions), users, "user_id"),
        visits,
        count,
    )


def _compute_user_affinities(interactions: DataFrame) -> DataFrame:
    """Sum `pull` into an affinity (`interest`) and count visits for each user and ranking (`chart`)."""
    return interactions.groupBy("user_id", "chart").agg(
        F.sum("pull").alias("interest"), F.count("*").alias("visited")
    )


def _recommend_from_rankings(
    interactions: DataFrame, affinities: DataFrame, visits: DataFrame, count: int
) -> DataFrame:
    """Rank businesses by total `weight` per `chart`, then return each user's top-scoring unvisited candidates."""
    popularity = interactions.groupBy("chart", "business_id").agg(
        F.sum("weight").alias("attention")
    )
    ranked = assign_dense_keys(
        popularity, ["chart", desc("attention"), "business_id"], "entry"
    )
    ranking_stats = ranked.groupBy("chart").agg(
        F.min("entry").alias("top"),
        F.count("*").alias("length"),
        F.sum("attention").alias("all_attention"),
    )
    # Fetch one extra candidate per visited business, so `count` remain after the visited ones are excluded.
    candidate_ranges = affinities.join(materialize(ranking_stats), "chart").selectExpr(
        "user_id",
        "top",
        "interest / all_attention AS rate",
        f"least(visited + {count}, length) AS depth",
    )
    scores = (
        repeat_rows(candidate_ranges, "depth", "place")
        .selectExpr("user_id", "rate", "top + place - 1 AS entry")
        .join(ranked, "entry")
        .groupBy(*USER_BUSINESS_KEY)
        .agg(expr("max(rate * attention) AS score"))
        .join(visits, USER_BUSINESS_KEY, "left_anti")
    )
    recommendations = top_n_per_group(
        scores, ["user_id"], [desc("score"), "business_id"], count
    )
    return recommendations.select("user_id", "position", "business_id")


def business_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    count: int = 10,
    test_year: int = 2024,
) -> DataFrame:
    """Recommend `count` unvisited food businesses to each user, using only reviews from before `test_year`.

    The result is written to `recommendations`. The number of hits on held-out reviews is logged for both this
    model and the popularity baseline.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, reviews = read_tables(spark, data_dir, "businesses", "reviews")
    cutoff = datetime.date(test_year, 1, 1)
    visits = materialize(
        get_past_visits(reviews, filter_food_businesses(businesses), cutoff)
    )
    test_visits = (
        reviews.where(col("date") >= cutoff).select(*USER_BUSINESS_KEY).distinct()
    )

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(test_visits, USER_BUSINESS_KEY, "left_semi").count()

    hits, baseline_hits = run_concurrently(
        spark,
        lambda: count_hits(
            warehouse.replace("recommendations", recommend(visits, count))
        ),
        lambda: count_hits(
            recommend_most_popular(
                visits, test_visits.select("user_id").distinct(), count
            )
        ),
    )
    log_metrics("recommendations", hits=hits, baseline_hits=baseline_hits)
    return warehouse.read("recommendations")
