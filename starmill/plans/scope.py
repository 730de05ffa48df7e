"""Definitions shared by most jobs: food businesses, in-scope businesses, feedback and check-ins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmill.functions.lists import contains_any
from starmill.operators.calendar import explode_valid_timestamps
from starmill.operators.feeds import union_feeds
from starmill.schemas import FOOD_CATEGORIES, LOCATION_COLUMNS, REVIEW_SCHEMA


def is_food_business(allowed_categories: Iterable[str] = FOOD_CATEGORIES) -> Column:
    """Check whether a business lists at least one allowed category (exact match)."""
    return contains_any("categories", allowed_categories)


def has_complete_location() -> Column:
    """Check whether all six location columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in LOCATION_COLUMNS))


def filter_food_businesses(
    businesses: DataFrame, allowed_categories: Iterable[str] = FOOD_CATEGORIES
) -> DataFrame:
    return businesses.where(is_food_business(allowed_categories))


def filter_in_scope_businesses(
    businesses: DataFrame, allowed_categories: Iterable[str] = FOOD_CATEGORIES
) -> DataFrame:
    """Return food businesses with a complete location. Only their facts are loaded into the star schema.

    These are exactly the businesses with a match in the location dimension, so no join is needed.
    """
    return businesses.where(
        is_food_business(allowed_categories) & has_complete_location()
    )


def feedback(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Union reviews and tips into one feed with the review schema and an `is_tip` flag."""
    return union_feeds({False: reviews, True: tips}, REVIEW_SCHEMA, "is_tip")


def build_feedback_aggregates() -> list[Column]:
    """Return additive aggregates over `feedback` that can be rolled up to a coarser grain."""
    return [
        expr("count_if(NOT is_tip) AS n_reviews"),
        expr("count_if(is_tip) AS n_tips"),
        *rating_totals(),
    ]


def rating_totals() -> list[Column]:
    """Return aggregates for the count and sum of non-null `stars` values."""
    return [expr("count(stars) AS n_ratings"), expr("sum(stars) AS star_sum")]


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """Return one row of `business_id`, `date` and `minute` of the day per valid check-in, keeping duplicates."""
    return explode_valid_timestamps(checkins, "business_id", "date")
