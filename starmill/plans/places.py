"""Geospatial jobs on business locations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from starmill.functions.measures import finite
from starmill.operators.components import connected_components
from starmill.operators.spatial import (
    find_linked_cells,
    sum_within_radius,
    with_position,
)
from starmill.plans.scope import filter_food_businesses
from starmill.runtime import materialize
from starmill.sources.tables import read_table

COORDINATE_COLUMNS = ["latitude", "longitude"]


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range and aren't the placeholder (0, 0)."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return in_range & expr("latitude != 0 OR longitude != 0")


def nearby_competitors(
    spark: SparkSession, data_dir: str, radius_metres: float = 500
) -> DataFrame:
    """Return the count and average rating of each food business's neighbours.

    Neighbours are the other food businesses within a great-circle distance of `radius_metres`, regardless of
    city. Businesses without valid coordinates are excluded.
    """
    stars = col("stars")
    # Each business's own contribution is subtracted below. That isn't possible with an infinite sum, so
    # infinities are counted separately. NaN counts as both a positive and a negative infinity.
    contributions = {
        "businesses": lit(1),
        "rated": stars.isNotNull().cast("int"),
        "star_sum": zeroifnull(finite(stars)),
        "rising": when(stars >= math.inf, 1).otherwise(0),
        "falling": when(-stars >= math.inf, 1).otherwise(0),
    }
    food_businesses = filter_food_businesses(
        read_table(spark, data_dir, "businesses")
    ).where(has_valid_coordinates())
    points = food_businesses.groupBy(*COORDINATE_COLUMNS).agg(
        *(F.sum(value).alias(name) for name, value in contributions.items())
    )
    radius_totals = materialize(
        sum_within_radius(points, list(contributions), radius_metres)
    )

    neighbour_totals = {
        name: col(name) - value for name, value in contributions.items()
    }
    pos_inf_term, neg_inf_term = (
        when(neighbour_totals[name] > 0, math.inf).otherwise(0)
        for name in ("rising", "falling")
    )
    return food_businesses.join(radius_totals, COORDINATE_COLUMNS).select(
        "business_id",
        neighbour_totals["businesses"].alias("n_neighbours"),
        try_divide(
            neighbour_totals["star_sum"] + pos_inf_term - neg_inf_term,
            neighbour_totals["rated"],
        ).alias("neighbour_stars"),
    )


def location_site_clusters(
    spark: SparkSession, data_dir: str, radius_metres: float = 30
) -> DataFrame:
    """Group businesses into physical sites by single-linkage clustering with a threshold of `radius_metres`.

    A site's id is its smallest business id. Connected components are computed over grid cells rather than
    businesses, because all businesses in a cell always belong to the same site.
    """
    businesses = read_table(spark, data_dir, "businesses").where(
        has_valid_coordinates()
    )
    components = connected_components(
        find_linked_cells(
            businesses.select(*COORDINATE_COLUMNS).distinct(), radius_metres
        )
    )
    site_members = materialize(
        with_position(businesses, radius_metres)
        .join(components.withColumnRenamed("node", "cell"), "cell", "left")
        .select("business_id", coalesce("component", "cell").alias("site"))
    )
    sites = site_members.groupBy("site").agg(
        F.min("business_id").alias("site_id"), count("*").alias("site_size")
    )
    return site_members.join(materialize(sites), "site").drop("site")
