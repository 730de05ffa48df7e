"""Jobs that each reload one part of the star schema and return the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from starmill.functions.literals import plain_word
from starmill.operators.dimensions import attach_surrogate_key, extract_dimension
from starmill.plans import star
from starmill.plans.scope import (
    feedback,
    filter_food_businesses,
    filter_in_scope_businesses,
)
from starmill.plans.suppression import without_erased_users
from starmill.runtime import (
    run_with_metrics,
    log_metrics,
    run_concurrently,
    write_scratch,
)
from starmill.schemas import LOCATION_COLUMNS
from starmill.sinks.target import replace_tables
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import (
    read_table_repartitioned,
    read_stored_columns,
    read_table,
    read_tables,
)

# Maps each column of the amenity profile dimension to its source attribute field.
AMENITIES = {
    "alcohol": "Alcohol",
    "wifi": "WiFi",
    "noise_level": "NoiseLevel",
    "attire": "RestaurantsAttire",
    "price_range": "RestaurantsPriceRange2",
}


def review_fact_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the `review` fact table with the reviews and tips of in-scope businesses.

    Tips get generated ids and null votes and stars. Row counts before and after filtering are
    logged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    facts = without_erased_users(
        warehouse,
        star.build_review_table(reviews, tips, filter_in_scope_businesses(businesses)),
    )
    (stored_df, metrics), rows_before = run_concurrently(
        spark,
        lambda: run_with_metrics(
            facts, lambda df: warehouse.replace("review", df), rows_after=count("*")
        ),
        feedback(reviews, tips).count,
    )
    log_metrics("review", rows_before=rows_before, **metrics)
    return stored_df


def checkin_calendar_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload `year` and `month` with a key and twelve monthly counts for each business and year with check-ins.

    `year_id` starts at 1, ordered by business and year. The number of invalid timestamps is logged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    calendar = star.CheckinCalendar(
        read_table_repartitioned(spark, data_dir, "checkins")
    )
    _, invalid_count = run_concurrently(
        spark,
        lambda: replace_tables(
            warehouse, {"year": calendar.year, "month": calendar.month}
        ),
        calendar.count_invalid_pieces,
    )
    log_metrics("month", invalid_pieces=invalid_count)
    return warehouse.read("month")


def business_table_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the central `business` table and its `location` and `schedule` dimensions.

    Returns the join of the three stored tables, which shows that both foreign keys resolve.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    food_df = _prune_schedule_attributes(
        filter_food_businesses(read_table(spark, data_dir, "businesses"))
    )
    location, numbered_df = run_concurrently(
        spark,
        lambda: star.build_location_table(food_df),
        lambda: star.add_business_number(food_df.drop("name", "categories")),
    )
    business = star.build_business_table(numbered_df, location)
    replace_tables(
        warehouse,
        {
            "location": location,
            "schedule": star.build_schedule_table(numbered_df),
            "business": business,
        },
    )
    return (
        warehouse.read("business")
        .join(warehouse.read("location"), "location_id")
        .join(warehouse.read("schedule"), "schedule_id")
        .select(*business.columns, *LOCATION_COLUMNS, "monday")
    )


def location_dimension_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the distinct food business locations, including incomplete ones, with deterministic surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    food_df = filter_food_businesses(read_table(spark, data_dir, "businesses"))
    return warehouse.replace("location", star.build_location_table(food_df))


def category_bridge_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Explode category lists into the `categories` dimension and the `businessCategories` bridge table.

    Returns the stored bridge table joined to the stored category names.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    load_categories(
        filter_food_businesses(read_table(spark, data_dir, "businesses")), warehouse
    )
    bridge_df = warehouse.read("businessCategories").join(
        warehouse.read("categories"), "category_id"
    )
    return bridge_df.select("business_id", "category_id", "name")


def load_categories(food_df: DataFrame, warehouse: Warehouse) -> None:
    categories = write_scratch(star.build_categories_table(food_df))
    replace_tables(
        warehouse,
        {
            "categories": categories,
            "businessCategories": star.build_category_bridge(food_df, categories),
        },
    )


def business_attributes_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload `attributes` by flattening each food business's nested attributes into columns.

    Parking, ambience and meal dictionaries become boolean columns. The number that fail to parse is logged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    food_df = filter_food_businesses(read_table(spark, data_dir, "businesses"))
    numbered_df, unparseable_count = run_concurrently(
        spark,
        lambda: star.add_business_number(food_df.select("business_id", "attributes")),
        lambda: star.count_unparseable_dictionaries(food_df),
    )
    log_metrics("attributes", unreadable_dictionaries=unparseable_count)
    return warehouse.replace("attributes", star.build_attributes_table(numbered_df))


def schedule_dimension_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the `schedule` dimension with each food business's weekly hours as raw source strings."""
    warehouse = warehouse or Warehouse.scratch(spark)
    food_df = _prune_schedule_attributes(
        filter_food_businesses(read_table(spark, data_dir, "businesses"))
    )
    numbered_df = star.add_business_number(
        food_df.select("business_id", "attributes", "hours")
    )
    return warehouse.replace("schedule", star.build_schedule_table(numbered_df))


def user_dimension_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload `users` with each user's counters. Names are PII and are excluded from the warehouse.

    Nothing is written if the source is missing a required column.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    users = star.build_users_table(read_stored_columns(spark, data_dir, "site_users"))
    return warehouse.replace("users", without_erased_users(warehouse, users))


def amenity_profile_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the `amenity_profile` junk dimension from five normalized attributes.

    Returns each food business with its `profile_id` and the five values.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    amenity_columns = (
        plain_word(col("attributes")[field]).alias(name)
        for name, field in AMENITIES.items()
    )
    cleaned_df = filter_food_businesses(
        read_table(spark, data_dir, "businesses")
    ).select("business_id", *amenity_columns)
    profiles = warehouse.replace(
        "amenity_profile", extract_dimension(cleaned_df, list(AMENITIES), "profile_id")
    )
    keyed_df = attach_surrogate_key(
        cleaned_df, profiles, list(AMENITIES), "profile_id", null_safe=True
    )
    return keyed_df.select("business_id", "profile_id", *AMENITIES)


def _prune_schedule_attributes(businesses: DataFrame) -> DataFrame:
    """Prune the 35 attribute fields that `schedule` doesn't need, so they are neither scanned nor sorted."""
    return businesses.withColumn("attributes", struct("attributes.Open24Hours"))
