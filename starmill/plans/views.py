"""Jobs that each return the result of a single load step without writing a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, count, posexplode

from starmill.functions.measures import total
from starmill.functions.text import truncate_text, strip_line_feeds
from starmill.functions.times import opening_interval, split_timestamps, stamp_date
from starmill.operators.calendar import (
    MONTHS,
    pivot_monthly_counts,
    with_year_and_month,
)
from starmill.operators.frames import compute_once, join_null_safe
from starmill.operators.keys import assign_dense_keys, get_row_by_dense_key
from starmill.operators.nested import explode_dictionary, unpivot_struct
from starmill.plans.scope import (
    explode_checkins,
    feedback,
    filter_food_businesses,
    has_complete_location,
)
from starmill.plans.star import YEAR_KEY, keyed_feedback
from starmill.runtime import log_metrics
from starmill.schemas import (
    DICTIONARY_ATTRIBUTES,
    FOOD_CATEGORIES,
    LOCATION_COLUMNS,
    WEEKDAYS,
)
from starmill.sources.tables import read_table_repartitioned, read_table, read_tables


def food_business_filter(
    spark: SparkSession, data_dir: str, allowed: Iterable[str] = FOOD_CATEGORIES
) -> DataFrame:
    """Return the businesses covered by the star schema: those in at least one `allowed` category.

    Matching is exact, so 'Food, Bars' passes while 'Food Trucks', 'Food,Bars' and 'food' don't.
    """
    businesses = read_table(spark, data_dir, "businesses")
    return filter_food_businesses(businesses, allowed).select(
        "business_id", "name", "categories"
    )


def location_key_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach a location key to every food business, using a null-safe join so incomplete locations also match.

    The keys match the location dimension. `n_at_location` is the number of food businesses at the location.
    """
    food_df = filter_food_businesses(read_table(spark, data_dir, "businesses"))
    location_counts = food_df.groupBy(*LOCATION_COLUMNS).agg(
        count("*").alias("n_at_location")
    )
    joined_df = join_null_safe(
        food_df,
        assign_dense_keys(location_counts, LOCATION_COLUMNS, "location_id"),
        LOCATION_COLUMNS,
    )
    return joined_df.select(
        "business_id",
        "location_id",
        "n_at_location",
        has_complete_location().alias("complete"),
    )


def tip_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys 1 to n to tips, which have no id, ordering by all columns. Duplicates get adjacent keys."""
    tips = read_table(spark, data_dir, "tips")
    sort_columns = ["business_id", "date", "user_id", "text", "compliment_count"]
    return assign_dense_keys(tips, sort_columns, "tip_key").select(
        "tip_key", *tips.columns
    )


def tip_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tips, with their generated ids, from the unfiltered union of reviews and tips."""
    return keyed_feedback(*read_tables(spark, data_dir, "reviews", "tips")).where(
        "is_tip"
    )


def review_text_strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip line feeds from review and tip text for newline-delimited exports.

    Line feeds are removed without a replacement character. Carriage returns are preserved.
    """
    feedback_df = feedback(*read_tables(spark, data_dir, "reviews", "tips"))
    return feedback_df.select(
        "is_tip", "review_id", "business_id", strip_line_feeds("text").alias("text")
    )


def checkin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check-in with its day, year and month, and log the number of invalid timestamps dropped."""
    checkins = read_table_repartitioned(spark, data_dir, "checkins")
    invalid_timestamps = F.filter(
        split_timestamps("date"), lambda timestamp: stamp_date(timestamp).isNull()
    )
    log_metrics(
        "check-in events",
        dropped_pieces=checkins.agg(total(array_size(invalid_timestamps))).first()[0],
    )
    return with_year_and_month(explode_checkins(checkins).drop("minute"))


def month_row_lookup(spark: SparkSession, data_dir: str, year_id: int = 1) -> DataFrame:
    """Return the twelve monthly counts for `year_id`, keyed as in the `month` table. Unknown keys return no rows."""
    monthly_counts = pivot_monthly_counts(
        explode_checkins(read_table_repartitioned(spark, data_dir, "checkins")),
        "business_id",
    )
    return get_row_by_dense_key(monthly_counts, YEAR_KEY, "year_id", year_id).select(
        "year_id", *MONTHS
    )


def review_preview(
    spark: SparkSession, data_dir: str, rows: int = 20, width: int = 20
) -> DataFrame:
    """Return a deterministic preview of the reviews with the lowest ids, with both truncated and full text."""
    preview_df = read_table(spark, data_dir, "reviews").orderBy("review_id").limit(rows)
    short_text = truncate_text(col("text"), width).alias("short_text")
    return preview_df.select(
        "review_id", "business_id", "stars", "date", short_text, "text"
    )


def nested_attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's dictionary attributes to one row per key, including keys with no column in `attributes`.

    `value` is null unless it is an unquoted true or false. Truncated dictionaries produce no rows.
    """
    businesses = read_table_repartitioned(spark, data_dir, "businesses")
    unpivoted_df = unpivot_struct(
        businesses, ["business_id"], "attributes", DICTIONARY_ATTRIBUTES
    )
    return explode_dictionary(unpivoted_df, "text").withColumnRenamed(
        "field", "attribute"
    )


def opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the weekly hours of food businesses into numeric intervals. Weekday 1 is Monday.

    Each day with non-null hours gets a row. If parsing fails, `readable` is false and both numbers are null.
    """
    food_df = filter_food_businesses(read_table(spark, data_dir, "businesses"))
    weekly_hours = array(*(f"hours.{day}" for day in WEEKDAYS))
    daily_hours_df = food_df.select(
        "business_id", posexplode(weekly_hours).alias("day", "text")
    ).where("text IS NOT NULL")
    return compute_once(daily_hours_df, hours=opening_interval(col("text"))).selectExpr(
        "business_id", "day + 1 AS weekday", "hours IS NOT NULL AS readable", "hours.*"
    )
