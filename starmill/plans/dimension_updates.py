"""Incremental dimension updates between full loads. Keys already referenced by facts never change.

Each job runs an initial load if its tables are missing from the warehouse, then applies the incremental changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starmill.operators.changes import is_delete, latest_per_key, build_scd2_history
from starmill.operators.dimensions import get_new_members
from starmill.operators.feeds import semi_join
from starmill.operators.frames import union_all
from starmill.plans import star
from starmill.plans.scope import feedback, filter_food_businesses
from starmill.plans.table_loads import load_categories
from starmill.runtime import log_metrics, run_concurrently, write_scratch
from starmill.schemas import LOCATION_COLUMNS
from starmill.sinks.merge import MergeResult, merge_changes, replace_keys
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_tables

DIRECTORY_TABLE = "business_directory"
LAST_ID = "last_id"

TRACKED_COLUMNS = ("address", "city", "state", "postal_code", "categories", "stars")


def upsert_businesses(warehouse: Warehouse, changes: DataFrame) -> MergeResult:
    """Merge a change log into the directory table, setting `last_change_id` on each changed business."""
    return merge_changes(
        warehouse,
        DIRECTORY_TABLE,
        changes.withColumn("last_change_id", col("change_id")),
        "business_id",
    )


def business_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the business change log to the directory table, avoiding a full export.

    Returns all businesses after the merge. `last_change_id` identifies the last change applied, if any. If the
    merge fails, the table is left unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, changes = read_tables(spark, data_dir, "businesses", "business_changes")
    if not warehouse.exists(DIRECTORY_TABLE):
        warehouse.replace(
            DIRECTORY_TABLE,
            businesses.withColumn("last_change_id", lit(None).cast("long")),
        )
    result = upsert_businesses(warehouse, changes)
    log_metrics(
        DIRECTORY_TABLE,
        inserted=result.inserted,
        updated=result.updated,
        deleted=result.deleted,
    )
    return warehouse.read(DIRECTORY_TABLE).select(
        "business_id",
        "name",
        *LOCATION_COLUMNS,
        "stars",
        "review_count",
        "categories",
        "last_change_id",
    )


def business_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each business's location, categories and rating to `business_history`.

    Versions start at 1 and never overlap. `valid_from` is null for the state that predates the change log, and
    `valid_to` is null for the current version.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, changes = read_tables(spark, data_dir, "businesses", "business_changes")
    return warehouse.replace(
        "business_history",
        build_scd2_history(businesses, changes, "business_id", TRACKED_COLUMNS),
    )


def get_last_used_id(warehouse: Warehouse, table: str, id_column: str) -> int:
    """Return the highest id ever used in a table. Jobs that delete members record this high-water mark as `LAST_ID`."""
    max_id = warehouse.read(table).agg(F.max(id_column)).first()[0] or 0
    return max(max_id, warehouse.version(table).notes.get(LAST_ID, 0))


def extend_dimension(
    warehouse: Warehouse, table: str, df: DataFrame, id_column: str
) -> None:
    """Append the new natural keys in `df` to a dimension table, assigning previously unused surrogate keys."""
    dimension = warehouse.read(table)
    last_id = get_last_used_id(warehouse, table, id_column)
    new_members = get_new_members(
        dimension, df, dimension.drop(id_column).columns, id_column, last_id
    )
    if not new_members.isEmpty():
        warehouse.append(table, new_members)


def read_extended_dimension(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a dimension table, flagging members added since its last full load with `is_new`."""
    paths = warehouse.version(table).paths
    parts = {False: paths[:1], True: paths[1:]}
    return union_all(
        warehouse.read(table, part).withColumn("is_new", lit(is_new))
        for is_new, part in parts.items()
    )


def location_dimension_extend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new locations to the dimension table. `is_new` flags those added after the initial load."""
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, changes = read_tables(spark, data_dir, "businesses", "business_changes")
    if not warehouse.exists("location"):
        warehouse.replace(
            "location", star.build_location_table(filter_food_businesses(businesses))
        )
    extend_dimension(
        warehouse,
        "location",
        filter_food_businesses(changes.where(~is_delete())),
        "location_id",
    )
    return read_extended_dimension(warehouse, "location")


def extend_categories(warehouse: Warehouse, food_businesses: DataFrame) -> None:
    """Append any new categories in `food_businesses` to the dimension table."""
    extend_dimension(
        warehouse, "categories", star.explode_categories(food_businesses), "category_id"
    )


def refresh_category_bridge(
    warehouse: Warehouse, latest_changes: DataFrame
) -> DataFrame:
    """Replace the bridge rows of the businesses in `latest_changes`, and return the links whose row count changed."""
    food_businesses = filter_food_businesses(latest_changes.where(~is_delete()))
    extend_categories(warehouse, food_businesses)
    categories = warehouse.read("categories")
    old_bridge = warehouse.read("businessCategories")
    new_links = star.build_category_bridge(food_businesses, categories)
    replace_keys(
        warehouse, "businessCategories", latest_changes, "business_id", new_links
    )

    old_links = semi_join(old_bridge, latest_changes, "business_id")
    return (
        union_all(
            [
                old_links.withColumn("is_old", lit(True)),
                new_links.withColumn("is_old", lit(False)),
            ]
        )
        .groupBy("business_id", "category_id")
        .agg(
            expr("count_if(is_old) AS rows_before"),
            expr("count_if(NOT is_old) AS rows_after"),
        )
        .where("rows_before != rows_after")
        .join(categories, "category_id")
        .select("business_id", "name", "rows_before", "rows_after")
    )


def category_bridge_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the category bridge table for changed businesses, preserving all other rows and existing category ids.

    Returns the before and after bridge row counts for each business and category whose count changed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, changes = read_tables(spark, data_dir, "businesses", "business_changes")
    _, latest_changes = run_concurrently(
        spark,
        lambda: warehouse.exists("businessCategories")
        or load_categories(filter_food_businesses(businesses), warehouse),
        lambda: write_scratch(
            latest_per_key(changes, ["business_id"]).select(
                "business_id", "op", "categories"
            )
        ),
    )
    return refresh_category_bridge(warehouse, latest_changes)


def user_inferred_members(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add a placeholder row, flagged `inferred`, for each unknown author so that joins to users drop no facts.

    The resulting dimension is written to `users_completed`, with the date of each user's first review or tip.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    users, reviews, tips = read_tables(spark, data_dir, "site_users", "reviews", "tips")
    feedback_with_user = feedback(reviews, tips).where("user_id IS NOT NULL")
    authors = feedback_with_user.groupBy("user_id").agg(
        F.min("date").alias("first_seen")
    )
    all_users = users.withColumn("known", lit(True)).join(authors, "user_id", "full")
    columns = (
        "user_id",
        "known IS NULL AS inferred",
        "average_stars",
        "fans",
        "review_count",
        "first_seen",
    )
    return warehouse.replace("users_completed", all_users.selectExpr(*columns))
