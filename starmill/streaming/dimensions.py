"""Streaming jobs that update dimension tables from the business change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from starmill.operators.changes import is_delete, latest_per_key
from starmill.plans.dimension_updates import extend_categories, read_extended_dimension
from starmill.plans.scope import filter_food_businesses
from starmill.plans.star import build_categories_table
from starmill.schemas import CHANGE_SCHEMA
from starmill.sinks.increments import KeyedTable
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table, read_tables
from starmill.streaming.batches import batch_writer
from starmill.streaming.replay import replay_into

CURRENT_VALUE_COLUMNS = ("name", "city", "categories", "stars")


def current_businesses(warehouse: Warehouse) -> KeyedTable:
    """Return the keyed table holding the latest state of each business in the change stream."""
    keep_latest = partial(
        latest_per_key, keys=["business_id"], order=["changed_at", "last_change_id"]
    )
    return KeyedTable(warehouse, "business_current", ["business_id"], keep_latest)


def business_current_writer(
    changes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert streamed changes into `current_businesses`.

    A deleted business stays as a marked row, so that an older change arriving later can't revive it.
    """
    updates_df = changes.select(
        "business_id",
        col("change_id").alias("last_change_id"),
        "changed_at",
        is_delete().alias("deleted"),
        *(when(~is_delete(), col(name)).alias(name) for name in CURRENT_VALUE_COLUMNS),
    )
    table = current_businesses(warehouse)
    warehouse.ensure(table.name, updates_df.schema)
    return batch_writer(
        updates_df, warehouse, table.name, lambda batch: batch.upsert(table, batch.rows)
    )


def stream_business_current(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the business change log into `business_current`, keeping the latest change regardless of arrival order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = read_table(spark, data_dir, "business_changes").select(
        *CHANGE_SCHEMA.names, "business_id", *CURRENT_VALUE_COLUMNS
    )
    table = current_businesses(warehouse)
    replay_into(warehouse, table.name, business_current_writer, changes)
    return table.read()


def category_keys_writer(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that adds new categories from food business changes to the `categories` dimension.

    Retries are idempotent because the batch's categories already exist, so no batch ID tracking is needed.
    """
    food_changes_df = filter_food_businesses(changes.where(~is_delete())).select(
        "business_id", "categories"
    )
    return batch_writer(
        food_changes_df,
        warehouse,
        "categories",
        lambda batch: extend_categories(warehouse, batch.rows),
    )


def stream_category_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay the business change log into `categories`. New names get the next surrogate keys and the `is_new` flag."""
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, changes = read_tables(spark, data_dir, "businesses", "business_changes")
    if not warehouse.exists("categories"):
        warehouse.replace(
            "categories", build_categories_table(filter_food_businesses(businesses))
        )
    replay_into(
        warehouse,
        "categories",
        category_keys_writer,
        changes.select("op", "business_id", "categories"),
    )
    return read_extended_dimension(warehouse, "categories")
