"""Incremental updates to fact tables between full loads.

Each job initializes its target table if it doesn't exist, then applies the incremental batch.
The updates are idempotent: reapplying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct, when

from starmill.functions.times import month_label
from starmill.operators.asof import as_of_join
from starmill.operators.calendar import MONTHS, pivot_monthly_counts
from starmill.operators.changes import CHANGE_ORDER, is_delete, latest_per_key
from starmill.operators.dimensions import attach_surrogate_key
from starmill.operators.feeds import anti_join, prefilter_matches, semi_join
from starmill.operators.frames import union_all
from starmill.plans import star
from starmill.plans.dimension_updates import extend_dimension
from starmill.plans.ingest import (
    parse_checkin_lines,
    materialize_parsed_records,
    read_tip_files,
)
from starmill.plans.scope import (
    explode_checkins,
    feedback,
    has_complete_location,
    is_food_business,
    filter_in_scope_businesses,
)
from starmill.plans.star_load import has_star
from starmill.plans.star_refresh import refresh_star
from starmill.plans.suppression import without_erased_users
from starmill.runtime import log_metrics, run_concurrently, write_scratch
from starmill.schemas import TIP_SCHEMA
from starmill.sinks.merge import MergeResult, merge_changes, replace_keys
from starmill.sinks.target import replace_tables
from starmill.sinks.warehouse import Warehouse
from starmill.sources.deliveries import restore_csv_files
from starmill.sources.records import filter_rejected_records, filter_valid_records
from starmill.sources.tables import read_table_repartitioned, read_table, read_tables

CHECKIN_FILES_TABLE = "checkin_files"


def merge_review_facts(
    warehouse: Warehouse, changes: DataFrame, kept: DataFrame
) -> MergeResult:
    """Merge a review change log into `review_fact`, deleting reviews reassigned to a business outside `kept`."""

    def filter_in_scope_reviews(reviews: DataFrame) -> DataFrame:
        return semi_join(reviews, kept, "business_id")

    return merge_changes(
        warehouse, "review_fact", changes, "review_id", admit=filter_in_scope_reviews
    )


def review_fact_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the review change log to `review_fact` (reviews of in-scope businesses) and return the updated table.

    Inserted, updated and deleted row counts are logged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, reviews, changes = read_tables(
        spark, data_dir, "businesses", "reviews", "review_changes"
    )
    in_scope_businesses = filter_in_scope_businesses(businesses)
    if not warehouse.exists("review_fact"):
        warehouse.replace(
            "review_fact", semi_join(reviews, in_scope_businesses, "business_id")
        )
    result = merge_review_facts(warehouse, changes, in_scope_businesses)
    log_metrics(
        "review_fact",
        inserted=result.inserted,
        updated=result.updated,
        deleted=result.deleted,
    )
    return warehouse.read("review_fact")


def review_partition_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the review change log to `reviews_by_month`, rewriting only the affected month partitions.

    Return each month's row counts before and after the merge. `touched` is true if the partition contains a
    review from the change log either before or after the merge.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    reviews, changes = read_tables(spark, data_dir, "reviews", "review_changes")
    table = "reviews_by_month"
    month = month_label("date")
    before = (
        warehouse.read(table)
        if warehouse.exists(table)
        else warehouse.replace(table, reviews, month)
    )
    merge_changes(warehouse, table, changes, "review_id", month)
    snapshots = {True: before, False: warehouse.read(table)}
    combined = union_all(
        df.withColumn("is_old", lit(is_old)) for is_old, df in snapshots.items()
    )
    return (
        combined.join(
            changes.select("review_id", lit(True).alias("logged")).distinct(),
            "review_id",
            "left",
        )
        .groupBy(month.alias("month"))
        .agg(
            expr("count_if(is_old) AS rows_before"),
            expr("count_if(NOT is_old) AS rows_after"),
            expr("count(logged) > 0 AS touched"),
        )
    )


def ingest_checkin_batch(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add check-in JSON lines to the `year` and `month` tables, skipping any `file_name` already processed.

    File names are tracked in `checkin_files`. The month table's version notes list which of those records are
    committed, so a file is marked as processed atomically with its counts. The year table is extended
    first; if the job fails after that, the next run reuses the new keys.
    """
    committed_paths = warehouse.version("month").notes.get(CHECKIN_FILES_TABLE, [])
    warehouse.ensure(CHECKIN_FILES_TABLE, lines.select("file_name").schema)
    new_lines = (
        anti_join(
            lines, warehouse.read(CHECKIN_FILES_TABLE, committed_paths), "file_name"
        )
        if committed_paths
        else lines
    )
    parsed = materialize_parsed_records(parse_checkin_lines(new_lines))
    counts, staged_files, staged_rejects = run_concurrently(
        warehouse.spark,
        lambda: write_scratch(
            pivot_monthly_counts(
                explode_checkins(filter_valid_records(parsed)), "business_id"
            ).drop("n_stamps")
        ),
        lambda: warehouse.stage(
            CHECKIN_FILES_TABLE, new_lines.select("file_name").distinct()
        ),
        lambda: warehouse.stage(
            "checkin_files_rejected", filter_rejected_records(parsed, "file_name")
        ),
    )

    extend_dimension(warehouse, "year", counts, "year_id")
    increment = write_scratch(
        attach_surrogate_key(counts, warehouse.read("year"), star.YEAR_KEY, "year_id")
    )
    merged_counts = (
        increment.unionByName(semi_join(warehouse.read("month"), increment, "year_id"))
        .groupBy(*star.YEAR_KEY, "year_id")
        .agg(*(expr(f"sum({month}) AS {month}") for month in MONTHS))
    )
    replace_keys(
        warehouse,
        "month",
        increment,
        "year_id",
        merged_counts,
        {CHECKIN_FILES_TABLE: [*committed_paths, *staged_files.paths]},
    )
    warehouse.amend(staged_files, keep=committed_paths)
    warehouse.amend(staged_rejects)


def month_table_increment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally add new check-ins to `year` and `month` without rescanning historical check-ins.

    Existing rows keep their `year_id`, and new rows continue the sequence.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists("month"):
        calendar = star.CheckinCalendar(
            read_table_repartitioned(spark, data_dir, "checkins")
        )
        replace_tables(warehouse, {"year": calendar.year, "month": calendar.month})
    ingest_checkin_batch(warehouse, read_table(spark, data_dir, "checkin_lines"))
    return warehouse.read("month")


def find_new_tips(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming tips that are not in `existing`."""
    candidate_matches = prefilter_matches(existing, incoming, TIP_SCHEMA.names)
    new_tips = (
        union_all(
            [
                incoming.withColumn("stored", lit(False)),
                candidate_matches.withColumn("stored", lit(True)),
            ]
        )
        .groupBy(*TIP_SCHEMA.names)
        .agg(bool_or("stored").alias("stored"))
        .where("NOT stored")
    )
    return new_tips.drop("stored")


def append_new_tips(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Append the distinct incoming tips not already in the `tips` table and return the appended rows."""
    return warehouse.append("tips", find_new_tips(warehouse.read("tips"), incoming))


def tip_append_new(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append and return only the new tips from a CSV batch that may overlap with earlier batches.

    Tips have no id, so they are deduplicated on all five columns. Malformed records go to `tip_quarantine`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tips, lines = read_tables(spark, data_dir, "tips", "tip_lines")
    _, parsed = run_concurrently(
        spark,
        lambda: warehouse.exists("tips") or warehouse.replace("tips", tips),
        lambda: read_tip_files(spark, restore_csv_files(lines, TIP_SCHEMA)),
    )
    _, appended = run_concurrently(
        spark,
        lambda: warehouse.replace("tip_quarantine", filter_rejected_records(parsed)),
        lambda: append_new_tips(warehouse, filter_valid_records(parsed)),
    )
    return appended


def get_scope_changes(businesses: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the businesses that a change log moves into scope (`action` 'add') or out of scope ('retract')."""
    is_in_scope = ~is_delete() & is_food_business() & has_complete_location()
    after = latest_per_key(changes, ["business_id"]).select(
        "business_id", is_in_scope.alias("is_kept")
    )
    before = filter_in_scope_businesses(businesses).select(
        "business_id", lit(True).alias("was_kept")
    )
    scope_changes = after.join(before, "business_id", "left").where(
        "is_kept != (was_kept IS NOT NULL)"
    )
    return scope_changes.select(
        "business_id", when(col("is_kept"), "add").otherwise("retract").alias("action")
    )


def apply_scope_changes(
    warehouse: Warehouse, scope_changes: DataFrame, reviews: DataFrame, tips: DataFrame
) -> None:
    """Delete existing facts for the businesses in `scope_changes` and backfill facts for those entering scope."""
    backfill = star.build_review_table(
        reviews, tips, scope_changes.where("action = 'add'")
    )
    replace_keys(
        warehouse,
        "review",
        scope_changes,
        "business_id",
        without_erased_users(warehouse, backfill),
    )


def fact_scope_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the `review` table for businesses that enter or leave scope, without a full reload.

    Return those businesses with their review and tip counts. If the warehouse has the full star schema, the change
    log is also applied to its other tables to avoid orphaned facts.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, changes = read_tables(spark, data_dir, "businesses", "business_changes")
    reviews, tips = read_tables(spark, data_dir, "reviews", "tips")
    initial_facts = star.build_review_table(
        reviews, tips, filter_in_scope_businesses(businesses)
    )
    _, scope_changes = run_concurrently(
        spark,
        lambda: warehouse.exists("review")
        or warehouse.replace("review", initial_facts),
        lambda: write_scratch(get_scope_changes(businesses, changes)),
    )
    if has_star(warehouse):
        refresh_star(warehouse, star.StarSources.from_folder(spark, data_dir), changes)
    else:
        apply_scope_changes(warehouse, scope_changes, reviews, tips)
    return (
        union_all(
            [
                scope_changes,
                semi_join(
                    feedback(reviews, tips).select("business_id", "is_tip"),
                    scope_changes,
                    "business_id",
                ),
            ]
        )
        .groupBy("business_id")
        .agg(
            F.max("action").alias("action"),
            expr("count_if(NOT is_tip) AS n_reviews"),
            expr("count_if(is_tip) AS n_tips"),
        )
    )


def review_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted review to its business's city, categories and stars as of the insert time.

    `found` is false if the business was unknown or deleted at that time.
    """
    businesses, business_changes, review_changes = read_tables(
        spark, data_dir, "businesses", "business_changes", "review_changes"
    )
    inserts = review_changes.where("op = 'insert'").select(
        "change_id", "review_id", "business_id", "changed_at"
    )
    attributes = struct("city", "categories", col("stars").alias("business_stars"))
    versions = union_all(
        [
            business_changes.select(
                "business_id",
                *CHANGE_ORDER,
                when(~is_delete(), attributes).alias("was"),
            ),
            businesses.select("business_id", attributes.alias("was")),
        ]
    )
    joined = as_of_join(
        inserts.distinct(),
        versions,
        ["business_id"],
        "changed_at",
        "change_id",
        "business",
    )
    return joined.selectExpr(
        "change_id",
        "review_id",
        "business_id",
        "business.change_id AS business_change_id",
        "business.was IS NOT NULL AS found",
        "business.was.*",
    )
