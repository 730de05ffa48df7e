"""Data quality audits that find source data a load would drop, duplicate, round or truncate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from starmill.functions.lists import split_list
from starmill.functions.measures import total, sum_if
from starmill.operators.changes import latest_per_key, classify_changes
from starmill.operators.feeds import prefilter_duplicates
from starmill.operators.frames import union_all
from starmill.operators.profiles import profile_columns
from starmill.plans.scope import (
    feedback,
    build_feedback_aggregates,
    has_complete_location,
    is_food_business,
)
from starmill.runtime import run_concurrently
from starmill.schemas import BUSINESS_SCHEMA, FOOD_CATEGORIES
from starmill.sinks.types import DECIMAL_NUMBERS, cast_column
from starmill.sinks.warehouse import Warehouse
from starmill.sources.json_lines import parse_json_lines
from starmill.sources.records import filter_valid_records
from starmill.sources.tables import read_table, read_tables

SOURCE_TABLES = ("businesses", "site_users", "reviews", "tips", "checkins")

# Maps each key to its parent table and the feeds that reference it as a foreign key.
SOURCE_KEYS = {
    "business_id": ("businesses", ("reviews", "tips", "checkins")),
    "user_id": ("site_users", ("reviews", "tips")),
}

# Columns that could be rounded or truncated when cast to the warehouse's types.
LOSSY_COLUMNS = {
    "businesses": ("latitude", "longitude", "stars", "categories"),
    "site_users": ("average_stars",),
    "reviews": ("text",),
    "tips": ("text",),
}

# Maps each change log to its base table and primary key.
CHANGE_LOGS = {
    "business_changes": ("businesses", "business_id"),
    "review_changes": ("reviews", "review_id"),
}

COMPARED_FIELDS = ("address", "categories", "city", "name", "postal_code", "state")


def _row(**fields: Column) -> Column:
    """Build a struct for one row of a multi-row aggregation result, to be expanded with `inline`."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def restriction_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw feeds and the fact table, with one row for reviews and one for tips.

    Each dropped row is counted under the first matching reason: unknown business, non-food business, or
    incomplete location.
    """
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    status = (
        when(~is_food_business(), "not_food")
        .when(~has_complete_location(), "no_location")
        .otherwise("rows_after")
    )
    business_counts = (
        feedback(reviews, tips)
        .groupBy("business_id")
        .agg(*build_feedback_aggregates())
        .join(
            businesses.select("business_id", status.alias("fate")),
            "business_id",
            "left",
        )
        .fillna({"fate": "no_business"})
    )
    status_conditions = {
        name: col("fate") == name
        for name in ("no_business", "not_food", "no_location", "rows_after")
    }
    audit_rows = (
        _row(
            is_tip=lit(is_tip),
            rows_before=total(count_col),
            **{name: sum_if(c, count_col) for name, c in status_conditions.items()},
        )
        for is_tip, count_col in ((False, "n_reviews"), (True, "n_tips"))
    )
    return business_counts.select(inline(array(*audit_rows)))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feeds' business and user foreign keys, which none of the sources enforces.

    Return one row for each of the five foreign keys, with counts of nulls, orphans and unreferenced parent rows.
    """

    def audit_foreign_key(key: str, parent: str, feeds: tuple[str, ...]) -> DataFrame:
        # Count each id in the parent table and every feed in a single aggregation to avoid joins.
        tables = (parent, *feeds)
        ids = union_all(
            read_table(spark, data_dir, name).selectExpr(key, f"'{name}' AS origin")
            for name in tables
        )
        id_counts = ids.groupBy(key).agg(
            *(expr(f"count_if(origin = '{name}') AS {name}") for name in tables)
        )
        is_null = isnull(key)
        has_parent = col(parent) > 0
        audit_rows = (
            _row(
                reference=lit(f"{feed}.{key}"),
                n_rows=total(feed),
                null_rows=sum_if(is_null, feed),
                orphan_rows=sum_if(~is_null & ~has_parent, feed),
                orphan_keys=count_if(~is_null & ~has_parent & (col(feed) > 0)),
                unused_parents=sum_if(col(feed) == 0, parent),
            )
            for feed in feeds
        )
        return id_counts.select(inline(array(*audit_rows)))

    return union_all(
        audit_foreign_key(key, parent, feeds)
        for key, (parent, feeds) in SOURCE_KEYS.items()
    )


def business_rules() -> dict[str, Column]:
    """Map each validation rule's name to the condition that is true when a business violates it."""
    latitude = col("latitude")
    longitude = col("longitude")
    categories = split_list("categories")
    # Without the Unicode flag, matching is case-insensitive for ASCII letters only.
    matches_food_pattern = col("categories").rlike(
        rf"(?i)(?:\A|,) *+(?:{'|'.join(FOOD_CATEGORIES)}) *+(?:,|\z)"
    )
    out_of_range = ~latitude.between(-90, 90) | ~longitude.between(-180, 180)
    return {
        "null_location": ~has_complete_location(),
        "bad_coordinates": out_of_range | ((latitude == 0) & (longitude == 0)),
        "bad_stars": ~col("stars").between(1, 5),
        "negative_count": col("review_count") < 0,
        "no_categories": coalesce("categories", lit("")) == "",
        "repeated_category": array_size(array_distinct(categories))
        < array_size(categories),
        "near_miss_food": matches_food_pattern & ~is_food_business(),
    }


def business_rule_violations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag implausible businesses and those excluded from the star schema by a misspelled category or missing value.

    One row per business and violated rule is written to `business_violations`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    violations = array(
        *(when(condition, name) for name, condition in business_rules().items())
    )
    checks = read_table(spark, data_dir, "businesses").select(
        "business_id", explode(violations).alias("rule")
    )
    return warehouse.replace("business_violations", checks.where("rule IS NOT NULL"))


def duplicate_feedback_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions with the same user, business, date and text.

    Return one row per group of duplicate reviews or duplicate tips, with its size. Stars and votes aren't compared.

    A first pass skips the text column, so text is shuffled only for candidate duplicates.
    """
    key_columns = ["is_tip", "business_id", "user_id", "date"]
    return (
        prefilter_duplicates(
            feedback(*read_tables(spark, data_dir, "reviews", "tips")), key_columns
        )
        .groupBy(*key_columns, "text")
        .agg(count("*").alias("n_rows"), F.min("review_id").alias("first_review_id"))
        .where("n_rows > 1")
    )


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counters that the site displays with values recomputed from the reviews.

    Return one row per business and per user, with the stated and actual review count and mean rating.
    """
    businesses, users, reviews = read_tables(
        spark, data_dir, "businesses", "site_users", "reviews"
    )
    stated_count = col("review_count").cast("long")
    actual_count = zeroifnull("n_reviews")
    status = (
        when(stated_count.isNull(), "unknown")
        .when(stated_count == actual_count, "equal")
        .when(stated_count > actual_count, "overstated")
        .otherwise("understated")
    )

    def reconcile(entity: str, df: DataFrame, key: str, stars_col: str) -> DataFrame:
        review_stats = reviews.groupBy(key).agg(
            count("*").alias("n_reviews"), avg("stars").alias("actual_stars")
        )
        return df.join(review_stats, key, "left").select(
            lit(entity).alias("entity"),
            col(key).alias("entity_id"),
            stated_count.alias("stated_count"),
            actual_count.alias("actual_count"),
            status.alias("count_status"),
            col(stars_col).alias("stated_stars"),
            "actual_stars",
        )

    return reconcile("business", businesses, "business_id", "stars").unionByName(
        reconcile("user", users, "user_id", "average_stars")
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for target schema design: null counts, exact distinct counts and text sizes."""
    return union_all(
        profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in SOURCE_TABLES
    )


def sink_loss_audit(
    spark: SparkSession, data_dir: str, max_text_bytes: int = 4000
) -> DataFrame:
    """Count the values that the target's decimal types would round or null, and the strings too long for a VARCHAR."""

    def build_loss_metrics(table: str, field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, StringType):
            is_rounded = lit(False)
            overflows = octet_length(value) > max_text_bytes
        else:
            cast_value = cast_column(field, DECIMAL_NUMBERS)
            is_rounded = cast_value.cast("double") != value
            overflows = value.isNotNull() & cast_value.isNull()
        name = lit(f"{table}.{field.name}")
        return _row(
            column_name=name,
            n_values=count(value),
            n_rounded=count_if(is_rounded),
            n_unfit=count_if(overflows),
        )

    def audit_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.select(
            inline(
                array(
                    *(
                        build_loss_metrics(table, df.schema[c])
                        for c in LOSSY_COLUMNS[table]
                    )
                )
            )
        )

    return union_all(map(audit_table, LOSSY_COLUMNS))


def business_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff an export against the current businesses, marking each as new, changed, missing or same.

    If the export has several lines for a business, the one with the highest `line_id` is used.
    """
    businesses, lines = read_tables(spark, data_dir, "businesses", "business_lines")
    schema = StructType(
        [BUSINESS_SCHEMA[name] for name in ("business_id", *COMPARED_FIELDS)]
    )
    export = latest_per_key(
        filter_valid_records(parse_json_lines(lines, schema, "business_id")),
        ["business_id"],
        ["line_id"],
    )
    fields = struct(*COMPARED_FIELDS)
    joined = businesses.select("business_id", fields.alias("old")).join(
        export.select("business_id", fields.alias("new")), "business_id", "full"
    )
    status = (
        when(isnull("old"), "new")
        .when(isnull("new"), "missing")
        .when(col("old") == col("new"), "same")
        .otherwise("changed")
    )
    changed_fields = concat_ws(
        ",",
        *(
            when(expr(f"NOT old.{name} <=> new.{name}"), name)
            for name in COMPARED_FIELDS
        ),
    )
    return joined.select(
        "business_id",
        status.alias("status"),
        when(status == "changed", changed_fields).alias("changed_fields"),
    )


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in both logs by declared operation and actual effect.

    This reveals no-op updates, updates that restore a deleted record, inserts of existing records,
    and redelivered changes (where `n_deliveries` exceeds `n_changes`).
    """

    def audit_change_log(log_name: str, base_table: str, key: str) -> DataFrame:
        changes = classify_changes(
            *read_tables(spark, data_dir, base_table, log_name), key
        )
        grouped = changes.groupBy(lit(log_name).alias("log"), "op", "effect")
        return grouped.agg(
            count("*").alias("n_changes"), F.sum("n_deliveries").alias("n_deliveries")
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(audit_change_log, log_name, *spec)
                for log_name, spec in CHANGE_LOGS.items()
            ),
        )
    )
