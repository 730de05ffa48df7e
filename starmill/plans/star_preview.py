"""Dry-run diff of a full reload against the stored star schema."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit

from starmill.functions.measures import total
from starmill.operators.changes import apply_latest_changes, latest_per_key
from starmill.operators.frames import union_all
from starmill.plans.fact_updates import find_new_tips
from starmill.plans.ingest import parse_checkin_lines, materialize_parsed_records
from starmill.plans.star import STAR_TABLES, YEAR_KEY, Star, StarSources
from starmill.plans.star_load import loaded_star
from starmill.plans.suppression import admitted_tables
from starmill.runtime import run_concurrently, write_scratch
from starmill.schemas import CHECKIN_SCHEMA, FOOD_CATEGORIES, TIP_SCHEMA
from starmill.sinks.warehouse import Warehouse
from starmill.sources.csv_files import parse_csv_lines
from starmill.sources.records import filter_valid_records
from starmill.sources.tables import read_table


def preview_reload(
    warehouse: Warehouse,
    sources: StarSources,
    allowed_categories: Iterable[str] = FOOD_CATEGORIES,
) -> DataFrame:
    """Count the rows per table that loading `sources` would add, change, remove or leave unchanged (dry run).

    Surrogate keys are ignored, and foreign keys are compared by the values they reference. Rows without a natural
    key are matched on all columns, with duplicates paired one to one. Only row hashes are compared.
    """
    reloaded_tables = admitted_tables(
        warehouse, Star(sources, allowed_categories).tables()
    )
    snapshots = {
        True: {name: warehouse.read(name) for name in STAR_TABLES},
        False: reloaded_tables,
    }
    row_hashes = union_all(
        df.select(
            lit(table).alias("table_name"),
            _hash_row(df, natural_key or df.columns).alias("key"),
            _hash_row(df, df.columns if natural_key else []).alias("content"),
            lit(is_old).alias("is_old"),
        )
        for is_old, tables in snapshots.items()
        for table, df, natural_key in _iter_comparable_tables(tables)
    )
    counts_per_key = (
        row_hashes.groupBy("table_name", "key", "content")
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
        .groupBy("table_name", "key")
        .agg(
            F.expr("sum(old) AS old"),
            F.expr("sum(new) AS new"),
            F.expr("sum(least(old, new)) AS same"),
        )
    )
    table_names = warehouse.spark.range(1).select(
        explode(lit(list(STAR_TABLES))).alias("table_name")
    )
    old_count = col("old")
    new_count = col("new")
    unchanged_count = col("same")
    matched_count = least(old_count, new_count)
    count_exprs = {
        "rows_before": old_count,
        "rows_after": new_count,
        "n_added": new_count - matched_count,
        "n_changed": matched_count - unchanged_count,
        "n_removed": old_count - matched_count,
        "n_unchanged": unchanged_count,
    }
    totals = (total(expr).alias(name) for name, expr in count_exprs.items())
    return union_all([counts_per_key, table_names]).groupBy("table_name").agg(*totals)


def _iter_comparable_tables(
    tables: Mapping[str, DataFrame],
) -> Iterator[tuple[str, DataFrame, Sequence[str]]]:
    """Yield each table's name, its rows without surrogate keys, and its natural key (empty if it has none)."""
    business = (
        tables["business"]
        .join(tables["location"], "location_id")
        .join(tables["schedule"], "schedule_id")
    )
    business_categories = tables["businessCategories"].join(
        tables["categories"], "category_id"
    )
    yield "business", business.drop("location_id", "schedule_id"), ["business_id"]
    yield "review", tables["review"].where("NOT is_tip"), ["review_id"]
    yield "review", tables["review"].where("is_tip").drop("review_id"), []
    yield "users", tables["users"], ["user_id"]
    yield "businessCategories", business_categories.drop("category_id"), []
    yield "categories", tables["categories"].drop("category_id"), []
    yield "year", tables["year"].drop("year_id"), YEAR_KEY
    yield "month", tables["month"].drop("year_id"), YEAR_KEY
    yield "attributes", tables["attributes"].drop("attribute_id"), ["business_id"]
    yield "schedule", tables["schedule"].drop("schedule_id"), []
    yield "location", tables["location"].drop("location_id"), []


def _hash_row(df: DataFrame, columns: Sequence[str]) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    dtypes = dict(df.dtypes)
    field_exprs = (
        f"`{name}` + 0 AS `{name}`" if dtypes[name] == "double" else f"`{name}`"
        for name in sorted(columns)
    )
    return F.expr(
        f"unhex(left(sha2(to_json(struct({', '.join(field_exprs)})), 256), 32))"
    )


def star_reload_preview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report how many rows per table a reload that includes all incremental feeds would add, change or remove.

    Runs the initial load if the warehouse has no star schema yet. The preview itself doesn't modify the tables.
    """
    sources = StarSources.from_folder(spark, data_dir)

    def apply_change_log(df: DataFrame, log_table: str, key: str) -> DataFrame:
        return apply_latest_changes(
            df,
            write_scratch(
                latest_per_key(read_table(spark, data_dir, log_table), [key])
            ),
            key,
        )

    def append_new_tips() -> DataFrame:
        parsed_tips = materialize_parsed_records(
            parse_csv_lines(
                read_table(spark, data_dir, "tip_lines").select("line"), TIP_SCHEMA
            )
        )
        return sources.tips.unionByName(
            write_scratch(
                find_new_tips(sources.tips, filter_valid_records(parsed_tips))
            )
        )

    warehouse, businesses, reviews, tips = run_concurrently(
        spark,
        lambda: loaded_star(sources, warehouse),
        lambda: apply_change_log(sources.businesses, "business_changes", "business_id"),
        lambda: apply_change_log(sources.reviews, "review_changes", "review_id"),
        append_new_tips,
    )
    new_checkins = filter_valid_records(
        parse_checkin_lines(read_table(spark, data_dir, "checkin_lines"))
    ).select(CHECKIN_SCHEMA.names)
    updated_sources = replace(
        sources,
        businesses=businesses,
        reviews=reviews,
        tips=tips,
        checkins=sources.checkins.union(new_checkins),
    )
    return preview_reload(warehouse, updated_sources)
