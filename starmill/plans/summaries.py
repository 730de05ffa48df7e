"""Compact summaries of large tables: sketches and a referentially consistent sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    posexplode,
    shiftrightunsigned,
    xxhash64,
    year,
)

from starmill.operators.feeds import semi_join
from starmill.operators.frames import union_all
from starmill.operators.profiles import find_hot_keys
from starmill.plans.scope import feedback, filter_in_scope_businesses
from starmill.sinks.target import replace_tables
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table, read_tables

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

LONG_TEXT_COLUMNS = {"reviews": "text", "tips": "text", "checkins": "date"}
PERCENTILES = (50, 90, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_contributors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the distinct contributors to in-scope businesses per state and year, per state and overall.

    One HyperLogLog sketch per state and year is written to `contributor_sketches`. The rollup merges those
    sketches without rescanning the facts.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    sketches = (
        feedback(reviews, tips)
        .dropna(subset=["user_id", "date"])
        .join(
            filter_in_scope_businesses(businesses).select("business_id", "state"),
            "business_id",
        )
        .groupBy("state", year("date").alias("year"))
        .agg(count("*").alias("n_rows"), sketch.alias("users"))
    )
    return (
        warehouse.replace("contributor_sketches", sketches)
        .rollup("state", "year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_text_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate byte-length percentiles of text columns and check-in lists, as a guide to column widths.

    Returns the 50th, 90th, 95th and 99th percentiles for each column that has non-null values.
    """
    quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    sizes = union_all(
        read_table(spark, data_dir, table)
        .where(isnotnull(column))
        .select(
            lit(f"{table}.{column}").alias("column_name"),
            octet_length(column).cast("long").alias("size"),
        )
        for table, column in LONG_TEXT_COLUMNS.items()
    )
    return (
        sizes.groupBy("column_name")
        .agg(
            count("*").alias("n_values"),
            posexplode(quantiles).alias("index", "size_bytes"),
        )
        .select(
            "column_name",
            lit(list(PERCENTILES))[col("index")].alias("percentile"),
            "n_values",
            "size_bytes",
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find businesses that account for at least `min_share` of the reviews or tips, without counting every key.

    Hot keys skew joins and partitioned writes. Each is returned with its estimated row count and the feed's total.
    """
    return union_all(
        find_hot_keys(
            read_table(spark, data_dir, feed), "business_id", min_share
        ).select(lit(feed).alias("feed"), "*")
        for feed in ("reviews", "tips")
    )


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes only the key and seed, so it is stable across reruns and added rows."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) < int(fraction * 2**53)


def star_consistent_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Build a referentially consistent test dataset: sampled businesses, all their facts and the referenced users.

    The sample is written to `sample_*` tables. Whether a business is included depends only on its id and `seed`.

    Returns every business with a `sampled` flag and its row counts in the stored sample.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, users = read_tables(spark, data_dir, "businesses", "site_users")
    in_sample = is_sampled("business_id", fraction, seed)
    count_columns = {
        "reviews": "n_reviews",
        "tips": "n_tips",
        "checkins": "n_checkin_rows",
    }

    # The feeds are sampled at scan time. The semi join only drops remaining rows that reference unknown businesses.
    sample_tables = {"sample_businesses": businesses.where(in_sample)}
    for feed in count_columns:
        sampled_rows = read_table(spark, data_dir, feed).where(in_sample)
        sample_tables[f"sample_{feed}"] = semi_join(
            sampled_rows, sample_tables["sample_businesses"], "business_id"
        )
    replace_tables(warehouse, sample_tables)
    user_ids = (
        feedback(warehouse.read("sample_reviews"), warehouse.read("sample_tips"))
        .select("user_id")
        .distinct()
    )
    warehouse.replace("sample_site_users", semi_join(users, user_ids, "user_id"))

    stored_rows = union_all(
        warehouse.read(name).selectExpr("business_id", f"'{name}' AS origin")
        for name in sample_tables
    )
    counts = stored_rows.groupBy("business_id").agg(
        lit(True).alias("sampled"),
        *(
            count_if(col("origin") == f"sample_{feed}").alias(name)
            for feed, name in count_columns.items()
        ),
    )
    return (
        businesses.select("business_id")
        .join(counts, "business_id", "left")
        .fillna(0)
        .fillna(False)
    )
