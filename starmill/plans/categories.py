"""Reports on food business categories. A business counts once per distinct non-empty category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from starmill.functions.lists import distinct_pieces
from starmill.operators.calendar import MONTHS, count_per_month, with_year_and_month
from starmill.plans.scope import explode_checkins, filter_food_businesses
from starmill.runtime import materialize, run_with_metrics
from starmill.sources.tables import read_table_repartitioned, read_table


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category co-occurrence. A `lift` above 1 means a pair occurs more often than expected by chance.

    Returns one row per category pair listed by a food business, with business counts for the pair and each category.

    To avoid a self-join, businesses with identical categories are aggregated into one weighted list. Every pair
    generated from a list appears in the result.
    """
    businesses = filter_food_businesses(read_table(spark, data_dir, "businesses"))
    weighted = businesses.groupBy(
        sort_array(distinct_pieces("categories")).alias("names")
    ).agg(count("*").alias("n"))
    category_lists, metrics = run_with_metrics(
        weighted, materialize, businesses=F.sum("n")
    )

    exploded = category_lists.select(
        "*", posexplode("names").alias("position", "category_a")
    )
    category_counts = exploded.groupBy("category_a").agg(F.sum("n").alias("n_a"))
    remaining_names = F.slice("names", col("position") + 2, size("names"))
    return (
        exploded.select("category_a", explode(remaining_names).alias("category_b"), "n")
        .groupBy("category_a", "category_b")
        .agg(F.sum("n").alias("n_both"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "n_b"), "category_b")
        .withColumn(
            "lift",
            col("n_both")
            * float(metrics["businesses"] or 0)
            / (col("n_a") * 1.0 * col("n_b")),
        )
        .select("category_a", "category_b", "n_both", "n_a", "n_b", "lift")
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly seasonality from the check-ins of its food businesses.

    Each category has all twelve months, summed across years. A `season_index` of 1 is an average month.
    """
    checkins = with_year_and_month(
        explode_checkins(read_table_repartitioned(spark, data_dir, "checkins"))
    )
    per_category = (
        filter_food_businesses(read_table(spark, data_dir, "businesses"))
        .join(
            checkins.groupBy("business_id").agg(
                *count_per_month(), count("*").alias("n")
            ),
            "business_id",
        )
        .select(explode(distinct_pieces("categories")).alias("category"), *MONTHS, "n")
        .groupBy("category")
        .agg(array(*map(F.sum, MONTHS)).alias("months"), F.sum("n").alias("n"))
    )
    monthly = per_category.select(
        "*", posexplode("months").alias("position", "n_checkins")
    )
    return monthly.selectExpr(
        "category",
        "position + 1 AS month",
        "n_checkins",
        "12 * n_checkins / n AS season_index",
    )
