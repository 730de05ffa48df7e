"""Regression tests for physical plan properties that affect performance at scale."""

import re
from functools import partial
from types import SimpleNamespace

import pytest

from starmill.models import price_range, recommendations
from starmill.plans import activity, quality, ratings, star, summaries, views
from starmill.plans.scope import filter_in_scope_businesses
from starmill.sources.tables import read_tables
from tests.support import LARGE_DATA_CONF, get_executed_plan, settings

# Lower the AQE thresholds so that partitions of a few kilobytes trigger skew join handling.
SKEW_JOIN_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def extract_read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


@pytest.mark.parametrize(
    "job",
    [
        views.food_business_filter,
        views.review_text_strip_newlines,
        views.opening_intervals,
        views.review_preview,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, job):
    assert not re.search("Exchange|Python", get_executed_plan(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job",
    [
        quality.restriction_row_audit,
        ratings.geography_rating_rollup,
        ratings.category_year_ratings,
        activity.monthly_business_activity,
        activity.checkins_around_reviews,
    ],
)
def test_reports_prune_text_columns_and_do_not_force_broadcast(spark, small_dir, job):
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        plan = get_executed_plan(job(spark, small_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    assert extract_read_schemas(plan) and not any(
        re.search("text:|attributes:", schema) for schema in extract_read_schemas(plan)
    )


def test_dense_keys_avoid_window_and_single_partition(spark, medium_dir, as_if_large):
    keyed_df = views.tip_dense_keys(spark, medium_dir)
    assert keyed_df.rdd.getNumPartitions() == 8
    assert "Window" not in get_executed_plan(keyed_df)


def test_rankings_apply_window_group_limit_before_shuffle(spark, medium_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_executed_plan(ratings.top_businesses_per_city(spark, medium_dir)),
    )


def test_review_table_uses_skew_join_for_both_feeds(spark, medium_dir):
    businesses_df, *feeds = read_tables(
        spark, medium_dir, "businesses", "reviews", "tips"
    )
    in_scope_df = filter_in_scope_businesses(businesses_df)
    skewed_key_expr = f"IF(hash(text) % 2 = 0, '{in_scope_df.first().business_id}', business_id) AS business_id"
    reviews_df, tips_df = (
        df.repartition(4).selectExpr("* EXCEPT (business_id)", skewed_key_expr)
        for df in feeds
    )
    with settings(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(
            star.build_review_table(reviews_df, tips_df, in_scope_df)
        )
    assert plan.count("SortMergeJoin(skew=true)") == 2


@pytest.fixture(scope="module")
def hot_business_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Write multi-file tables in which one in-scope business has half of the reviews."""
    data_dir = tmp_path_factory.mktemp("hot")
    businesses_df, reviews_df, tips_df = read_tables(
        spark, medium_dir, "businesses", "reviews", "tips"
    )
    skewed_key_expr = f"IF(hash(text) % 2 = 0, '{filter_in_scope_businesses(businesses_df).first().business_id}', business_id) AS business_id"
    tables = {
        "businesses": businesses_df,
        "reviews": reviews_df.selectExpr("* EXCEPT (business_id)", skewed_key_expr),
        "tips": tips_df,
    }
    for name, df in tables.items():
        df.repartition(4).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def get_skew_join_keys(spark, build_df) -> set[str]:
    """Execute the DataFrame returned by `build_df` and return the join keys of its AQE skew joins."""
    with settings(spark, SKEW_JOIN_CONF):
        return set(
            re.findall(r"Join\(skew=true\) \[(\w+)#", get_executed_plan(build_df()))
        )


def test_author_counts_use_skew_join_for_hot_business(spark, hot_business_dir):
    assert "business_id" in get_skew_join_keys(
        spark, lambda: ratings.category_year_ratings(spark, hot_business_dir)
    )
    stub_warehouse = SimpleNamespace(replace=lambda table, df: df)
    build_approx_counts = partial(
        summaries.approx_distinct_contributors, spark, hot_business_dir, stub_warehouse
    )
    assert "business_id" in get_skew_join_keys(spark, build_approx_counts)


def test_checkins_around_reviews_uses_skew_join_for_hot_business_and_date(
    spark, tmp_path
):
    date_expr = "date_from_unix_date(int(IF(id % 2 = 0, 0, id % 365))) AS date"
    reviews_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "string(id) AS review_id", "'hot' AS business_id", date_expr
    )
    reviews_df.write.parquet(str(tmp_path / "reviews.parquet"))
    checkins_df = spark.sql(
        "SELECT 'hot' AS business_id, '1970-01-02 12:00:00' AS date"
    )
    checkins_df.write.parquet(str(tmp_path / "checkins.parquet"))
    assert "business_id" in get_skew_join_keys(
        spark, lambda: activity.checkins_around_reviews(spark, str(tmp_path))
    )


def test_category_shared_by_all_businesses_triggers_skew_join(spark):
    ids_df = spark.range(0, 8_000, numPartitions=4).selectExpr(
        "sha1(string(id)) AS business_id", "id % 500 AS kind"
    )
    food_df = ids_df.selectExpr(
        "business_id", "concat('Food, Kind ', kind) AS categories"
    )
    assert "name" in get_skew_join_keys(
        spark,
        lambda: star.build_category_bridge(
            food_df, star.build_categories_table(food_df)
        ),
    )
    features_expr = "array('Food', string(kind)) AS traits"
    examples_df = ids_df.selectExpr(
        "business_id", "int(kind % 4 + 1) AS stated_range", features_expr
    )
    assert "trait" in get_skew_join_keys(
        spark, lambda: price_range.predict_price_ranges(examples_df)
    )


def test_recommendations_use_skew_join_for_most_popular_businesses(spark):
    visits_df = spark.range(0, 8_000, numPartitions=4).selectExpr(
        "sha1(string(id)) AS user_id",
        "string(id % 4000) AS business_id",
        "1L AS weight",
        "string(id % 4000) AS town",
    )
    assert "entry" in get_skew_join_keys(
        spark, lambda: recommendations.recommend(visits_df, count=1)
    )
