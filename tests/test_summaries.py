"""Tests for sketch-based approximations and sampling, checked against exact counts."""

import math

import numpy as np
import pytest

from starmill.operators.profiles import find_hot_keys
from starmill.plans import summaries
from tests.support import assert_same_rows, select, to_tuples


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_contributors_is_within_tolerance_at_every_rollup_level(
    spark, data_dir, warehouse
):
    exact = select(
        data_dir,
        "SELECT state, year(date), count(*), count(DISTINCT user_id) FROM feedback JOIN kept USING (business_id)"
        " WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (state, year(date)) HAVING count(*) > 0",
    )
    estimates = to_tuples(
        summaries.approx_distinct_contributors(spark, data_dir, warehouse)
    )
    assert len(estimates) == len(exact)
    assert {row[:3]: row[3] for row in estimates} == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }
    assert warehouse.read("contributor_sketches").count() == sum(
        row[1] is not None for row in exact
    )


def test_approx_text_size_quantiles_are_within_rank_error_bound(spark, data_dir):
    sizes = {
        f"{table}.{column}": np.ravel(
            select(
                data_dir, f"SELECT strlen({column}) FROM {table} WHERE {column} NOTNULL"
            )
        )
        for table, column in summaries.LONG_TEXT_COLUMNS.items()
    }
    quantiles = to_tuples(summaries.approx_text_size_quantiles(spark, data_dir))
    expected = [
        (name, percentile, len(sizes[name]))
        for name in sizes
        for percentile in (50, 90, 95, 99)
    ]
    assert sorted(row[:3] for row in quantiles) == sorted(
        row for row in expected if row[2]
    )
    for name, percentile, _, size in quantiles:
        assert size in sizes[name]
        assert (
            100 * np.mean(sizes[name] < size) - 0.1
            <= percentile
            <= 100 * np.mean(sizes[name] <= size) + 0.1
        )


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(spark, data_dir):
    hot_keys = {
        row[:2]: row[2:]
        for row in to_tuples(summaries.approx_hot_keys(spark, data_dir))
    }
    exact = select(
        data_dir,
        "SELECT if(is_tip, 'tips', 'reviews'), business_id, count(*), sum(count(*)) OVER (PARTITION BY is_tip)::BIGINT"
        " FROM feedback WHERE business_id IS NOT NULL GROUP BY is_tip, business_id",
    )
    allowed = {
        (f, key): (pytest.approx(n, abs=total / 200), total)
        for f, key, n, total in exact
        if n >= total / 200
    }
    assert (
        {(feed, key) for feed, key, n, total in exact if n >= total / 100}
        <= hot_keys.keys()
        <= allowed.keys()
    )
    assert hot_keys == {key: allowed[key] for key in hot_keys}


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 250 = 1, -2, id)) AS key"
    )
    assert to_tuples(find_hot_keys(df, "key", 0.01)) == [
        (-1, pytest.approx(4_000, abs=2_000), 400_000)
    ]


def test_sample_includes_all_rows_related_to_sampled_businesses(
    spark, data_dir, warehouse
):
    summary = to_tuples(summaries.star_consistent_sample(spark, data_dir, warehouse))
    sampled_ids = {key for key, is_sampled, *_ in summary if is_sampled}
    assert abs(len(sampled_ids) - len(summary) / 10) <= 1.5 * math.sqrt(len(summary))

    author_ids, counts = set(), {
        key: [] for key, *_ in select(data_dir, "SELECT business_id FROM businesses")
    }
    for feed in ("reviews", "tips", "checkins"):
        sample_df = warehouse.read(f"sample_{feed}")
        rows = [
            dict(zip(sample_df.columns, row, strict=True))
            for row in select(data_dir, f"SELECT * FROM {feed}")
        ]
        rows = [row for row in rows if row["business_id"] in sampled_ids]
        assert_same_rows(sample_df, [tuple(row.values()) for row in rows])
        author_ids |= {row.get("user_id") for row in rows}
        business_ids = [row["business_id"] for row in rows]
        for key, feed_counts in counts.items():
            feed_counts.append(business_ids.count(key) if key in sampled_ids else 0)

    assert_same_rows(
        summary,
        [
            (key, key in sampled_ids, *feed_counts)
            for key, feed_counts in counts.items()
        ],
    )
    expected_users = [
        user
        for user in select(data_dir, "SELECT * FROM site_users")
        if user[0] in author_ids
    ]
    assert_same_rows(warehouse.read("sample_site_users"), expected_users)
