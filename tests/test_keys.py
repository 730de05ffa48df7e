"""Tests for surrogate keys, dimensions, bridge tables and feed operators."""

import math
import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from starmill.operators.dimensions import (
    attach_surrogate_key,
    build_bridge,
    explode_list,
    extract_dimension,
    get_new_members,
)
from starmill.operators.feeds import prefilter_matches, semi_join, union_feeds
from starmill.operators.frames import repeat_rows
from starmill.operators.keys import (
    assign_content_keys,
    assign_dense_keys,
    get_row_by_dense_key,
    find_unused_prefix,
)
from starmill.operators.slices import SLICE, sort_into_slices
from tests.support import assert_same_rows, frame, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

LOCATION_ROWS = [
    (1.0, None),
    (1.0, None),
    (0.0, "a"),
    (-0.0, "a"),
    (math.nan, "n"),
    (math.nan, "n"),
]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_keys_follow_sort_order_regardless_of_partitioning(spark, partitions):
    ordered = [
        None,
        None,
        "",
        "B",
        *["a"] * 100,
        *(f"b{n:03}" for n in range(200)),
        "～",
        "\U0001f600",
    ]
    shuffled = random.Random(partitions).sample(ordered, len(ordered))
    df = frame(spark, "text string", [(text,) for text in shuffled]).repartition(
        partitions
    )
    expected = [(text, key) for key, text in enumerate(ordered, start=10)]
    assert_same_rows(assign_dense_keys(df, ["text"], "key", start=10), expected)


def test_skewed_sort_key_is_split_across_slices(spark):
    df = spark.range(0, 9_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, -1, id) AS value"
    )
    slice_sizes = [
        size
        for _, size in to_tuples(sort_into_slices(df, ["value"]).groupBy(SLICE).count())
    ]
    assert max(slice_sizes) < 1_800


@pytest.mark.parametrize("key", [0, 1, 1_000, 1_001, 1_500, 1_501])
def test_looks_up_row_by_dense_key(spark, key):
    expected = [(key - 1, key)] if 1 <= key <= 1_500 else []
    assert (
        to_tuples(
            get_row_by_dense_key(spark.range(1_500).repartition(3), ["id"], "key", key)
        )
        == expected
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    repeated_df = repeat_rows(
        frame(spark, "name string, times long", [("few", 2), ("many", 95)]),
        "times",
        "n",
        block=10,
    )
    assert_same_rows(
        repeated_df, [("few", 1), ("few", 2), *(("many", n) for n in range(1, 96))]
    )
    assert (
        repeated_df.where("name = 'many'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_content_keys_are_unique_and_stable_when_rows_are_added(spark):
    def get_keyed_rows(texts):
        return set(
            to_tuples(
                assign_content_keys(
                    frame(spark, "text string", [(t,) for t in texts]), "key", lit("k")
                )
            )
        )

    before = get_keyed_rows(["b", "b", None, ""])
    after = get_keyed_rows(["a", "", None, "b", "b", "b"])
    assert before < after
    assert len({key for key, _ in after}) == 6


def test_prefix_does_not_collide_with_existing_keys(spark):
    def get_prefix(keys):
        keys_df = frame(spark, "key string", [(key,) for key in keys])
        return (
            spark.range(1).select(find_unused_prefix(keys_df, "key", "tip:")).first()[0]
        )

    assert get_prefix(["tip", None]) == "tip:"
    colliding_keys = ["tip:", "tip:0", "tip:000"]
    assert not any(key.startswith(get_prefix(colliding_keys)) for key in colliding_keys)


@pytest.mark.parametrize(
    ("null_safe", "ids"), [(False, [1, 1, 3, 3]), (True, [1, 1, 2, 2, 3, 3])]
)
def test_null_in_natural_key_matches_only_in_null_safe_join(spark, null_safe, ids):
    locations_df = frame(spark, "latitude double, state string", LOCATION_ROWS)
    dimension_df = extract_dimension(locations_df, locations_df.columns, "id")
    assert dimension_df.count() == 3
    assert (
        sorted(
            row.id
            for row in attach_surrogate_key(
                locations_df, dimension_df, locations_df.columns, "id", null_safe
            ).collect()
        )
        == ids
    )


def test_new_member_ids_start_after_max_existing_id(spark):
    dimension_df = frame(spark, "name string, id long", [(None, 2), ("m", 7)])
    incoming_df = frame(spark, "name string", [("z",), (None,), ("m",), ("a",), ("a",)])
    assert_same_rows(
        get_new_members(dimension_df, incoming_df, ["name"], "id"), [("a", 8), ("z", 9)]
    )


def test_bridge_keeps_duplicates_unless_dedupe_is_enabled(spark):
    exploded_df = explode_list(
        frame(spark, "key int, tags string", [(1, "b, a, b"), (2, None)]),
        "key",
        "tags",
        "tag",
    )
    tags_df = extract_dimension(exploded_df, ["tag"], "id")
    assert_same_rows(
        build_bridge(exploded_df, tags_df, "tag", "id"), [(1, 1), (1, 2), (1, 2)]
    )
    assert_same_rows(
        build_bridge(exploded_df, tags_df, "tag", "id", dedupe=True), [(1, 1), (1, 2)]
    )


def test_feed_schemas_are_aligned_before_union(spark):
    feeds = {
        "rated": frame(spark, "ID string, stars decimal(10,0)", [("abc", 4)]),
        "plain": frame(spark, "id long, extra string", [(7, "dropped")]),
    }
    union_df = union_feeds(feeds, StructType.fromDDL("id string, stars int"), "origin")
    assert union_df.dtypes == [("id", "string"), ("stars", "int"), ("origin", "string")]
    assert_same_rows(union_df, [("abc", 4, "rated"), ("7", None, "plain")])


def test_semi_join_does_not_duplicate_fact_rows(spark):
    facts_df = frame(
        spark, "value int, key string", [(1, "a"), (1, "a"), (2, "b"), (3, None)]
    )
    keys_df = frame(spark, "key string", [("a",), ("a",), (None,)])
    assert_same_rows(semi_join(facts_df, keys_df, "key"), [(1, "a"), (1, "a")])


def test_prefilter_has_no_false_negatives(spark):
    df = frame(spark, "a string, b int", [("x", 1), ("x", 1), ("x", 2), (None, None)])
    keys_df = frame(spark, "a string, b int", [("x", 1), (None, None)])
    assert_same_rows(
        prefilter_matches(df, keys_df, ["a", "b"]), [("x", 1), ("x", 1), (None, None)]
    )
