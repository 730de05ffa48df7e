"""Tests for ordered operations on keys spanning multiple slices, checked against window functions and Python loops."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count_if, first, last

from starmill.operators.asof import as_of_join
from starmill.operators.changes import build_scd2_history
from starmill.operators.slices import SLICE, Timeline
from tests.support import assert_same_rows, frame

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_timeline_splits_skewed_keys_and_matches_window_functions(spark):
    rng = random.Random(1)
    keys = [None, None, "hot", "hot", "hot", "hot", "a", "z"]
    # Non-null values are sparse enough that they must propagate across entire slices.
    rows = [
        (rng.choice(keys), time, time if rng.random() < 0.01 else None)
        for time in range(800)
    ]
    df = frame(spark, "key string, time int, value int", rows)
    value = col("value")

    timeline = Timeline.of(df, ["key"], ["time"])
    assert timeline.sliced.where("key = 'hot'").select(SLICE).distinct().count() > 2
    result = (
        timeline.with_previous("before", value)
        .with_next("after", value)
        .with_count_before("n", value.isNull())
    )

    window = Window.partitionBy("key").orderBy("time")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    window_columns = [
        last(value, True).over(preceding),
        first(value, True).over(following),
    ]
    assert_same_rows(
        result.rows(),
        df.select("*", *window_columns, count_if(value.isNull()).over(preceding)),
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(2)

    def generate_key_and_time():
        return rng.choice([None, "a", "b", "hot", "hot"]), rng.choice(
            [None, *range(40)]
        )

    left_rows = [generate_key_and_time() for _ in range(300)] + [("unknown", 5)]
    right_rows = [(*generate_key_and_time(), i) for i in range(60)]

    def find_latest_id(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (-1 if t is None else t, i)
            for k, t, i in right_rows
            if k == key and (t is None or t <= time)
        ]
        return max(candidates)[1] if candidates else None

    left_df = frame(spark, "key string, time int", left_rows)
    right_df = frame(spark, "key string, time int, id int", right_rows)
    joined_df = as_of_join(left_df, right_df, ["key"], "time", "id", "match")
    assert_same_rows(
        joined_df.select("key", "time", "match.id"),
        [(*row, find_latest_id(*row)) for row in left_rows],
    )


def test_scd2_history_creates_versions_only_for_effective_changes(spark):
    change_log = [
        (1, "update", 10, "a", "Elm"),
        (2, "update", 20, "a", "overruled"),
        (3, "update", 20, "a", None),
        (3, "update", 20, "a", None),
        (5, "delete", 30, "a", None),
        (6, "delete", 35, "a", None),
        (4, "insert", 40, "a", None),
        (7, "delete", 10, "never", None),
    ]
    changes_df = frame(
        spark,
        "change_id long, op string, changed_at int, id string, city string",
        change_log,
    )
    history_df = build_scd2_history(
        frame(spark, "id string, city string", [("a", "Elm")]),
        changes_df,
        "id",
        ["city"],
    )
    assert_same_rows(
        history_df,
        [
            ("a", 1, "Elm", None, 20, False),
            ("a", 2, None, 20, 30, False),
            ("a", 3, None, 40, None, True),
        ],
    )
