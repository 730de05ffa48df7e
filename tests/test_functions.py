"""Tests for column expressions. The malformed input strings are synthetic."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from starmill.functions.lists import distinct_pieces, contains_any, split_list
from starmill.functions.measures import finite
from starmill.functions.text import row_digest, truncate_text, strip_line_feeds, words
from starmill.functions.times import (
    hour_start,
    month_label,
    opening_interval,
    split_timestamps,
    stamp_date,
    stamp_minute,
)
from tests.support import frame, to_tuples


def assert_function_outputs(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    input_df = frame(spark, f"value {input_type}", [(value,) for value in cases])
    results = [
        result for (result,) in to_tuples(input_df.select(column_fn(F.col("value"))))
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_contains_any_requires_exact_element_match(spark):
    matching = ["Food, Bars", "Fast Food", "Food, ", "Bars, Food, Fast Food"]
    non_matching = ["Food Trucks, X", "Food,Bars", " Food", "food", "", None]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_function_outputs(
        spark, lambda col: contains_any(col, ["Food", "Fast Food"]), cases
    )


def test_contains_any_is_false_for_empty_allowlist(spark):
    assert_function_outputs(
        spark,
        lambda col: contains_any(col, []),
        {"Food": False, "": False, None: False},
    )


def test_split_keeps_duplicate_and_empty_elements_unless_distinct(spark):
    assert_function_outputs(
        spark,
        split_list,
        {"a, a, , b, ": ["a", "a", "", "b", ""], "": [""], None: None},
    )
    assert_function_outputs(spark, distinct_pieces, {"a, a, , b, ": ["a", "b"], "": []})


def test_split_list_treats_separator_as_literal(spark):
    assert_function_outputs(
        spark, lambda col: split_list(col, "|."), {"a|.b|c.d": ["a", "b|c.d"]}
    )


def test_timestamps_must_be_valid_and_match_format_exactly(spark):
    day = dt.date(2024, 2, 29)
    cases = {
        "2024-02-29 23:59:59, soon, 2024-02-29 00:00:00": [day, None, day],
        ", 2024-02-29 10:00:00, ": [None, day, None],
        "2024-02-29 10:00:00,2024-02-29 10:00:00": [None],
        "2024-02-29 10:00:00,  2024-02-29 10:00:00": [day, None],
        "2023-02-29 10:00:00, 2024-02-29 24:00:00, 2024-02-29 23:59:60": [None] * 3,
        "2024-02-29, 2024-02-29T10:00:00, 2024-02-29 10:00:00\n, 2024-2-29 10:00:00": [
            None
        ]
        * 4,
        "": [None],
        None: None,
    }
    assert_function_outputs(
        spark, lambda col: transform(split_timestamps(col), stamp_date), cases
    )


def test_time_functions_ignore_dst_transitions(spark):
    assert_function_outputs(spark, stamp_minute, {"2023-03-12 02:30:59": 150, "": None})
    assert_function_outputs(
        spark,
        hour_start,
        {dt.datetime(2023, 3, 12, 2, 30): dt.datetime(2023, 3, 12, 2)},
        "timestamp_ntz",
    )


def test_month_labels(spark):
    cases = {
        dt.date(2024, 1, 31): "2024-01",
        dt.date(987, 12, 1): "0987-12",
        None: "unknown",
    }
    assert_function_outputs(spark, month_label, cases, "date")


def test_opening_interval_can_span_midnight(spark):
    valid_intervals = {
        "7:30-22:0": (450, 870),
        "07:30-22:00": (450, 870),
        "18:0-2:0": (1080, 480),
        "0:0-0:0": (0, 1440),
    }
    cases = {
        text: {"open_minute": start, "minutes_open": duration}
        for text, (start, duration) in valid_intervals.items()
    }
    assert_function_outputs(
        spark,
        opening_interval,
        cases | dict.fromkeys(["24:0-1:0", "9:60-10:0", "9:0-17:0 ", "closed", None]),
    )


def test_only_line_feeds_are_stripped(spark):
    assert_function_outputs(
        spark, strip_line_feeds, {"a\r\nb\\n\t": "a\rb\\n\t", "\n\n": "", None: None}
    )


def test_truncate_text_counts_code_points(spark):
    cases = {
        "\U0001f600" * 5: "\U0001f600" * 5,
        "\U0001f600" * 6: "\U0001f600" * 2 + "...",
        None: None,
    }
    assert_function_outputs(spark, lambda col: truncate_text(col, 5), cases)


def test_words_tokenizes_and_lowercases_text(spark):
    assert_function_outputs(
        spark, words, {"It's SO-so -- café, 42!": ["it's", "so-so", "café"], None: []}
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert_function_outputs(
        spark,
        finite,
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None},
        "double",
    )


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("-", None),
        ("ab", "c"),
        ("a", "bc"),
        ("1:a", ""),
    ]
    assert frame(spark, "a string, b string", rows).select(
        row_digest("a", "b")
    ).distinct().count() == len(rows)
