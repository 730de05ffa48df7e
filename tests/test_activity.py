"""Tests for check-ins around reviews: skewed and non-skewed businesses use different plans but get the same counts."""

import re
from datetime import date

import pytest

from starmill.plans import activity
from tests.support import assert_same_rows, get_executed_plan, write_tables


@pytest.fixture(scope="module")
def visits_dir(tmp_path_factory) -> str:
    # Synthetic test data, including the malformed check-in lists.
    review_date = date(2020, 3, 31)
    reviews = [
        *[("twice", "busy", 5, review_date)] * 2,
        ("twice", "quiet", None, review_date),
        (None, "busy", 1, date(2020, 4, 1)),
        ("unvisited", "empty", 2, review_date),
        ("unknown", "other", 3, review_date),
        ("undated", "busy", 4, None),
        ("homeless", None, 4, review_date),
    ]
    boundary_timestamps = ", ".join(
        f"2020-{month_day} 23:59:59"
        for month_day in ("02-29", "03-01", "03-30", "03-31", "04-30", "05-01")
    )
    checkins = [
        *[("busy", boundary_timestamps)] * 5,
        (
            "quiet",
            f"{boundary_timestamps}, , 2020-04-31 10:00:00, 2020-04-02, 2020-04-30 00:00:00",
        ),
        ("empty", None),
        ("empty", ""),
        (None, boundary_timestamps),
    ]
    return write_tables(
        tmp_path_factory.mktemp("visits"),
        reviews=[
            dict(zip(("review_id", "business_id", "stars", "date"), row, strict=True))
            for row in reviews
        ],
        checkins=[
            {"business_id": business_id, "date": timestamps}
            for business_id, timestamps in checkins
        ],
    )


def extract_shuffle_keys(plan: str) -> list[str]:
    final_plan = re.sub(r"#\d+L?", "", plan.partition("Initial Plan")[0])
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", final_plan)


@pytest.mark.parametrize("limit", [0, 20, 1_000])
def test_edge_case_counts_are_independent_of_skew_threshold(
    spark, visits_dir, monkeypatch, limit
):
    monkeypatch.setattr(activity, "_BUSY_EVENTS", limit)
    expected = [
        *[("twice", "busy", 5, 10, 5)] * 2,
        ("twice", "quiet", None, 2, 2),
        (None, "busy", 1, 10, 10),
        ("unvisited", "empty", 2, 0, 0),
        ("unknown", "other", 3, 0, 0),
    ]
    assert_same_rows(activity.checkins_around_reviews(spark, visits_dir), expected)


def test_non_skewed_businesses_use_one_shuffle_and_no_join(
    spark, visits_dir, as_if_large
):
    plan = get_executed_plan(activity.checkins_around_reviews(spark, visits_dir))
    assert extract_shuffle_keys(plan) == ["business_id"] and "Join" not in plan


@pytest.mark.parametrize(
    ("n_reviews", "n_lists", "n_stamps"), [(21, 1, 1), (1, 21, 1), (1, 1, 21)]
)
def test_business_skewed_in_either_input_is_aggregated_by_day(
    spark, tmp_path, monkeypatch, n_reviews, n_lists, n_stamps
):
    monkeypatch.setattr(activity, "_BUSY_EVENTS", 20)
    reviews = [
        {"review_id": str(n), "business_id": "busy", "date": date(2020, 1, 2)}
        for n in range(n_reviews)
    ]
    checkins = [
        {"business_id": "busy", "date": ", ".join(["2020-01-01 12:00:00"] * n_stamps)}
    ] * n_lists
    result = activity.checkins_around_reviews(
        spark, write_tables(tmp_path, reviews=reviews, checkins=checkins)
    )
    assert "business_id, day" in extract_shuffle_keys(get_executed_plan(result))
    assert_same_rows(
        result,
        [(str(n), "busy", None, n_lists * n_stamps, 0) for n in range(n_reviews)],
    )
