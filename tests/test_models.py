"""Tests for the ML models: holdout accuracy, data leakage, and edge-case or missing input."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import spark_partition_id

from starmill.models.forecast import checkin_forecast
from starmill.models.price_range import predict_price_ranges, price_range_imputation
from starmill.models.recommendations import business_recommendations
from starmill.models.segments import checkin_profile_segments
from starmill.models.themes import discover_themes, review_themes
from starmill.models.tip_stars import tip_star_estimates
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    frame,
    select,
    settings,
    to_tuples,
    write_tables,
)

VISITS_SQL = "SELECT DISTINCT user_id, business_id FROM reviews SEMI JOIN food USING (business_id) WHERE user_id NOTNULL"


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with the same training data but altered reviews and extra check-ins from 2024 on."""
    tables = generate_edge_case_tables()
    for review in tables["reviews"]:
        if review["date"] is None or review["date"] >= dt.date(2024, 1, 1):
            review |= {
                "business_id": "b69",
                "stars": review["stars"] and 6 - review["stars"],
            }
    tables["checkins"].append(
        {"business_id": "b69", "date": ", ".join(["2024-06-01 12:00:00"] * 500)}
    )
    return write_tables(tmp_path_factory.mktemp("other-future"), **tables)


@pytest.mark.parametrize(
    "job",
    [
        tip_star_estimates,
        price_range_imputation,
        business_recommendations,
        checkin_forecast,
        checkin_profile_segments,
        review_themes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_star_model_beats_mean_baseline_on_holdout(spark, medium_dir, reported):
    holdout_df = tip_star_estimates(spark, medium_dir).where("NOT is_tip")
    stars, predicted = np.array(
        to_tuples(holdout_df.select("stars", "predicted_stars"))
    ).T
    [(train_mean,)] = select(
        medium_dir,
        "SELECT avg(stars) FROM reviews WHERE stars BETWEEN 1 AND 5 AND year(date) < 2024",
    )
    rmse, baseline_rmse = (
        np.sqrt(np.mean((stars - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse < 0.8 * baseline_rmse
    assert list(reported("star estimates").values()) == pytest.approx(
        [len(stars), rmse, baseline_rmse]
    )


def test_star_estimates_depend_only_on_text_and_training_data(
    spark, awkward_dir, other_future_dir
):
    estimates_df = tip_star_estimates(spark, awkward_dir)
    scored_rows_sql = (
        "feedback WHERE is_tip OR (stars BETWEEN 1 AND 5 AND year(date) >= 2024)"
    )
    expected = select(
        awkward_dir,
        f"SELECT is_tip, review_id, business_id, text, stars FROM {scored_rows_sql}",
    )
    assert_same_rows(estimates_df.drop("predicted_stars"), expected)

    text_estimates = to_tuples(
        estimates_df.select("text", "predicted_stars").fillna("").distinct()
    )
    assert len(text_estimates) == len(dict(text_estimates)) and all(
        1 <= stars <= 5 for _, stars in text_estimates
    )
    other_estimates_df = (
        tip_star_estimates(spark, other_future_dir)
        .select("text", "predicted_stars")
        .fillna("")
    )
    assert dict(to_tuples(other_estimates_df)) == pytest.approx(dict(text_estimates))


def test_star_model_limits_training_partition_size_without_changing_estimates(
    spark, tmp_path, monkeypatch
):
    # Synthetic reviews: 40 per core at 1,000 bytes each, plus one with null text.
    phrases = ["grim soup ", "poor soup ", "fair soup ", "good soup ", "best soup "]
    labeled_texts = [
        (1 + n % 5, phrases[n % 5] * 100)
        for n in range(40 * spark.sparkContext.defaultParallelism)
    ]
    reviews = [
        {"stars": stars, "text": text, "date": dt.date(2020, 1, 1)}
        for stars, text in [*labeled_texts, (3, None)]
    ]
    data_dir = write_tables(
        tmp_path, reviews=reviews, tips=[{"text": text} for text in phrases]
    )
    original_fit = LinearRegression.fit
    rows_per_task = []

    def spy_on_fit(estimator, df):
        rows_per_task.append(
            [count for _, count in to_tuples(df.groupBy(spark_partition_id()).count())]
        )
        return original_fit(estimator, df)

    def get_estimates():
        return dict(
            to_tuples(
                tip_star_estimates(spark, data_dir).select("text", "predicted_stars")
            )
        )

    monkeypatch.setattr(LinearRegression, "fit", spy_on_fit)
    expected = get_estimates()
    monkeypatch.setattr("starmill.models.tip_stars.TEXT_BYTES_PER_TASK", 10_000)
    assert get_estimates() == pytest.approx(expected)
    default_sizes, limited_sizes = rows_per_task
    assert sum(default_sizes) == sum(limited_sizes) == len(reviews)
    assert max(limited_sizes) <= 10 < min(default_sizes)


def test_price_range_model_beats_majority_class_baseline(spark, large_dir, reported):
    rows = to_tuples(price_range_imputation(spark, large_dir).dropna())
    accuracy = np.mean([stated == predicted for _, stated, predicted, _ in rows])
    baseline_accuracy = max(Counter(row[1] for row in rows).values()) / len(rows)
    assert accuracy > baseline_accuracy + 0.1
    assert list(reported("price ranges").values()) == pytest.approx(
        [len(rows), accuracy, baseline_accuracy]
    )


def test_every_food_business_gets_a_price_range(spark, awkward_dir):
    rows = to_tuples(price_range_imputation(spark, awkward_dir))
    stated_range_sql = (
        "list_position(['1', '2', '3', '4'], attributes.RestaurantsPriceRange2)"
    )
    assert_same_rows(
        [row[:2] for row in rows],
        select(awkward_dir, f"SELECT business_id, {stated_range_sql} FROM food"),
    )
    assert all(
        predicted in (1, 2, 3, 4) and imputed == (stated or predicted)
        for _, stated, predicted, imputed in rows
    )


def test_price_range_label_does_not_leak_into_own_prediction(spark):
    training_rows = [
        ("a", 1, ["cheap"]),
        ("b", 1, ["cheap"]),
        ("c", 4, ["dear"]),
        ("d", 4, ["dear"]),
    ]

    def predict_with_label(label):
        rows = [
            *training_rows,
            ("x", label, ["dear", *(f"only here {n}" for n in range(50))]),
        ]
        examples_df = frame(
            spark, "business_id string, stated_range int, traits array<string>", rows
        )
        return (
            predict_price_ranges(examples_df)
            .where("business_id = 'x'")
            .first()
            .predicted_range
        )

    assert [predict_with_label(label) for label in (None, 1, 2)] == [4, 4, 4]


def test_recommendations_beat_popularity_baseline(spark, large_dir, reported):
    train, holdout = (
        set(select(large_dir, f"{VISITS_SQL} AND year(date) {op} 2024"))
        for op in ("<", ">=")
    )
    visitor_counts = Counter(business for _, business in train)
    ranking = sorted(
        visitor_counts, key=lambda business: (-visitor_counts[business], business)
    )
    baseline = {
        pair
        for user in dict(train)
        for pair in islice(((user, b) for b in ranking if (user, b) not in train), 10)
    }
    recommended = set(
        to_tuples(business_recommendations(spark, large_dir).drop("position"))
    )
    assert len(recommended & holdout) >= 1.2 * len(baseline & holdout)
    assert reported("recommendations") == {
        "hits": len(recommended & holdout),
        "baseline_hits": len(baseline & holdout),
    }


def test_recommends_up_to_ten_unvisited_businesses_per_user(
    spark, awkward_dir, other_future_dir
):
    visited = defaultdict(set)
    recommended = defaultdict(dict)
    for user, business in select(awkward_dir, f"{VISITS_SQL} AND year(date) < 2024"):
        visited[user].add(business)
    rows = to_tuples(business_recommendations(spark, awkward_dir))
    for user, position, business in rows:
        recommended[user][business] = position

    assert recommended.keys() <= visited.keys() and sum(
        map(len, recommended.values())
    ) == len(rows)
    for user, user_visits in visited.items():
        candidates = set().union(*visited.values()) - user_visits
        assert recommended[user].keys() <= candidates
        assert sorted(recommended[user].values()) == list(
            range(1, min(10, len(candidates)) + 1)
        )
    assert_same_rows(business_recommendations(spark, other_future_dir), rows)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir, reported):
    monthly_pdf = checkin_forecast(spark, large_dir).toPandas()
    established_ids = np.ravel(
        select(
            large_dir,
            "SELECT DISTINCT business_id FROM stamps WHERE year(stamp) < 2023",
        )
    )
    monthly_pdf = monthly_pdf[monthly_pdf.business_id.isin(established_ids)]
    weight = 1 / (1 + monthly_pdf.groupby("business_id").last_year.transform("sum"))
    loss, baseline_loss = (
        (weight * (monthly_pdf.actual - estimate) ** 2).sum()
        for estimate in (monthly_pdf.forecast, monthly_pdf.last_year)
    )
    assert loss < 0.8 * baseline_loss
    assert list(reported("check-in forecast").values()) == pytest.approx(
        [loss, baseline_loss]
    )


def test_forecast_covers_every_month_without_holdout_leakage(
    spark, awkward_dir, other_future_dir
):
    forecasts_df = checkin_forecast(spark, awkward_dir)
    count_exprs = (
        f"count(*) FILTER (year(stamp) = {year} AND month(stamp) = m)"
        for year in (2023, 2024)
    )
    expected_sql = (
        f"SELECT business_id, m, {', '.join(count_exprs)} FROM stamps, range(1, 13) months(m)"
        " GROUP BY business_id, m HAVING min(year(stamp)) < 2024"
    )
    assert_same_rows(forecasts_df.drop("forecast"), select(awkward_dir, expected_sql))
    assert all(
        0 <= forecast < np.inf
        for (forecast,) in to_tuples(forecasts_df.select("forecast"))
    )
    assert_same_rows(
        checkin_forecast(spark, other_future_dir).drop("actual"),
        forecasts_df.drop("actual"),
    )


def test_segments_have_low_variance_and_centroids_are_stored(
    spark, large_dir, warehouse
):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for business, hour in select(
        large_dir, "SELECT business_id, hour(stamp) FROM stamps"
    ):
        hourly_counts[business][hour] += 1
    assignments = to_tuples(checkin_profile_segments(spark, large_dir, warehouse))
    assert_same_rows(
        [row[:2] for row in assignments],
        [(b, int(n.sum())) for b, n in hourly_counts.items() if n.sum() >= 30],
    )

    profiles = np.array(
        [hourly_counts[business] / count for business, count, _ in assignments]
    )
    segments = np.array([segment for *_, segment in assignments])
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in range(1, 7)
    }
    assert (
        np.sum((profiles - [centroids[s] for s in segments]) ** 2)
        < np.sum((profiles - profiles.mean(axis=0)) ** 2) / 2
    )
    stored_centroids = dict(
        to_tuples(warehouse.read("checkin_segments").select("segment", "mean_profile"))
    )
    assert stored_centroids == {
        segment: pytest.approx(list(centroid))
        for segment, centroid in centroids.items()
    }


def test_segments_are_deterministic(spark, medium_dir, request):
    first_run = to_tuples(checkin_profile_segments(spark, medium_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(checkin_profile_segments(spark, medium_dir), first_run)


def test_assigns_single_segment_when_all_profiles_are_identical(spark, tmp_path):
    checkins = [
        {"business_id": str(n), "date": ", ".join(["2023-03-01 08:00:00"] * n)}
        for n in (29, 30, 60)
    ]
    assignments_df = checkin_profile_segments(
        spark, write_tables(tmp_path, checkins=checkins)
    )
    assert_same_rows(assignments_df, [("30", 30, 1), ("60", 60, 1)])


@pytest.mark.parametrize(("n_texts", "rare_words"), [(20, 0), (6_000, 2)])
def test_theme_discovery_separates_synthetic_topics(spark, n_texts, rare_words):
    # Synthetic corpus: half of the texts belong to the first topic, and each rare word occurs only once.
    topics = [
        "noodle broth dumpling chili",
        "parking garage meter ticket",
        "waiter manager apology rude",
    ]
    rng = random.Random(5)

    def generate_text(topic: int) -> str:
        rare_tokens = (
            "".join(rng.choices("abcdefghij", k=12)) for _ in range(rare_words)
        )
        return " ".join(["The", *rng.choices(topics[topic].split(), k=8), *rare_tokens])

    rows = [(topic, generate_text(topic)) for topic in [0, 0, 1, 2] * (n_texts // 4)]
    themes_df, tagged_df = discover_themes(
        frame(spark, "subject int, text string", [*rows, (3, None), (3, "1, 2!")])
    )

    topics_by_theme = dict(
        to_tuples(tagged_df.groupBy("theme_id").agg({"subject": "collect_set"}))
    )
    assert topics_by_theme.pop(0) == [3]
    terms_by_theme = dict(to_tuples(themes_df.select("theme_id", "terms")))
    for theme, (topic,) in topics_by_theme.items():
        assert terms_by_theme[theme][0] in topics[topic]


def test_each_fact_gets_one_theme_unless_text_has_no_words(
    spark, awkward_dir, empty_dir
):
    tagged_df = review_themes(spark, awkward_dir).selectExpr(
        "review_id", "is_tip", "business_id", "theme_id > 0"
    )
    has_words_sql = "regexp_matches(coalesce(text, ''), '\\pL')"
    expected = select(
        awkward_dir,
        f"SELECT review_id, is_tip, business_id, {has_words_sql} FROM keyed_feedback",
    )
    assert_same_rows(tagged_df, expected)
    assert review_themes(spark, empty_dir).isEmpty()


def test_themes_are_deterministic(spark, medium_dir):
    first_run = to_tuples(review_themes(spark, medium_dir))
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(review_themes(spark, medium_dir), first_run)
