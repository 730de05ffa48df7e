"""Tests for radius searches and spatial clustering, checked against brute-force pairwise distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmill.operators.components import connected_components
from starmill.operators.spatial import (
    EARTH_RADIUS_METRES,
    find_linked_cells,
    sum_within_radius,
    with_position,
)
from tests.support import assert_same_rows, frame, to_tuples


def generate_clustered_points(spread: float) -> list[tuple[float, float]]:
    """Generate (latitude, longitude) clusters in a town, across the antimeridian and around the North Pole."""
    rng = np.random.default_rng(3)
    offsets = rng.normal(0, spread, (12, 1, 2)) + rng.normal(
        0, spread / 30, (12, 15, 2)
    )
    town, antimeridian = offsets.reshape(2, -1, 2) + np.array(
        [[[45, -73]], [[10, 180]]]
    )
    antimeridian[:, 1] = (antimeridian[:, 1] + 180) % 360 - 180
    pole = np.column_stack(
        [90 - np.abs(rng.normal(0, spread, 40)), rng.uniform(-180, 180, 40)]
    )
    return list(map(tuple, np.concatenate([town, antimeridian, pole]).tolist()))


def compute_haversine_distances(points: list[tuple[float, float]]) -> np.ndarray:
    lat, lon = np.radians(points).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat))
        * np.sin(np.subtract.outer(lon, lon) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * np.arcsin(np.sqrt(np.sin(np.subtract.outer(lat, lat) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("crowd", [2, 1_000])
def test_sum_within_radius_is_exact_regardless_of_density_threshold(spark, crowd):
    points = generate_clustered_points(0.004)
    df = frame(
        spark,
        "latitude double, longitude double, weight long",
        [(*p, n) for n, p in enumerate(points)],
    )
    sums = (compute_haversine_distances(points) <= 500) @ np.arange(len(points))
    assert_same_rows(
        sum_within_radius(df, ["weight"], 500, crowd),
        [(*p, s) for p, s in zip(points, sums, strict=True)],
    )


@pytest.mark.parametrize("crowd", [2, 1_000])
def test_linked_cells_match_point_pairs_within_radius(spark, crowd):
    df = frame(
        spark, "latitude double, longitude double", generate_clustered_points(0.0003)
    )
    points = with_position(df, 30).collect()
    neighbour_pairs = np.argwhere(
        compute_haversine_distances([(row.latitude, row.longitude) for row in points])
        <= 30
    )
    expected = {
        (points[a].cell, points[b].cell)
        for a, b in neighbour_pairs
        if points[a].cell < points[b].cell
    }
    assert sorted(map(tuple, find_linked_cells(df, 30, crowd).collect())) == sorted(
        expected
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(1_000, n) for n in range(1_001, 1_200)]
    components_df = connected_components(
        frame(spark, "a long, b long", [*chain, *star, *star, (5_000, 5_000)])
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert sorted(row[1:] for row in to_tuples(stats_df)) == [
        (0, 299, 300),
        (1_000, 1_199, 200),
        (5_000, 5_000, 1),
    ]
