"""Tests for the review graph jobs, checked against dense linear algebra and brute-force pairwise comparison."""

import random
from collections import defaultdict

import numpy as np
import pytest

from starmill.operators.overlap import nearest_by_overlap
from starmill.plans.network import bias_adjusted_ratings, business_influence_rank
from tests.support import assert_same_rows, frame, select, to_tuples, write_tables

REVIEWS_WITH_KEYS_SQL = "reviews WHERE business_id IS NOT NULL AND user_id IS NOT NULL"


def build_incidence_matrix(rows: list[tuple]) -> tuple[list[str], np.ndarray]:
    """Return the sorted business IDs and a one-hot matrix of each row's business and user, business columns first."""
    businesses, users = (sorted({row[col_idx] for row in rows}) for col_idx in (0, 1))
    matrix = np.zeros((len(rows), len(businesses) + len(users)))
    for row_idx, (business, user, *_) in enumerate(rows):
        matrix[
            row_idx, [businesses.index(business), len(businesses) + users.index(user)]
        ] = 1
    return businesses, matrix


def assert_exact_ranks(spark, data_dir: str) -> None:
    businesses, incidence = build_incidence_matrix(
        select(
            data_dir,
            f"SELECT DISTINCT business_id, user_id FROM {REVIEWS_WITH_KEYS_SQL}",
        )
    )
    degrees = incidence.sum(axis=0)
    adjacency = incidence.T @ incidence - np.diag(degrees)
    scores = np.linalg.solve(
        np.eye(len(degrees)) - 0.85 * adjacency / degrees, np.full(len(degrees), 0.15)
    )
    expected = [
        (business_id, degrees[i], pytest.approx(scores[i], rel=1e-3))
        for i, business_id in enumerate(businesses)
    ]
    assert sorted(to_tuples(business_influence_rank(spark, data_dir))) == expected


def test_influence_matches_exact_pagerank(spark, any_dir):
    assert_exact_ranks(spark, any_dir)


def test_influence_converges_on_long_chain_attached_to_hub(spark, tmp_path):
    edges = [(f"b{(n + 1) // 2}", f"u{n // 2}") for n in range(200)] + [
        ("b0", f"fan{n}") for n in range(300)
    ]
    reviews = [
        {"review_id": str(n), "business_id": b, "user_id": u}
        for n, (b, u) in enumerate(edges)
    ]
    assert_exact_ranks(spark, write_tables(tmp_path, reviews=reviews))


def test_adjusted_ratings_match_ridge_regression_solution(spark, any_dir):
    ratings = select(
        any_dir,
        f"SELECT business_id, user_id, stars FROM {REVIEWS_WITH_KEYS_SQL} AND stars BETWEEN 1 AND 5",
    )
    businesses, design_matrix = build_incidence_matrix(ratings)
    stars = np.array([row[2] for row in ratings])
    mean = stars.sum() / max(len(stars), 1)
    counts = design_matrix.sum(axis=0)
    sums = stars @ design_matrix
    biases = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(len(counts)),
        (stars - mean) @ design_matrix,
    )
    expected = [
        (
            business_id,
            counts[i],
            pytest.approx(sums[i] / counts[i]),
            pytest.approx(mean + biases[i], rel=1e-3),
        )
        for i, business_id in enumerate(businesses)
    ]
    assert sorted(to_tuples(bias_adjusted_ratings(spark, any_dir))) == expected


@pytest.mark.parametrize(
    ("hub_degree", "min_shared"), [(1_000, 2), (30, 2), (30, 1), (1, 2), (3, 1)]
)
def test_nearest_by_overlap_is_exact_with_any_number_of_hubs(
    spark, hub_degree, min_shared
):
    rng = random.Random(4)
    members_by_item = defaultdict(set)
    for member, degree in enumerate(
        [150, 140, 90, 60, 40, *rng.choices(range(1, 9), k=120)]
    ):
        for item in rng.sample(range(150), degree):
            members_by_item[item].add(member)
    assert_exact_neighbours(spark, members_by_item, min_shared, hub_degree)


def test_pruning_pairs_from_high_degree_non_hub_members_is_lossless(spark, reported):
    rng = random.Random(5)
    n_high_degree = 100
    degree = 60
    members_by_item = {
        item: {1_000 + item // 5 * 20 + offset for offset in rng.sample(range(20), 15)}
        for item in range(600)
    }
    members_by_item |= {item: set() for item in range(600, 620)}
    for member in range(n_high_degree):
        for item in rng.sample(sorted(members_by_item), degree):
            members_by_item[item].add(member)
    assert_exact_neighbours(spark, members_by_item, min_shared=2, hub_degree=20)
    assert (
        0
        < reported("overlap")["pairs_through_busy_members"]
        < 0.1 * (n_high_degree - 63) * degree**2
    )


def assert_exact_neighbours(
    spark, members_by_item: dict[int, set[int]], min_shared: int, hub_degree: int
) -> None:
    expected = []
    for item, members in members_by_item.items():
        neighbours = [
            (
                other,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other, other_members in members_by_item.items()
        ]
        neighbours.sort(
            key=lambda neighbour: (-neighbour[2], -neighbour[1], neighbour[0])
        )
        ranked = [
            neighbour
            for neighbour in neighbours
            if neighbour[0] != item and neighbour[1] >= min_shared
        ]
        expected += [
            (item, position, *neighbour)
            for position, neighbour in enumerate(ranked[:3], start=1)
        ]

    memberships_df = frame(
        spark,
        "item int, member int",
        [
            (item, member)
            for item in members_by_item
            for member in members_by_item[item]
        ],
    )
    assert_same_rows(
        nearest_by_overlap(memberships_df, 3, min_shared, hub_degree, tile=16), expected
    )
