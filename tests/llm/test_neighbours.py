"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from adtally.llm import queries
from adtally.llm.neighbours import (
    SearchSettings,
    find_nearest_neighbours,
    estimate_visits_for_recall,
)
from adtally.llm.projection_forest import Forest
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results: list, rows: list[tuple], query_ids: list[int]) -> float:
    """Return recall@10, asserting that the results have exact scores and are correctly ranked."""
    ids = np.array([vec_id for vec_id, _ in rows])
    points = np.array([vector for _, vector in rows])
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(
                ids.tolist(),
                np.linalg.norm(points - points[ids == query_id], axis=1).tolist(),
            )
        )
        del distances[query_id]
        ranked = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [rank for rank, _, _ in ranked] == list(
            range(1, 11)
        ) and ranked == sorted(ranked, key=lambda row: row[1:])
        assert [score for _, score, _ in ranked] == pytest.approx(
            [distances[vec_id] for _, _, vec_id in ranked], rel=1e-12
        )
        ground_truth = sorted(
            distances, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        hits += len(set(ground_truth) & {vec_id for _, _, vec_id in ranked})
    return hits / (10 * len(query_ids))


def test_query_meets_recall_target(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding")
    results = queries.embedding_neighbours(spark, medium_dir).collect()
    assert (
        compute_recall(
            results, rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_recall_on_skewed_data_larger_than_sample(spark, as_if_large):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 16))
    points[::3] = points[0] + 1e-4 * rng.normal(size=(2000, 16))
    points[::6] = points[0]
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    settings = SearchSettings(
        leaf_size=64, sample_size=2000, trial_queries=60, vectors_per_task=50
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), settings=settings
    ).collect()
    assert compute_recall(results, rows, list(range(0, 6000, 25))) >= 0.9


def test_search_starts_at_query_leaves_and_visits_every_leaf():
    points = np.random.default_rng(1).normal(size=(500, 8))
    forest = Forest.fit(points, trees=3, depth=4, seed=0)
    visit_order = list(forest.search(points[7]))
    assert sorted(visit_order[:3]) == forest.leaves_of(points)[7].tolist() and sorted(
        visit_order
    ) == list(range(48))


def test_lower_levels_split_leaves_and_preserve_search_behaviour():
    points = np.random.default_rng(1).normal(size=(500, 8))
    forest = Forest.fit(points[100:], trees=3, depth=2, seed=0, lower_levels=3)
    visit_order = list(forest.search(points[7]))
    assert sorted(visit_order[:3]) == forest.leaves_of(points)[7].tolist() and sorted(
        visit_order
    ) == list(range(96))
    assert len(np.unique(forest.leaves_of(points))) > 90


def test_lower_levels_reduce_candidates_needed_for_target_recall():
    points = np.random.default_rng(1).normal(size=(60_000, 10))
    query_points = points[-60:]
    ground_truth = [
        points[np.argsort(np.linalg.norm(points - query, axis=1))[1:11]]
        for query in query_points
    ]

    def count_candidates(lower_levels: int) -> int:
        forest = Forest.fit(
            points[:500], trees=8, depth=4, seed=0, lower_levels=lower_levels
        )
        leaf_sizes = np.bincount(
            forest.leaves_of(points).ravel(), minlength=8 * forest.leaves_per_tree
        )
        visits = estimate_visits_for_recall(forest, query_points, ground_truth, 0.97)
        return sum(
            leaf_sizes[np.fromiter(forest.search(query), int, visits)].sum()
            for query in query_points
        )

    assert count_candidates(lower_levels=6) < count_candidates(lower_levels=0) / 4


def test_outlier_queries_return_ten_neighbours_with_deep_trees(spark):
    rng = np.random.default_rng(1)
    near_collinear_points = rng.normal(size=(3000, 1)) + 1e-3 * rng.normal(
        size=(3000, 12)
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(near_collinear_points.tolist())), VECTORS_SCHEMA
    )
    outliers_df = spark.createDataFrame(
        list(enumerate((50 * rng.normal(size=(40, 12))).tolist(), 5000)), VECTORS_SCHEMA
    )
    settings = SearchSettings(trees=2, sample_size=120, recall=0.0, vectors_per_task=8)
    assert (
        find_nearest_neighbours(vectors_df, outliers_df, settings=settings).count()
        == 400
    )


def test_handles_edge_cases_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (9, [1.0, 2.0]),
        (9, [1.0, 2.0]),
        (8, [2.0, 1.0]),
        (7, [1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 100)], VECTORS_SCHEMA)
    )
    actual_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert_same_rows(actual_df, [(0, 1, 7, 0.0), (0, 2, 8, 1.0), (0, 3, 9, 1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df).collect() == []
