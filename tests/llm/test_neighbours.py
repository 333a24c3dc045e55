"""Tests comparing k-means tree nearest neighbour search with brute-force search."""

import math

import numpy as np
import pytest

from dishledger.llm.kmeans_tree import KMeansTree
from dishledger.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def test_search_starts_at_query_leaf_and_visits_all_leaves():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KMeansTree(points, branching=3, leaf_rows=10, seed=0)
    leaves = tree.leaf_of(points)
    for point, leaf in zip(points[:20], leaves):
        visited = tree.best_bins(point, np.bincount(leaves), tree.leaves, 0)
        assert visited[0] == leaf and sorted(visited) == list(range(tree.leaves))


def test_recall_generalizes_beyond_calibration_queries_with_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    points = (
        3 * rng.normal(size=(40, 12))[rng.integers(40, size=6000)]
        + rng.normal(size=(6000, 12))
    ).astype("f")
    points[::3] = points[0]
    vectors_df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    config = SearchConfig(
        leaf_rows=16, sample_rows=2000, calibration_queries=100, tile_rows=128
    )
    neighbours = find_nearest_neighbours(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, config
    ).toPandas()

    assert neighbours["leaf_visits"].max() < 40
    recalls = []
    for query_id, group in neighbours.sort_values("rank").groupby("query_id"):
        distances = np.sqrt(
            np.square(points.astype(float) - points[query_id]).sum(axis=1)
        )
        distances[query_id] = np.inf
        assert (
            group["rank"].tolist() == list(range(1, 11))
            and group["score"].is_monotonic_increasing
        )
        np.testing.assert_allclose(
            group["score"], distances[group["vec_id"]], rtol=1e-14
        )
        recalls.append(
            np.isin(np.argsort(distances, kind="stable")[:10], group["vec_id"]).mean()
        )
    assert len(recalls) == 600 and np.mean(recalls) >= 0.93


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (4, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])], SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 1 OR vec_id >= 10"), vectors_df
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
    ]


@pytest.mark.parametrize("is_query", ["true", "false"])
def test_single_vector_has_no_neighbours(spark, is_query):
    vectors_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert (
        find_nearest_neighbours(vectors_df.where(is_query), vectors_df).collect() == []
    )
