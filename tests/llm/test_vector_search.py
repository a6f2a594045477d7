"""Tests comparing the centroid graph and end-to-end vector search with brute-force search."""

import math

import numpy as np
import pytest

from staycast.llm.centroids import CentroidGraph, fit_balanced_centroids, find_nearest
from staycast.llm.vector_search import (
    IndexParams,
    build_index,
    find_nearest_neighbours,
    search_index,
    tune_router,
)
from staycast.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, pairs):
    rows = ({"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in pairs)
    return create_local_df(spark, rows, "vec_id bigint, embedding array<double>")


def test_clusters_are_balanced_on_skewed_data():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(0, 0.01, (3000, 8)), rng.normal(5, 1, (1000, 8))])
    sizes = np.bincount(
        find_nearest(points, fit_balanced_centroids(points, 40), 1)[0][:, 0]
    )
    assert len(sizes) == 40 and 50 < sizes.min() <= sizes.max() < 200


def test_graph_search_finds_nearest_centroids_without_duplicates():
    centroids, queries = np.split(
        np.random.default_rng(2).normal(size=(2100, 12)), [2000]
    )
    centroid_ids, distances = CentroidGraph.over(centroids).search(queries, 32)
    assert (np.diff(distances) > 0).all()
    assert (centroid_ids[:, :8] == find_nearest(queries, centroids, 8)[0]).mean() > 0.95


@pytest.mark.usefixtures("many_partitions")
def test_recall_on_held_out_queries_with_many_duplicate_vectors(spark):
    matrix = np.random.default_rng(3).normal(size=(3000, 10))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, 3000, 10, IndexParams(list_size=40, block_size=48))
    router = tune_router(
        index, vectors_df.filter("vec_id % 20 = 7"), 10, target_recall=0.96
    )
    neighbours = sorted(
        search_index(index, vectors_df.filter("vec_id % 20 = 0"), router, 10).collect()
    )

    assert index.home_sizes.sum() == 3000 < index.list_sizes.sum()
    assert len(router.select(matrix[1::20])[0]) < 150 * len(index.list_sizes) / 4
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert all(
        math.isclose(row.score, math.dist(matrix[row.query_id], matrix[row.vec_id]))
        for row in neighbours
    )
    distances = {
        query: np.linalg.norm(matrix - matrix[query], axis=1)
        for query in range(0, 3000, 20)
    }
    rankings = {
        query: np.argsort(query_distances, kind="stable")
        for query, query_distances in distances.items()
    }
    ground_truth = {
        query: ranked_ids[ranked_ids != query][:10]
        for query, ranked_ids in rankings.items()
    }
    assert (
        np.mean([row.vec_id in ground_truth[row.query_id] for row in neighbours]) >= 0.9
    )
    assert [row.vec_id for row in neighbours[:10]] == list(range(3, 33, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_embeddings, 10)
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))
    neighbours = sorted(find_nearest_neighbours(vectors_df, vectors_df).collect())
    assert neighbours == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (2, 1, 1, 2),
        (2, 2, 3, 4),
        (3, 1, 1, 2),
        (3, 2, 2, 4),
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 1), (2, 0)])
def test_returns_empty_result_without_candidates_or_queries(
    spark, n_vectors, n_queries
):
    rows = [(0, [1.0]), (1, [2.0])]
    neighbours_df = find_nearest_neighbours(
        make_vectors_df(spark, rows[:n_vectors]),
        make_vectors_df(spark, rows[:n_queries]),
    )
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
