from __future__ import annotations

import numpy as np
import pytest

from loadloom.llm.graph_search import GraphIndex
from loadloom.llm.jobs import nearest_neighbours
from loadloom.sources.tables import read_table
from tests.helpers import INF, NAN, make_df, collect_matrix, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def compute_pairwise_distances(vectors):
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def compute_recall(pairs, distances, count):
    ground_truth = np.argsort(distances, axis=1)[:, :count]
    return np.mean(
        [neighbour_id in ground_truth[query_id] for query_id, neighbour_id in pairs]
    )


def test_nearest_neighbours_has_high_recall_and_exact_distances(spark, medium_dir):
    vectors = collect_matrix(
        read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
    )
    distances = compute_pairwise_distances(vectors)
    rows = collect_sorted_rows(nearest_neighbours(spark, medium_dir))
    query_ids = range(0, len(vectors), 100)
    assert [row[:2] for row in rows] == [
        (query, rank) for query in query_ids for rank in range(1, 11)
    ]
    assert (
        compute_recall(
            [(query, neighbour) for query, _, neighbour, _ in rows], distances, 10
        )
        >= 0.9
    )
    for query, _, neighbour, score in rows:
        assert score == pytest.approx(distances[query, neighbour], rel=1e-12)


def test_search_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *[(n, [1.0, 1.0]) for n in range(10, 400)],
        *[
            (1, [9.0, 9.0]),
            (1, [9.0, 9.0]),
            (3, [9.0, 8.0]),
            (2, [8.0, 9.0]),
            (None, [9.0, 9.0]),
        ],
        *enumerate(invalid, start=-10),
    ]
    vectors_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS node", "0 AS rank", "0 AS vector"
    )
    unindexed_df = make_df(spark, SCHEMA, [(500, [9.0, 7.0])])
    queries_df = vectors_df.where("vec_id <= 1 OR vec_id IN (11, 399)").unionByName(
        unindexed_df, True
    )
    assert collect_sorted_rows(GraphIndex.build(vectors_df).search(queries_df, 2)) == [
        *[(1, 1, 2, 1.0), (1, 2, 3, 1.0), (11, 1, 10, 0.0), (11, 2, 12, 0.0)],
        *[(399, 1, 10, 0.0), (399, 2, 11, 0.0), (500, 1, 3, 1.0), (500, 2, 1, 2.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(0, [0.5] * 100)]])
def test_search_returns_empty_for_fewer_than_two_vectors(spark, rows):
    vectors_df = make_df(spark, SCHEMA, rows)
    assert GraphIndex.build(vectors_df).search(vectors_df, 10).collect() == []
