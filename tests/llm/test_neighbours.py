"""Test forest-based approximate nearest neighbour search against brute force. All vectors are synthetic."""

import logging
import math
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from trendboard.llm import neighbours
from trendboard.llm.forest import build_forest
from trendboard.llm.neighbours import nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def assert_search_quality(spark, vectors: np.ndarray) -> list[tuple]:
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    results = collect_sorted_rows(
        nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id % 5 = 0"),
            5,
            neighbours.Search(n_trial_queries=100),
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert [row[:2] for row in results] == [
        (query_id, rank)
        for query_id in range(0, len(unit_vectors), 5)
        for rank in range(1, 6)
    ]
    assert (
        max(
            abs(score - similarities[query_id, neighbour_id])
            for query_id, _, neighbour_id, score in results
        )
        < 1e-12
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    fifth_best = np.sort(similarities, axis=1)[:, -5]
    assert (
        np.mean(
            [score >= fifth_best[query_id] - 1e-12 for query_id, _, _, score in results]
        )
        >= 0.9
    )
    return results


def test_search_probes_few_leaves_for_clustered_vectors(spark, caplog):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24)).repeat(50, axis=0) + 0.2 * rng.normal(
        size=(3000, 24)
    )
    with caplog.at_level(logging.INFO, neighbours.__name__):
        assert_search_quality(spark, vectors)
    ((n_probes, n_leaves, _),) = [
        record.args for record in caplog.records if record.name == neighbours.__name__
    ]
    assert n_probes < n_leaves / 30


def test_search_handles_random_vectors_with_many_duplicates_in_split_leaves(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 24))
    vectors[1000:] = vectors[1000]
    with mock.patch.multiple(neighbours, ROWS_PER_BLOCK=16, QUERIES_PER_BLOCK=40):
        results = assert_search_quality(spark, vectors)
    assert [
        neighbour_id for query_id, _, neighbour_id, _ in results if query_id == 1000
    ] == [1001, 1002, 1003, 1004, 1005]
    assert [
        neighbour_id for query_id, _, neighbour_id, _ in results if query_id == 1495
    ] == [1000, 1001, 1002, 1003, 1004]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (1, [-2e-200, 0.0]),
        (2, [0.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])],
            VECTOR_SCHEMA,
        )
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 2 OR vec_id IS NULL")
    )
    assert_same_rows(actual, [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, n_rows, n_queries):
    vectors_df, queries_df = (
        spark.createDataFrame([(1, [1.0])] * size, VECTOR_SCHEMA)
        for size in (n_rows, n_queries)
    )
    assert nearest_neighbours(vectors_df, queries_df).collect() == []


def test_traversal_starts_at_query_leaves_and_visits_all_leaves():
    vectors = np.random.default_rng(3).normal(size=(200, 6))
    forest = build_forest(vectors, n_trees=3, depth=4)
    leaf_order = list(forest.visiting_order(vectors[0]))
    assert leaf_order[:3] == list(forest.leaves(vectors)[0]) and sorted(
        leaf_order
    ) == list(range(48))
    assert set(np.bincount(forest.leaves(vectors).ravel())) == {12, 13}
