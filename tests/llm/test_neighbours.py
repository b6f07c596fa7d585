"""Test nearest-neighbour search against brute-force pairwise distances."""

from __future__ import annotations

import math

import numpy as np
import pytest

from parcelcast.llm import neighbours, queries, queries_sql
from parcelcast.llm.neighbours import QuantizedVectors, find_nearest_neighbours
from parcelcast.operators.reshape import create_local_df
from tests.support import assert_matches_sql, assert_same_rows, settings

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [math.nan] + [1.0] * 7,
    [-math.inf] + [1.0] * 7,
]


def table(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    return vectors_df.selectExpr(
        "*", "1 AS score", "2 AS dimensions", "3 AS query_block", "4 AS rank"
    )


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_distance_bounds_hold_at_any_scale(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_t(2, (60, dimensions)) * 10.0 ** rng.choice(
        [-30, 0, 0, 30], (60, 1)
    )
    lower_bounds, upper_bounds = QuantizedVectors.of(vectors).distance_bounds(
        QuantizedVectors.of(vectors)
    )
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower_bounds <= exact_distances).all() and (
        exact_distances <= upper_bounds
    ).all()


def test_multi_block_search_matches_brute_force(spark, monkeypatch):
    size_overrides = {
        "_QUERY_BLOCK_BYTES": 30_000,
        "_TILE_QUERIES": 4,
        "_TILE_CANDIDATES": 5,
    }
    for name, size in size_overrides.items():
        monkeypatch.setattr(neighbours, name, size)
    matrix = np.random.default_rng(5).normal(size=(300, 8)).astype("f")
    matrix[::3] = matrix[0]
    matrix[1:100:3] = matrix[1] + 1e-5 * matrix[2:101:3]
    valid_rows = [*enumerate(matrix.tolist()), (500, [1.0, 2.0]), (501, [4.0, 6.0])]
    edge_case_rows = [
        valid_rows[3],
        valid_rows[10],
        (None, [1.0] * 8),
        *zip(range(600, 700, 10), INVALID_EMBEDDINGS),
    ]
    vectors_df = table(spark, valid_rows + edge_case_rows)

    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        candidates = [
            (math.dist(query, v), i)
            for i, v in valid_rows
            if i != query_id and len(v) == len(query)
        ]
        expected += [
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(sorted(candidates)[:10], 1)
        ]
    assert_same_rows(
        find_nearest_neighbours(vectors_df.filter("vec_id % 10 = 0"), vectors_df),
        expected,
        tolerance=1e-14,
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark, batch_rows):
    vectors_df = table(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(600)] * 3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        neighbours_df = find_nearest_neighbours(
            vectors_df.filter("vec_id IN (0, 599)"), vectors_df, k=2
        )
        assert_same_rows(
            neighbours_df,
            [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (599, 1, 0, 0.0), (599, 2, 1, 0.0)],
        )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        data_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    vectors_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        find_nearest_neighbours(vectors_df, empty_df).count()
        == find_nearest_neighbours(empty_df, vectors_df).count()
        == 0
    )
