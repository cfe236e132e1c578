"""Test top-k search on synthetic vectors against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import plain
from weatherframe.llm import pivot_search
from weatherframe.llm.pivot_search import (
    Annuli,
    build_pivot_index,
    iter_annulus_steps,
    quantize,
    search_top_k,
)


def run_search(spark, vectors, queries, k, block_queries=4096, **options):
    vectors_df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    queries_df = spark.createDataFrame(queries, "query_id long, vector array<long>")
    index = build_pivot_index(vectors_df, **options)
    return sorted(search_top_k(index, queries_df, k, block_queries).collect())


@pytest.mark.parametrize("dimensions, spread", [(2, 3), (3, 60), (24, 900)])
def test_results_are_exact_with_clusters_ties_and_duplicates(
    spark, monkeypatch, dimensions, spread
):
    monkeypatch.setattr(pivot_search, "_ANNULUS_VECTORS", 8)
    rng = np.random.default_rng(dimensions)
    centres = rng.integers(-1000, 1000, (9, dimensions))
    points = centres[rng.integers(9, size=1200)] + rng.integers(
        -spread, spread, (1200, dimensions)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    queries = {vec_id: vectors[vec_id] for vec_id in range(-100, 1100, 25)}
    queries[5000] = [0] * dimensions
    options = {"vectors_per_pivot": 100, "cell_vectors": 70, "block_queries": 20}
    actual = run_search(
        spark, list(vectors.items()), list(queries.items()), 10, **options
    )
    assert actual == plain.brute_force_top_k(vectors, queries, 10)


def test_score_upper_bounds_hold_and_allow_early_termination():
    rng = np.random.default_rng(1)
    angles = np.sort(rng.uniform(0, math.pi, 40 * 256))
    annulus_vectors = (
        (1000 * np.column_stack([np.cos(angles), np.sin(angles)]))
        .round()
        .reshape(40, 256, 2)
    )
    pivot = np.array([1000.0, 0.0])
    query = annulus_vectors[20, 100:101]
    distances = np.linalg.norm(annulus_vectors - pivot, axis=2)
    norms = np.linalg.norm(annulus_vectors, axis=2)
    annuli = Annuli(distances.min(axis=1), distances.max(axis=1), norms.max(axis=1))
    upper_bounds = annuli.ceilings(query, pivot)
    scores = annulus_vectors @ query[0]
    assert (upper_bounds[0] >= scores.max(axis=1)).all()
    assert (
        1
        <= len(list(iter_annulus_steps(upper_bounds, np.sort(scores.ravel())[-10:-9])))
        <= 3
    )


def test_handles_edge_case_rows(spark):
    large = 2**31 + 1
    vectors = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), (4, None), (5, [None, 9])]
    vectors += [(None, [9, 9]), (6, [large, 1]), (7, [2**62, 0])]
    queries = [(1, [1, 2, 3]), (1, [1, 2, 3]), (4, None), (8, [large, 1])]
    expected_query_1 = [
        (1, 1, 7, 2**62),
        (1, 2, 6, large + 2),
        (1, 3, 2, 3),
        (1, 4, 3, 0),
    ]
    expected_query_8 = [
        (8, 1, 7, 2**63 - 1),
        (8, 2, 6, large**2 + 1),
        (8, 3, 2, 3 * large),
    ]
    expected_query_8 += [(8, 4, 1, large + 2), (8, 5, 3, 0)]
    assert (
        run_search(spark, vectors, queries, 10) == expected_query_1 + expected_query_8
    )


@pytest.mark.parametrize("vectors", [[], [(1, [5])]])
def test_query_without_candidates_returns_no_rows(spark, vectors):
    assert run_search(spark, vectors, [(1, [5])], 3) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    actual = [
        row[0] for row in vectors_df.select(quantize(col("vector"), 1024)).collect()
    ]
    assert actual == [[512, -1], [], None, None, None, None]
