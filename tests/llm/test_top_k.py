"""Tests for the Voronoi top-k join against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from pricewatch.llm.jobs import nearest_embeddings
from pricewatch.llm.top_k import top_k_join
from pricewatch.llm.voronoi import CellSummaries
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def best(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in data
        ]
        candidates = sorted(entry for entry in scores if entry[1] != query_id)
        for rank, (negated_score, vec_id) in enumerate(candidates[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def clustered_rows():
    """Generate tight clusters, scattered vectors of varying norm, duplicates and zero vectors."""
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(8, 6)) * 1000
    clusters = centroids[rng.integers(8, size=600)] + rng.normal(size=(600, 6)) * 10
    scattered = rng.normal(size=(200, 6)) * rng.integers(1, 500, size=(200, 1))
    vectors = np.vstack(
        [clusters, scattered, np.tile(centroids[0], (400, 1)), np.zeros((30, 6))]
    )
    return list(enumerate(rng.permutation(vectors).astype(int).tolist()))


@pytest.mark.parametrize("limits", [{}, {"max_pivots": 12, "task_components": 600}])
def test_join_matches_brute_force_regardless_of_partitioning(spark, limits):
    data = clustered_rows()
    queries = [*data[::7], (5000, [1, -1, 0, 0, 0, 3])]
    actual_df = top_k_join(
        create_vectors_df(spark, queries), create_vectors_df(spark, data), 5, **limits
    )
    assert_same_rows(actual_df, best(queries, data, 5))


def test_prunes_distant_cell_and_interior_of_nearby_cell():
    summaries = CellSummaries(
        cells=np.arange(3),
        pivots=np.array([[0.0], [10], [-8]]),
        rows=np.array([9, 9, 9]),
        radii=np.array([5.0, 5, 50]),
        nearest=np.array([[0.5, 1]] * 3),
    )
    assert summaries.min_distances(np.array([[3.0]])) == pytest.approx(
        [-1, 3, math.inf], abs=1e-5
    )


def test_dot_product_is_exact_for_large_components(spark):
    data = [(1, [2**31 + 1, 3]), (2, [2**31 - 1, 1]), (3, [2**31 - 1, 2]), (4, [1, 1])]
    vectors_df = create_vectors_df(spark, data)
    assert_same_rows(top_k_join(vectors_df, vectors_df, 2), best(data, data, 2))


def test_embeddings_are_floor_quantized_and_invalid_rows_are_dropped(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.0001]),
        (-100, [1.0]),
        (1, [0.25, 0.75]),
        (2, []),
        (3, [0.25, 0.75]),
    ]
    invalid_rows = [
        (200, None),
        (300, [None, 1.0]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf]),
    ]
    invalid_rows.append((None, [1.0]))
    embeddings_df = spark.createDataFrame(
        valid_rows * 2 + invalid_rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    assert_same_rows(
        nearest_embeddings(spark, str(tmp_path)),
        best(quantized_rows[:2], quantized_rows, 10),
    )


def test_empty_input_or_single_vector_self_join_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(1, [1])])
    for queries_df, data_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k_join(queries_df, data_df, 3).collect() == []
