"""Test the quantized cosine similarity join against a full-precision brute-force reference."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from doselake.llm.embedding_dedup import (
    Rounded,
    compute_exact_dot_products,
    link_similar_vectors,
)
from doselake.llm.queries import embedding_duplicates
from tests.comparing import assert_rows_equal, get_sample_dir
from tests.llm.corpus import reference_connected_components, run_reference_sql, table

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(seed: int, n_vectors: int, n_dims: int) -> np.ndarray:
    """Generate clusters with heavy-tailed centroids and intra-cluster cosines around 0.9."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_t(2, (12, n_dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(0, 0.36 / math.sqrt(n_dims), (n_vectors, n_dims))
    return centroids[rng.integers(12, size=n_vectors)] + noise


def find_similar_pairs(vectors: np.ndarray) -> list[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))))


@pytest.mark.parametrize("n_dims", [2, 64, 1500])
def test_similarity_bound_prunes_most_pairs_without_false_negatives(n_dims):
    vectors = make_clustered_vectors(n_dims, 600, n_dims)
    batches = Rounded.of(vectors).possible_pairs(np.zeros(600), True, 0.9)
    candidates = set(itertools.chain.from_iterable(zip(*batch) for batch in batches))
    assert set() < set(find_similar_pairs(vectors)) <= candidates
    assert len(candidates) < 0.25 * math.comb(600, 2)


def test_degrees_and_components_match_brute_force(spark):
    vectors = make_clustered_vectors(1, 300, 24)
    vectors = np.concatenate([vectors, vectors[[7] * 150], 3 * vectors[:5]])
    edges = find_similar_pairs(vectors)
    components = reference_connected_components(range(len(vectors)), edges)
    degrees = Counter(itertools.chain(*edges))
    result_df = link_similar_vectors(
        table(spark, enumerate(vectors.tolist()), SCHEMA), block_values=800
    )
    assert_rows_equal(
        result_df,
        [(i, degrees[i], components[i], components[i] == i) for i in components],
    )


@pytest.mark.parametrize("n_pairs", [0, 1, 200, 9000])
def test_computes_exact_dot_products_for_sparse_and_dense_pairs(n_pairs):
    vectors = make_clustered_vectors(2, 100, 16)
    left_indices, right_indices = np.random.default_rng(0).integers(
        10, 100, (2, n_pairs)
    )
    expected = [
        vectors[left] @ vectors[right]
        for left, right in zip(left_indices, right_indices)
    ]
    assert compute_exact_dot_products(
        vectors, left_indices, right_indices
    ) == pytest.approx(expected, abs=1e-14)


def test_handles_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 64))
    vectors[:2000] = vectors[0] + rng.normal(0, 0.05, (2000, 64))
    result_df = link_similar_vectors(table(spark, enumerate(vectors.tolist()), SCHEMA))
    cluster_rows = [(i, 1999, 0, i == 0) for i in range(2000)]
    assert_rows_equal(
        result_df, cluster_rows + [(i, 0, i, True) for i in range(2000, 6000)]
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1.1e-300]),
        (21, [1e-300, 1.1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    singleton_rows = [(i, 0, i, True) for i in (*range(12), 22, 23, None)]
    linked_rows = [(20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False)]
    assert_rows_equal(
        link_similar_vectors(table(spark, rows, SCHEMA)), singleton_rows + linked_rows
    )


def test_empty_table(spark):
    assert link_similar_vectors(table(spark, [], SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    assert_rows_equal(
        embedding_duplicates(spark, data_dir),
        run_reference_sql(embedding_duplicates, data_dir),
    )
