"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from brandwise.llm import inner_product_search, queries, queries_sql
from brandwise.llm.inner_product_search import SearchPlan, top_inner_products
from tests.llm.support import (
    assert_matches_corpus_sql,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows, create_df

VECTORS = "vec_id bigint, vector array<bigint>"
SMALL_TILES = SearchPlan(band_rows=90, block_rows=8, leading_rows=30, head_energy=0.5)


def brute_force_top_k(query_vectors: list, vectors: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors:
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_anisotropic_vectors(count: int) -> np.ndarray:
    """Generate vectors with widely varying norms and most of their energy in a few non-axis-aligned directions."""
    rng = np.random.default_rng(2)
    rotated = (
        rng.normal(size=(count, 12))
        * 0.6 ** np.arange(12)
        @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    )
    return (rotated * rng.lognormal(4, 1, (count, 1))).astype(np.int64)


@pytest.mark.parametrize("plan", [SearchPlan(), SMALL_TILES])
def test_matches_brute_force_with_ties_zeros_and_duplicate_vectors(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(inner_product_search, "_MOST_MARKS", 4)
    matrix = make_anisotropic_vectors(900)
    matrix[::3], matrix[::50], matrix[1::7] = matrix[3], 0, np.sign(matrix[1::7])
    vectors = [(450 - n, vector) for n, vector in enumerate(matrix.tolist())]
    actual = top_inner_products(
        create_df(spark, vectors[::25], VECTORS),
        create_df(spark, vectors, VECTORS),
        10,
        plan,
    )
    assert_rows(actual, brute_force_top_k(vectors[::25], vectors, 10))


def test_most_pairs_are_pruned_before_exact_scoring(monkeypatch):
    def exact_products_spy(queries, items, rows, columns):
        pair_counts.append(len(rows))
        return exact_products(queries, items, rows, columns)

    matrix = make_anisotropic_vectors(20_000)
    pair_counts = []
    exact_products = inner_product_search._exact_products
    monkeypatch.setattr(inner_product_search, "_exact_products", exact_products_spy)
    rotation = inner_product_search._Rotation(np.linalg.svd(matrix.T @ matrix)[0], 3)
    vectors = rotation.of(
        pa.table({"vec_id": range(len(matrix)), "vector": matrix.tolist()})
    )
    inner_product_search._search(
        vectors.take(slice(50)), vectors, np.full(50, -np.inf), 5
    )
    assert sum(pair_counts) < 0.05 * 50 * len(matrix)


def test_handles_invalid_rows_mixed_dimensions_large_values_and_extra_columns(spark):
    vectors = [
        (1, [3_000_000_000, 1]),
        (2, [3_000_000_000, 2]),
        (3, [-1]),
        (4, []),
        (5, [3_000_000_000, 3, 7]),
    ]
    ignored_rows = [vectors[0], (None, [9, 9]), (6, None), (7, [1, None])]
    df = with_clashing_columns(create_df(spark, [*vectors, *ignored_rows], VECTORS))
    assert_rows(top_inner_products(df, df, 10), brute_force_top_k(vectors, vectors, 10))


def test_scores_are_clamped_on_int64_overflow(spark):
    df = create_df(spark, [(1, [2**40]), (2, [2**41]), (3, [-(2**40)])], VECTORS)
    assert_rows(
        top_inner_products(df.where("vec_id = 1"), df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)],
    )


def test_excludes_embeddings_with_null_or_non_finite_components(spark, tmp_path):
    edge_cases = [
        None,
        [0.5, None],
        [math.nan, 1],
        [math.inf, 1],
        [0, -0.0],
        [-1e-9, 0.3],
        [0.7, -2.5],
        [0.7, -2.5],
    ]
    rows = [
        (step * n + offset, vector, None)
        for step, offset in ((100, -200), (1, 1))
        for n, vector in enumerate(edge_cases)
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, data_dir),
        queries_sql.NEAREST_EMBEDDINGS,
        data_dir,
    )
