"""Tests for the operators that handle data skew and large tables, including their physical plans."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from brandwise.functions.vectors import distance, dot
from brandwise.operators import ordering, skew
from brandwise.operators.catalogue import dot_products, top_k_per_row
from brandwise.operators.link_sums import EdgeTiles, SourceVectors
from brandwise.operators.scoring import rank_brands
from brandwise.queries import feeds, training
from brandwise.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    RECOMMENDED_SETTINGS,
    overridden,
)
from brandwise.sources.scratch import ScratchTable
from tests import brute_force
from tests.support import assert_rows, final_plan, create_df, collect_vectors

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@settings(deadline=None, database=None)
@given(
    scores=arrays(
        float,
        array_shapes(min_dims=2, max_dims=2),
        elements=st.sampled_from([-math.inf, -1, -0.0, 0, 2]),
    ),
    top=st.none() | st.integers(1, 8),
)
def test_top_k_per_row_matches_full_stable_sort(scores, top):
    ids = np.arange(scores.shape[1]) * 10
    expected = [
        [id_ for neg_score, id_ in sorted(zip(-row, ids)) if neg_score < math.inf]
        for row in scores
    ]
    assert top_k_per_row(scores, ids, top)[0].to_pylist() == [
        ranked_ids[:top] for ranked_ids in expected
    ]


@pytest.mark.parametrize("shape", [(1, 1), (1, 7), (7, 1), (5, 3), (33, 67)])
def test_dot_products_are_independent_of_block_shape(shape):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(40, 2, 16))
        .astype(np.float32)
        .astype(float)
    )
    for left, right in vectors:
        *_, sequential_sum = accumulate(left * right)
        products = dot_products(
            np.tile(left, (shape[0], 1)), np.tile(right[:, None], (1, shape[1]))
        )
        assert (products == sequential_sum).all()


@pytest.mark.parametrize("length", [1, 16, 100])
def test_vector_expressions_match_numpy_with_and_without_unrolling(spark, length):
    left, right = (
        np.random.default_rng(6)
        .normal(size=(2, length))
        .astype(np.float32)
        .astype(float)
    )
    df = create_df(
        spark,
        [(left.tolist(), right.tolist()), (left.tolist(), None)],
        "a array<float>, b array<float>",
    )
    actual_df = df.select(dot("a", "b", length), distance("a", "b", length))
    assert_rows(
        actual_df,
        [(float(left @ right), float(np.linalg.norm(left - right))), (None, None)],
        tolerance=1e-13,
    )


@pytest.mark.parametrize("top", [None, 4])
def test_rankings_match_brute_force(spark, either_limits, top):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(9, 5)).tolist() + [[0.0] * 5]
    customers_df = create_df(
        spark, [(i, base_vectors[i % 10]) for i in range(-3, 22)], "customer_factors"
    )
    brands_df = create_df(
        spark, [(2**40 - i, base_vectors[i % 10]) for i in range(23)], "brand_factors"
    )
    brand_vectors = collect_vectors(brands_df)
    expected = [
        (cust_id, *map(list, zip(*brute_force.ranking(vector, brand_vectors)[:top])))
        for cust_id, vector in collect_vectors(customers_df).items()
    ]
    assert_rows(rank_brands(customers_df, brands_df, top), expected)


def test_row_numbers_are_contiguous_and_in_code_point_order_across_partitions(
    spark, tight_limits
):
    names = [
        "",
        " ",
        "Z",
        "a",
        "é",
        "Ｚ",
        "\U0001f35c",
        *[f"name {n}" for n in range(500)],
    ]
    df = create_df(
        spark,
        [(name,) for name in random.Random(3).sample(names, len(names))],
        "name string",
    )
    assert_rows(
        ordering.add_row_numbers(df, ["name"], "id", 2**40),
        zip(sorted(names), range(2**40, 2**41)),
    )


def test_cumulative_shares_are_monotonic_and_end_at_exactly_one(spark, tight_limits):
    amounts = np.random.default_rng(4).lognormal(sigma=12, size=400).tolist()
    df = create_df(spark, enumerate(amounts), "id int, amount double")
    ranked_rows = (
        ordering.add_cumulative_shares(df, [desc("amount"), "id"], "amount")
        .orderBy("place")
        .collect()
    )
    shares = [row.cumulative_share for row in ranked_rows]
    assert (
        [row.place for row in ranked_rows] == list(range(1, 401))
        and shares == sorted(shares)
        and shares[-1] == 1
    )
    assert shares == pytest.approx(
        np.cumsum(sorted(amounts, reverse=True)) / sum(amounts)
    )


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (7, 7), (50_000, 20)])
def test_hash_sample_has_expected_size_and_is_independent_of_partitioning(
    spark, size, expected
):
    first, second = (
        ordering.sample_by_hash(
            ScratchTable(spark.range(size, numPartitions=partitions), "test"), "id", 20
        ).collect()
        for partitions in (1, 5)
    )
    assert first == second and len(set(first)) == expected


def test_salting_splits_hot_group_into_even_shards(spark, skewed_rows):
    hot_df = skew.find_hot_groups(skewed_rows, ["key"], 1000)
    sizes = (
        skew.salt_hot_groups(skewed_rows, hot_df, "key", "value", 1000)
        .groupBy("key", "shard")
        .count()
        .collect()
    )
    assert [row.key for row in hot_df.collect()] == [0]
    assert (
        sum(row["count"] for row in sizes) == 60_000
        and max(row["count"] for row in sizes) < 1200
    )
    assert skew.find_hot_groups(skewed_rows, ["key"], 30_000) is None


def test_lookup_totals_uses_aqe_skew_join(spark, skewed_rows):
    with overridden(spark, SPLIT_SMALL_PARTITIONS):
        joined_df = skew.lookup_totals(
            skewed_rows, skewed_rows.groupBy("key").count(), "key"
        )
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_lookup_does_not_modify_session_config(spark):
    session = spark.newSession()
    skew.lookup(session.range(3), session.range(2), "id").collect()
    assert not any(session.conf.get(key, None) for key in RECOMMENDED_SETTINGS)


def test_top_n_per_group_applies_limit_before_shuffle(skewed_rows):
    plan = final_plan(ordering.top_n_per_group(skewed_rows, ["key"], ["value"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.parametrize(
    "limit", [{BROADCAST_ROWS.key: 99}, {BROADCAST_BYTES.key: 700}]
)
def test_collect_if_small_returns_none_above_row_or_byte_limit(spark, limit):
    assert skew.collect_if_small(spark.range(100)).num_rows == 100
    with overridden(spark, limit):
        assert skew.collect_if_small(spark.range(100)) is None


def test_edge_tiles_multiply_matches_dense_product(spark, either_limits):
    rng = np.random.default_rng(5)
    weights = rng.normal(size=(20, 70)) * (rng.random((20, 70)) < 0.1)
    weights[0] = 1
    vectors = rng.normal(size=(70, 3))
    edges = [(f"t{i}", int(j), weights[i, j]) for i, j in zip(*np.nonzero(weights))]
    tiles = EdgeTiles(
        create_df(spark, edges, "name string, source bigint, weight double"), 3
    )
    source_df = create_df(
        spark, enumerate(vectors[:60].tolist()), "source bigint, features array<double>"
    )
    sums = collect_vectors(tiles.multiply(SourceVectors(source_df, 3)))
    assert Counter(sums.keys()) == Counter({edge[0] for edge in edges})
    for name, vector in sums.items():
        assert vector == pytest.approx(weights[int(name[1:]), :60] @ vectors[:60])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        ratings_plan = final_plan(training.log_scaled_ratings(spark, small_tables))
        overlap_plan = final_plan(feeds.feed_overlap_by_brand(spark, small_tables))
    assert (
        "EqualTo(split,train)" in ratings_plan
        and "GreaterThanOrEqual(txn,0.0)" in ratings_plan
        and "Exchange" not in ratings_plan
    )
    assert (
        overlap_plan.count(
            "ReadSchema: struct<party_id:string,brand:string,txn:double>"
        )
        == 2
    )
