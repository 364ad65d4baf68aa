"""Test graph algorithms, nearest neighbours and customer segments against brute-force references."""

import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from brandwise.operators import graph, neighbours, overlaps
from brandwise.operators.segments import cluster_customers
from brandwise.queries import affinity, affinity_sql
from brandwise.queries.inputs import QueryInputs
from brandwise.session import BASKET_BRANDS, GROUP_ROWS, overridden
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    final_plan,
    create_df,
    count_shuffled_rows,
    shuffles_of_writes,
    sql_rows,
    collect_vectors,
    write_tables,
)

LINKS = "SELECT cust_id, brand_id FROM interactions WHERE split = 'train' AND txn > 0"


def matrix_rows(edges) -> list[tuple]:
    return [("train", cust_id, brand_id, 1.0) for cust_id, brand_id in edges]


def collect_unit_vectors(customers) -> tuple[list[int], np.ndarray]:
    vectors = {
        cust_id: vector
        for cust_id, vector in collect_vectors(customers).items()
        if vector.any()
    }
    return list(vectors), np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )


def compute_neighbour_recall(customers, result, top: int = 10) -> float:
    """Return top-k recall, asserting that each neighbour list is complete, sorted and has correct cosine similarities."""
    ids, unit_vectors = collect_unit_vectors(customers)
    index_by_id = {cust_id: i for i, cust_id in enumerate(ids)}
    rows_by_customer = defaultdict(list)
    hits = []
    for row in sorted(result.collect()):
        rows_by_customer[row.cust_id].append(row)
    assert rows_by_customer.keys() == index_by_id.keys()
    for cust_id, rows in rows_by_customer.items():
        cosines = unit_vectors @ unit_vectors[index_by_id[cust_id]]
        cosines[index_by_id[cust_id]] = -np.inf
        neighbour_cosines = cosines[[index_by_id[row.other_cust_id] for row in rows]]
        assert [row.pos for row in rows] == list(range(min(top, len(ids) - 1)))
        sort_keys = [(-row.cosine, row.other_cust_id) for row in rows]
        assert sort_keys == sorted(sort_keys) and len(
            {row.other_cust_id for row in rows}
        ) == len(rows)
        assert np.abs(neighbour_cosines - [row.cosine for row in rows]).max() < 1e-9
        hits.extend(
            neighbour_cosines >= np.partition(cosines, -len(rows))[-len(rows)] - 1e-9
        )
    return float(np.mean(hits))


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_connected_components_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        affinity.purchase_graph_components(spark, data_dir),
        brute_force.connected_components(sql_rows(LINKS, data_dir)),
    )


def test_long_chain_forms_single_component(spark):
    edges = [(n, n + step) for n in range(300) for step in (0, 1)] + [(900, 900)]
    assert_rows(
        graph.components(create_df(spark, matrix_rows(edges), "interactions")),
        brute_force.connected_components(edges),
    )


def test_random_walk_matches_dense_reference(spark, small_tables):
    seeds = [
        row.brand_id for row in QueryInputs(spark, small_tables).selected.collect()
    ]
    expected = brute_force.random_walk(sql_rows(LINKS, small_tables), seeds)
    assert_rows(affinity.brand_random_walk_affinity(spark, small_tables), expected)


def test_random_walk_with_high_degree_customers_matches_dense_reference(
    spark, odd_tables, tight_limits
):
    inputs = QueryInputs(spark, odd_tables)
    seeds = [row.brand_id for row in inputs.selected.collect()]
    expected = brute_force.random_walk(sql_rows(LINKS, odd_tables), seeds, steps=2)
    assert_rows(
        graph.random_walk_partners(inputs.matrix, inputs.selected, steps=2), expected
    )


def test_random_walk_includes_brands_exclusive_to_pooled_card(spark):
    pooled_edges = [(1, brand_id) for brand_id in range(60)] + [
        (2, brand_id) for brand_id in (*range(20), 70, 71)
    ]
    edges = [*pooled_edges, (3, 0), (3, 80), (4, 80)]
    seeds = [0, 55, 80]
    matrix = create_df(spark, matrix_rows(edges), "interactions")
    seeds_df = create_df(spark, zip(seeds), "brand_id bigint")
    with overridden(spark, {BASKET_BRANDS.key: 10}):
        result = graph.random_walk_partners(matrix, seeds_df, steps=3, top=30)
    assert_rows(result, brute_force.random_walk(edges, seeds, steps=3, top=30))


@pytest.mark.parametrize(("cards", "group_rows"), [(3, 1_000_000), (3, 60), (12, 400)])
def test_copurchase_fully_counts_pooled_cards_for_regular_and_hot_brands(
    spark, tmp_path, cards, group_rows
):
    rng = random.Random(6)
    pooled_edges = [
        (-1 - card, brand_id)
        for card in range(cards)
        for brand_id in rng.sample(range(400), 300)
    ]
    regular_edges = [
        (cust_id, brand_id)
        for cust_id in range(300)
        for brand_id in rng.sample(range(420), 2)
    ]
    data_dir = write_tables(
        tmp_path, interactions=matrix_rows(pooled_edges + regular_edges)
    )
    with overridden(spark, {BASKET_BRANDS.key: 50, GROUP_ROWS.key: group_rows}):
        assert_matches_sql(
            affinity.brand_copurchase(spark, data_dir),
            affinity_sql.BRAND_COPURCHASE,
            data_dir,
        )


def test_shuffle_size_is_linear_in_edge_count_with_many_pooled_cards(spark):
    rng = random.Random(2)
    edges = [
        (card, brand_id)
        for card in range(20)
        for brand_id in rng.sample(range(3300), 3000)
    ]
    matrix = create_df(spark, matrix_rows(edges), "interactions")
    seeds_df = create_df(spark, [(0,), (1,)], "brand_id bigint")
    for job in (
        partial(overlaps.copurchased_brands, top=10),
        partial(graph.random_walk_partners, selected=seeds_df),
    ):
        with shuffles_of_writes() as write_shuffle_counts:
            assert count_shuffled_rows(job(matrix)) + sum(
                write_shuffle_counts
            ) < 3 * len(edges)


def test_regular_baskets_are_tiled_without_customer_join_or_buyer_counts(spark):
    edges = [
        (cust_id, brand_id)
        for cust_id in range(60)
        for brand_id in random.Random(cust_id).sample(range(9), 3)
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = final_plan(
            overlaps.copurchased_brands(
                create_df(spark, matrix_rows(edges), "interactions"), top=3
            )
        )
    (grouped_map_node,) = [
        line for line in plan.splitlines() if "FlatMapGroupsInArrow" in line
    ]
    assert (
        plan.count("Exchange hashpartitioning(cust_id") == 1
        and "Join [cust_id" not in plan
    )
    assert "buyers" not in grouped_map_node


def test_jaccard_ties_break_by_lowest_id_regardless_of_buyer_count(spark):
    buyers = {
        2**40: [1, 2],
        -5: [1, 2, 3, 4],
        6: [1],
        7: [1, 2, 5, 6],
        8: [2],
        9: [1],
        10: [2],
        0: [1, 9],
    }
    edges = [
        (cust_id, brand_id)
        for brand_id, customers in buyers.items()
        for cust_id in customers
    ]
    result = overlaps.copurchased_brands(
        create_df(spark, matrix_rows(edges), "interactions"), top=3
    )
    expected = [(0, -5, 2, 0.5), (1, 6, 1, 0.5), (2, 7, 2, 0.5)]
    assert_rows(result.where(result.brand_id == 2**40).drop("brand_id"), expected)


def test_overlap_counts_include_duplicate_edges(spark, tmp_path):
    edges = (
        [(1, brand_id) for brand_id in range(14)] * 3
        + [(n, 13) for n in range(2, 9)]
        + [(9, 20), (9, 21)] * 2
    )
    data_dir = write_tables(tmp_path, interactions=matrix_rows(edges))
    assert_matches_sql(
        affinity.brand_copurchase(spark, data_dir),
        affinity_sql.BRAND_COPURCHASE,
        data_dir,
    )


@pytest.mark.parametrize(("group_rows", "jaccard"), [(1_000_000, 1.0), (1, 0.75)])
def test_null_ids_never_match_but_null_customer_adds_to_partner_buyer_count(
    spark, group_rows, jaccard
):
    edges = [
        (cust_id, brand_id) for cust_id in range(3) for brand_id in (1, 2, None)
    ] + [(None, 1), (None, 3)]
    with overridden(spark, {GROUP_ROWS.key: group_rows}):
        result = overlaps.copurchased_brands(
            create_df(spark, matrix_rows(edges), "interactions"), top=3
        )
    assert_rows(result, [(1, 0, 2, 3, jaccard), (2, 0, 1, 3, 0.75)])


def test_collapsing_brands_exclusive_to_pooled_card_preserves_offers(spark, tmp_path):
    edges = [(1, brand_id) for brand_id in (0, 1, *range(10, 70))] + [
        (2, 0),
        (2, 2),
        (3, 1),
        (3, 2),
        (3, 10),
        (4, 11),
    ]
    selected_ids = [0, 1, 2, 69]
    data_dir = write_tables(
        tmp_path,
        interactions=matrix_rows(edges),
        brand_map=[(n, f"Shop {n}") for n in selected_ids],
        allow_list=[(n, f"G|Shop {n}") for n in selected_ids],
    )
    with overridden(spark, {BASKET_BRANDS.key: 10}):
        assert_matches_sql(
            affinity.copurchase_offers(spark, data_dir),
            affinity_sql.COPURCHASE_OFFERS,
            data_dir,
        )


def test_approximate_lookalikes_have_high_recall(spark, large_tables):
    result = affinity.approx_lookalike_customers(spark, large_tables)
    assert (
        compute_neighbour_recall(
            QueryInputs(spark, large_tables)["customer_factors"], result
        )
        >= 0.9
    )


def test_lookalikes_have_high_recall_with_hierarchical_cell_search(spark, large_tables):
    customers = QueryInputs(spark, large_tables)["customer_factors"]
    assert (
        compute_neighbour_recall(
            customers, neighbours.find_lookalike_customers(customers, cell_size=30)
        )
        >= 0.9
    )


def test_lookalikes_have_full_recall_with_duplicate_vectors_and_oversized_cells(
    spark, odd_tables, tight_limits
):
    result = affinity.approx_lookalike_customers(spark, odd_tables)
    assert (
        compute_neighbour_recall(
            QueryInputs(spark, odd_tables)["customer_factors"], result
        )
        == 1
    )


def test_lookalikes_include_all_other_nonzero_vectors_for_small_input(spark):
    customers = create_df(
        spark, [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [0.0, -0.0])], "customer_factors"
    )
    assert_rows(
        neighbours.find_lookalike_customers(customers),
        [(1, 0, 2, -1.0), (2, 0, 1, -1.0)],
    )


@pytest.mark.parametrize(
    ("tables", "most_spread_left"), [("medium_tables", 0.55), ("odd_tables", 0.7)]
)
def test_segments_have_low_variance_and_correct_centroid_distances(
    spark, request, tables, most_spread_left
):
    data_dir = request.getfixturevalue(tables)
    ids, unit_vectors = collect_unit_vectors(
        QueryInputs(spark, data_dir)["customer_factors"]
    )
    assignments = {
        row.cust_id: row
        for row in affinity.customer_taste_segments(spark, data_dir).collect()
    }
    segment_ids, labels = np.unique(
        [assignments[cust_id].segment for cust_id in ids], return_inverse=True
    )
    centroids = np.array(
        [
            unit_vectors[labels == label].mean(axis=0)
            for label in range(len(segment_ids))
        ]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(ids)), labels]
    assert len(assignments) == len(ids) and set(segment_ids) <= set(range(12))
    assert assigned_distances == pytest.approx(
        [assignments[cust_id].distance for cust_id in ids], abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= most_spread_left * (
        (unit_vectors - unit_vectors.mean(axis=0)) ** 2
    ).sum()
    assert len(np.unique(np.column_stack([unit_vectors, labels]), axis=0)) == len(
        np.unique(unit_vectors, axis=0)
    )


def test_clustering_with_fewer_distinct_unit_vectors_than_segments(spark):
    customers = create_df(
        spark,
        [(1, [2.0, 0.0]), (2, [4.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0])],
        "customer_factors",
    )
    assignments, centroids = cluster_customers(customers, 12)
    assert_rows(
        assignments.select("cust_id", "distance"), [(1, 0.0), (2, 0.0), (3, 0.0)]
    )
    assert_rows(
        centroids.select("customers", "mean"), [(1, [0.0, 1.0]), (2, [1.0, 0.0])]
    )
