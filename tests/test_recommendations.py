"""Tests for capped allocation (against a greedy reference), campaign metrics with ties, and holdout predictions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import avg, col, desc

from brandwise.operators import propensity
from brandwise.operators.allocation import allocate_offers
from brandwise.queries import recommendations, recommendations_sql
from brandwise.queries.common_sql import MODEL_RANKING, SPLITS
from brandwise.queries.inputs import QueryInputs
from brandwise.session import BROADCAST_BYTES, GROUP_ROWS, overridden
from tests import brute_force
from tests.odd_tables import CUST_IDS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    final_plan,
    create_df,
    shuffles_of_writes,
    sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_tables(spark, tmp_path_factory) -> str:
    """Write tables with far more customers than pivots, where a third of the customers share the same vector.

    Brand 1 scores 0 for every customer, and brand 3 has no prospects.
    """
    rng = random.Random(8)
    customers = [
        (n * 7, [0.5, 0.25] if n % 3 == 0 else [rng.random(), rng.randint(0, 3)])
        for n in range(3000)
    ]
    purchases = [
        (split, cust_id, brand_id, 1.0)
        for split in ("train", "valid")
        for cust_id, _ in customers
        for brand_id in range(4)
        if rng.random() < 0.2 or brand_id == 3
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        customer_factors=customers,
        brand_factors=[
            (0, [0.3, -0.7]),
            (1, [0.0, 0.0]),
            (2, [0.0, 1.0]),
            (3, [1.0, 1.0]),
        ],
        brand_map=[(n, f"Shop {n}") for n in range(4)],
        allow_list=[(n, f"G|Shop {n}") for n in range(4)],
        interactions=purchases,
    )


@pytest.mark.parametrize(
    "name", ["campaign_audiences", "campaign_lift_deciles", "brand_auc"]
)
def test_campaign_metrics_are_exact_when_scores_tie_across_buckets(
    spark, crowded_tables, name
):
    with overridden(spark, {GROUP_ROWS.key: 500}):
        result = getattr(recommendations, name)(spark, crowded_tables)
        assert_matches_sql(
            result, getattr(recommendations_sql, name.upper()), crowded_tables
        )


def test_auc_shuffles_scores_only_when_buyers_are_too_large_to_broadcast(
    spark, crowded_tables
):
    assert "FlatMapGroups" not in final_plan(
        recommendations.brand_auc(spark, crowded_tables)
    )
    with overridden(spark, {BROADCAST_BYTES.key: 1000, GROUP_ROWS.key: 500}):
        result = recommendations.brand_auc(spark, crowded_tables)
    assert "FlatMapGroups" in final_plan(result)
    assert_matches_sql(result, recommendations_sql.BRAND_AUC, crowded_tables)


def test_auc_with_multiple_buyer_broadcasts_is_exact_and_does_not_shuffle_scores(
    spark, crowded_tables
):
    with overridden(
        spark, {BROADCAST_BYTES.key: 6000}
    ), shuffles_of_writes() as shuffle_counts:
        result = recommendations.brand_auc(spark, crowded_tables)
    with shuffles_of_writes() as single_broadcast_shuffle_counts:
        recommendations.brand_auc(spark, crowded_tables)
    assert (
        "FlatMapGroups" not in final_plan(result)
        and len(shuffle_counts) > len(single_broadcast_shuffle_counts) + 2
    )
    assert sum(shuffle_counts) - sum(single_broadcast_shuffle_counts) <= sum(
        row.buyers for row in result.collect()
    )
    assert_matches_sql(result, recommendations_sql.BRAND_AUC, crowded_tables)


@pytest.mark.parametrize(
    "name", ["rank_selected_brands", "offers_with_cold_start_fallback", "brand_auc"]
)
def test_matches_sql_when_no_selected_brand_has_factors(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        customer_factors=[(1, [1.0])],
        brand_factors=[(1, [1.0])],
        party_map=[(1, "known")],
        brand_map=[(1, "Unlisted"), (2, "Listed")],
        allow_list=[(1, "G|Listed")],
        debit_txns=[
            (party_id, "Listed", 1.0, "train", None, None)
            for party_id in ("known", "new")
        ],
    )
    result = getattr(recommendations, name)(spark, data_dir)
    assert_matches_sql(result, getattr(recommendations_sql, name.upper()), data_dir)


def test_allocation_matches_greedy_reference(spark, medium_tables):
    top_five_sql = f"WITH {MODEL_RANKING} SELECT cust_id, brand_id, pos, score FROM model_ranking WHERE pos < 5"
    ((capacity,),) = sql_rows(
        "SELECT (count(*) + 49) // 50 FROM customer_factors", medium_tables
    )
    expected = brute_force.greedy_allocation(
        sql_rows(top_five_sql, medium_tables), capacity
    )
    assert_rows(recommendations.allocate_capped_offers(spark, medium_tables), expected)


def test_allocation_matches_greedy_reference_with_skewed_brand_and_tied_scores(
    spark, tight_limits
):
    rng = random.Random(9)
    candidates = [
        (cust_id, brand_id, float(rng.randint(-1, 3)))
        for cust_id in range(-20, 100)
        for brand_id in [2**62 + 1, *rng.sample(range(7), 2)]
    ]
    candidates_df = create_df(
        spark, candidates, "cust_id bigint, brand_id bigint, score double"
    )
    assert_rows(
        allocate_offers(candidates_df, 13),
        brute_force.greedy_allocation(candidates, 13),
    )


def test_repeat_propensity_is_calibrated_and_meets_holdout_auc_threshold(
    spark, medium_tables
):
    result = recommendations.repeat_purchase_propensity(spark, medium_tables)
    labels_sql = f"""WITH {SPLITS}
        SELECT cust_id, brand_id, v.txn IS NOT NULL FROM train LEFT JOIN valid v USING (cust_id, brand_id)"""
    assert_rows(result.drop("probability"), sql_rows(labels_sql, medium_tables))
    predictions = result.toArrow()
    labels = predictions["came_back"].to_numpy()
    probabilities = predictions["probability"].to_numpy()
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert abs(probabilities.mean() - labels.mean()) < 0.02
    assert brute_force.auc(probabilities, labels) >= 0.65


def test_customer_labels_do_not_leak_into_own_predictions(spark, odd_tables):
    matrix = QueryInputs(spark, odd_tables).matrix
    is_target_customer = col("cust_id") == CUST_IDS[0]
    with_labels, without_labels = (
        propensity.predict_repeat_propensity(df)
        .predictions.select(is_target_customer, "cust_id", "brand_id", "probability")
        .collect()
        for df in (
            matrix,
            matrix.where(~is_target_customer | (col("split") == "train")),
        )
    )
    deltas = defaultdict(list)
    for before, after in zip(sorted(with_labels), sorted(without_labels), strict=True):
        deltas[before[0]].append(abs(before.probability - after.probability))
    assert max(deltas[True]) < 1e-6 < 1e-3 < max(deltas[False])


def test_reranking_improves_mean_position_of_holdout_purchases(spark, medium_tables):
    purchased_df = recommendations.rerank_saved_lists(spark, medium_tables).where(
        "bought"
    )
    new_pos, old_pos = purchased_df.agg(avg("new_pos"), avg("old_pos")).first()
    assert new_pos < old_pos


def test_reranking_scores_and_reorders_every_entry(spark, odd_tables, tight_limits):
    result = recommendations.rerank_saved_lists(spark, odd_tables)
    entries_sql = f"""WITH {SPLITS}
        SELECT cust_id, brand_id, pos, txn IS NOT NULL FROM saved_rankings LEFT JOIN valid USING (cust_id, brand_id)"""
    assert_rows(result.drop("score", "new_pos"), sql_rows(entries_sql, odd_tables))
    positions_by_customer = defaultdict(list)
    for row in result.orderBy(desc("score"), "old_pos").collect():
        assert 0 <= row.score <= 1
        positions_by_customer[row.cust_id].append(row.new_pos)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_customer.values()
    )
