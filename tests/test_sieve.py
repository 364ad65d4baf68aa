"""Tests that bitmap-filtered joins match plain joins while shuffling few unmatched rows."""

import pytest
from pyspark.sql.functions import count_if, lit

from brandwise.operators.placements import locate_in_lists_and_history
from brandwise.operators.sieve import BitmapFilter
from brandwise.operators.skew import lookup_sparse, restricted
from brandwise.session import BROADCAST_BYTES, overridden
from tests.support import create_df, collect_rows, count_shuffled_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_join(spark, tight_limits, how):
    keys = [
        *((n, "a") for n in range(-50, 400)),
        (7, "a"),
        (7, "b"),
        (None, "a"),
        (14, None),
        (1 << 40, "a"),
    ]
    df = create_df(spark, keys, "id bigint, name string").withColumns(
        {"page": lit(1), "bits": lit("mine")}
    )
    lookup_rows = [
        *((n, "a", -n) for n in range(-49, 500, 7)),
        (7, "a", 0),
        (None, "a", 1),
        (14, None, 2),
    ]
    lookup_df = create_df(spark, lookup_rows, "id int, name string, value int")
    actual_df = lookup_sparse(df, lookup_df, len(lookup_rows), ["id", "name"], how)
    expected_df = df.join(lookup_df, ["id", "name"], how)
    assert (actual_df.dtypes, collect_rows(actual_df)) == (
        expected_df.dtypes,
        collect_rows(expected_df),
    )


def test_multi_page_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    bitmap = BitmapFilter(spark.range(0, 200_000, 10), 20_000)
    matches, false_positives = (
        bitmap.passed(df)
        .agg(count_if(df.id % 10 == 0), count_if(df.id % 10 != 0))
        .first()
    )
    assert matches == 20_000 and false_positives < 0.04 * 180_000
    assert bitmap.held_back(df).count() == 180_000 - false_positives


@pytest.mark.parametrize("room", [0, 4096])
def test_bitmap_filter_passes_all_rows_when_broadcast_limit_is_too_small(spark, room):
    with overridden(spark, {BROADCAST_BYTES.key: room}):
        df = spark.range(-9, 0)
        bitmap = BitmapFilter(spark.range(40_000), 40_000)
    assert (
        bitmap.is_selective,
        bitmap.passed(df).count(),
        bitmap.held_back(df).count(),
    ) == (False, 9, 0)


def test_semi_join_avoids_full_shuffle_when_keys_exceed_broadcast_limit(
    spark, tight_limits
):
    actual_df = restricted(spark.range(50_000), spark.range(0, 50_000, 500))
    assert count_shuffled_rows(actual_df) < 1000
    assert collect_rows(actual_df) == collect_rows(spark.range(0, 50_000, 500))


def test_ranked_lists_are_shuffled_only_for_customers_with_purchases(
    spark, either_limits
):
    lists_df = spark.range(20_000).selectExpr("id cust_id", "array(2L, 1L) brands")
    purchase_rows = [("valid", cust_id, 1, 0) for cust_id in (3, 4, 5, -1)]
    purchases_df = create_df(
        spark,
        purchase_rows,
        "split string, cust_id bigint, brand_id bigint, pos bigint",
    )
    positions_df = locate_in_lists_and_history(
        purchases_df, lists_df, create_df(spark, [(1,), (2,)], "brand_id bigint")
    )
    assert count_shuffled_rows(positions_df) < 100
    assert dict(positions_df.select("cust_id", "pos").collect()) == {
        3: 1,
        4: 1,
        5: 1,
        -1: None,
    }
