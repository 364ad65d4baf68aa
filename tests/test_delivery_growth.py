"""Tests for a delivery's shuffle volume when the ID maps are too large to broadcast. All data is synthetic."""

import pytest

from brandwise.operators import filters
from brandwise.plans import maintenance
from brandwise.session import BROADCAST_ROWS, overridden
from brandwise.sources.scratch import materialize
from tests.support import (
    assert_rows,
    create_df,
    count_shuffled_rows,
    shuffles_of_writes,
)


@pytest.fixture
def small_broadcasts(spark):
    with overridden(
        spark, {BROADCAST_ROWS.key: 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def test_merge_shuffles_only_rare_and_unmapped_brands_by_name(
    spark, workspace, small_broadcasts
):
    mapped = [(party, shop) for party in range(100) for shop in range(30)] + [
        (0, shop) for shop in range(30, 90)
    ]
    unmapped = [(1, shop) for shop in range(90, 150)] + [(100, 0)]
    purchases = [
        ("train", f"p{party}", f"Shop {shop}", 1.0) for party, shop in mapped + unmapped
    ]
    delivery_df = materialize(
        create_df(
            spark, purchases, "split string, party_id string, brand string, txn double"
        ),
        "delivery",
    )
    party_map = create_df(spark, [(n, f"p{n}") for n in range(100)], "party_map")
    brand_map = create_df(spark, [(n, f"Shop {n}") for n in range(90)], "brand_map")
    output = workspace.output("matrix")
    maintenance.bootstrap_output(output, matrix=create_df(spark, [], "interactions"))
    with shuffles_of_writes() as shuffle_counts:
        merged = maintenance.merge_into_matrix(
            delivery_df, "monday", party_map, brand_map, output
        )

    assert_rows(
        merged.read("matrix"), [("train", *pair, 1.0, "inserted") for pair in mapped]
    )
    quarantined = [
        (f"p{p}", f"Shop {s}", "party_unmapped" if p == 100 else "brand_unmapped")
        for p, s in unmapped
    ]
    assert_rows(
        merged.read("quarantine").select("party_id", "brand", "reason"), quarantined
    )
    # Each purchase is shuffled three times: to aggregate, to join the party map and to join the stored matrix.
    assert sum(shuffle_counts) < 3.5 * len(purchases)


@pytest.mark.parametrize("inactive", [5, 80])
def test_filter_keeps_active_customer_rows_without_shuffling_them(
    spark, small_broadcasts, inactive
):
    active_rows = [
        (split, cust_id, n, 1.0)
        for cust_id in range(100)
        for n in range(30)
        for split in ("train", "valid")
    ]
    inactive_rows = [
        ("train" if n % 2 else "valid", 100 + n, 0, 1.0) for n in range(inactive)
    ]
    null_id_rows = [("train", None, n, 1.0) for n in range(3)]
    matrix = materialize(
        create_df(spark, active_rows + inactive_rows + null_id_rows, "interactions"),
        "matrix",
    )
    active_df = filters.filter_active_customers(matrix, 1)
    assert_rows(active_df, active_rows)
    assert count_shuffled_rows(active_df) < len(active_rows) / 4
