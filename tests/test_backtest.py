"""Tests for the monthly backtest of the history recommender, with and without skewed parties. All data is synthetic."""

import random
from datetime import date, datetime

import pytest

from brandwise.queries import feeds, feeds_sql
from brandwise.session import GROUP_ROWS, overridden
from tests.support import (
    assert_matches_sql,
    assert_rows,
    count_shuffled_rows,
    shuffles_of_writes,
    write_tables,
)


def purchase(
    party_id: str | None, brand: str | None, month: int, txn: float = 1.0, late: int = 0
) -> tuple:
    """Build a debit transaction for the given month of 2024 that arrives ``late`` months afterwards."""
    return (
        party_id,
        brand,
        txn,
        "train",
        date(2024, month, 5),
        datetime(2024, month + late, 6),
    )


def count_backtest_shuffled_rows(spark, data_dir: str) -> int:
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), shuffles_of_writes() as shuffle_counts:
        return count_shuffled_rows(
            feeds.rolling_monthly_backtest(spark, data_dir)
        ) + sum(shuffle_counts)


def test_unskewed_purchases_are_shuffled_once(spark, tmp_path):
    rows = [
        purchase(f"p{party}", f"Shop {n}", 1 + n % 3)
        for party in range(50)
        for n in range(40)
    ]
    assert count_backtest_shuffled_rows(
        spark, write_tables(tmp_path, debit_txns=rows)
    ) < 1.2 * len(rows)


def test_skewed_party_is_pre_aggregated_before_shuffle(spark, tmp_path):
    rows = [purchase("pooled", f"Shop {n % 4}", 1 + n % 3) for n in range(6000)] + [
        purchase("a", "Shop 0", 1)
    ]
    with overridden(spark, {GROUP_ROWS.key: 1000}):
        assert (
            count_backtest_shuffled_rows(spark, write_tables(tmp_path, debit_txns=rows))
            < 100
        )


def test_skewed_and_unskewed_parties_are_averaged_together(spark, tmp_path):
    rng = random.Random(4)
    parties = ["pooled"] * 400 + [f"p{n % 8}" for n in range(320)]
    rows = [
        purchase(
            party,
            f"Shop {rng.randrange(25)}",
            rng.randint(1, 5),
            rng.choice([1.0, 2.0]),
            rng.randrange(2),
        )
        for party in parties
    ]
    data_dir = write_tables(tmp_path, debit_txns=rows)
    with overridden(spark, {GROUP_ROWS.key: 1000}):
        assert_matches_sql(
            feeds.rolling_monthly_backtest(spark, data_dir),
            feeds_sql.ROLLING_MONTHLY_BACKTEST,
            data_dir,
        )


@pytest.mark.parametrize("group_rows", [1_000_000, 10])
def test_history_counts_repeat_purchases_and_excludes_late_and_invalid_rows(
    spark, tmp_path, group_rows
):
    history = [purchase("a", brand, 1) for brand in ["", *"bcdefghij", "z", "z"]] + [
        purchase("a", "y", 1, 9.0, late=1)
    ]
    holdout = [purchase("a", brand, 2) for brand in ("", "j", "y", "z", "z")]
    invalid = [
        purchase(*keys, month)
        for keys in (("a", None), (None, "b"))
        for month in (1, 2)
    ]
    invalid += [
        purchase("a", "j", 1, txn) for txn in (None, float("nan"), float("inf"), -1.0)
    ]
    undated = [
        ("a", "j", 5.0, "train", None, datetime(2024, 1, 6)),
        ("b", "x", 1.0, "train", date(2024, 1, 5), None),
    ]
    rows = [
        *history,
        *holdout,
        *invalid,
        *undated,
        purchase("b", "x", 3),
        purchase("newcomer", "x", 3),
    ]
    with overridden(spark, {GROUP_ROWS.key: group_rows}):
        result = feeds.rolling_monthly_backtest(
            spark, write_tables(tmp_path, debit_txns=rows)
        )
    assert_rows(result, [(date(2024, 2, 1), 1, 0.5), (date(2024, 3, 1), 1, 1.0)])
