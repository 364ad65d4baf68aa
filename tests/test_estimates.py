"""Tests that compare approximate results with exact values."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from brandwise.operators import list_quality, sketches
from brandwise.queries import evaluation, evaluation_sql, feeds
from brandwise.queries.common_sql import ALLOW_LISTED, USABLE_ROWS
from brandwise.queries.feeds_sql import DATED_ROWS
from tests.support import assert_rows, create_df, collect_rows, sql_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_errors_within(
    errors, exact_counts, p95_rel_error: float, max_rel_error: float
) -> None:
    errors = np.abs(errors)
    exact_counts = np.array(exact_counts)
    assert np.mean(errors <= np.maximum(p95_rel_error * exact_counts, 2)) >= 0.95
    assert (errors <= np.maximum(max_rel_error * exact_counts, 4)).all()


def test_approx_reach_is_close_to_distinct_count(spark, folder):
    exact = sql_rows(
        f"""WITH {DATED_ROWS} SELECT brand, coalesce(strftime(month_start, '%Y-%m'), 'all'), count(DISTINCT party_id)
        FROM dated GROUP BY brand, ROLLUP (month_start)""",
        folder,
    )
    estimates = {
        (brand, period): reach
        for brand, period, reach in collect_rows(
            feeds.approx_brand_reach(spark, folder)
        )
    }
    assert (
        estimates.keys() == {row[:2] for row in exact} and min(estimates.values()) >= 1
    )
    assert_errors_within(
        [estimates[row[:2]] - row[2] for row in exact],
        [row[2] for row in exact],
        0.05,
        0.2,
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    measures = {
        "brand_txn": ("sum(txn)", "brand"),
        "party_brands": ("count(DISTINCT brand)", "party_id"),
    }
    measures["pair_txn"] = ("sum(txn)", "party_id, brand")
    result = sorted(feeds.approx_threshold_quantiles(spark, folder).collect())
    for measure, (agg_expr, keys) in measures.items():
        exact = sql_rows(
            f"WITH {USABLE_ROWS} SELECT {agg_expr} FROM usable WHERE split = 'train' GROUP BY {keys}",
            folder,
        )
        values = np.sort(np.ravel(exact))
        percentiles, estimates = zip(
            *[row[1:] for row in result if row.measure == measure]
        )
        assert percentiles == (1, 5, 10, 25, 50, 75, 90, 95, 99) and list(
            estimates
        ) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - len(values) * percentile / 100).min()
                <= len(values) / 1000 + 1
            )


def test_overlap_is_exact_for_small_audiences(spark, folder):
    exact_sql = f"""WITH {USABLE_ROWS}, {ALLOW_LISTED},
        buyers AS (SELECT brand, list(DISTINCT party_id) AS parties FROM usable SEMI JOIN listed USING (brand)
                   WHERE txn > 0 GROUP BY brand)
        SELECT a.brand, b.brand, list_unique(a.parties || b.parties)::BIGINT AS combined,
               len(a.parties) + len(b.parties) - combined
        FROM buyers a JOIN buyers b ON a.brand < b.brand"""
    assert_rows(
        feeds.approx_audience_overlap(spark, folder), sql_rows(exact_sql, folder)
    )


def test_overlap_is_within_tolerance_when_audiences_exceed_sketch_size(spark):
    n_parties, steps = 300_000, (1, 2, 3, 7, 5000)
    df = spark.range(n_parties).select(
        col("id").cast("string").alias("party_id"), lit(1.0).alias("txn"), "id"
    )
    df = df.withColumn("step", explode(lit(list(steps)))).where("id % step = 0")
    brands_df = create_df(spark, [(str(step),) for step in steps], "brand string")
    result = sketches.estimate_audience_overlap(
        df.withColumn("brand", col("step").cast("string")), brands_df
    ).collect()
    assert len(result) == 10
    for row in result:
        a, b = (set(range(0, n_parties, int(step))) for step in row[:2])
        assert max(
            abs(row.combined - len(a | b)), abs(row.shared - len(a & b))
        ) <= 0.03 * len(a | b)


def test_interval_bounds_are_about_two_standard_errors_from_exact_rate(spark, folder):
    customer_rates_sql = f"""WITH {evaluation_sql.PURCHASES}, {evaluation_sql.SAVED_LISTS}, {evaluation_sql.HIT_RATES}
        SELECT 'new', n, new_rate FROM customer_rates WHERE n_new > 0
        UNION ALL SELECT 'repeat', n, repeat_rate FROM customer_rates WHERE n_repeat > 0"""
    samples = defaultdict(list)
    for kind, n, rate in sql_rows(customer_rates_sql, folder):
        samples[kind, n].append(rate)
    result = evaluation.recall_confidence_intervals(spark, folder).collect()
    assert {row[:2] for row in result} == samples.keys()
    for row in result:
        rates = samples[row.kind, row.n]
        std_error = np.std(rates, ddof=1) / np.sqrt(len(rates))
        bounds = np.clip(row.rate + std_error * np.array([-3, -1, 1, 3]), 0, 1) + [
            -1e-12,
            1e-12,
            -1e-12,
            1e-12,
        ]
        assert (row.customers, row.rate) == pytest.approx((len(rates), np.mean(rates)))
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]


def test_intervals_match_bootstrap_for_skewed_rates(spark):
    rng = np.random.default_rng(10)
    hits = rng.random((150, 20)) < rng.beta(0.15, 2, size=(150, 1))
    flags = [(c, b, 0 if hit else None, True) for (c, b), hit in np.ndenumerate(hits)]
    flags = create_df(
        spark, flags, "cust_id bigint, brand_id bigint, pos int, is_new boolean"
    )
    (row,) = list_quality.hit_rate_intervals(flags, [1]).collect()
    low, high = np.percentile(
        rng.choice(hits.mean(axis=1), (40_000, 150)).mean(axis=1), [2.5, 97.5]
    )
    assert (row.low, row.high) == pytest.approx((low, high), abs=0.015 * (high - low))
