"""Scorecard metrics computed from placements: mean normalised rank, the purchase history benchmark and hit rates.

Metrics are macro-averaged (per customer first, then across customers) so that heavy buyers do not dominate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from brandwise.config import EvaluationRules
from brandwise.functions.numbers import constant_array
from brandwise.operators.filters import is_train, filter_by_brands
from brandwise.operators.placements import (
    locate_in_rankings,
    rank_purchases,
    get_selected_purchases,
)
from brandwise.session import run_concurrently
from brandwise.sources.scratch import materialize


def normalised_rank(pos: Column | str, n_selected: int) -> Column:
    """Aggregate to the mean position divided by the number of selected brands. Lower is better; random is about 0.5."""
    return try_divide(avg(pos), lit(n_selected))


def benchmark_position(pos: Column | str, n_selected: int) -> Column:
    """Return a brand's position in the customer's history, defaulting to ``n_selected / 2`` if never purchased."""
    return coalesce(pos, lit(n_selected / 2))


def model_ranks(placements: DataFrame, n_selected: int) -> DataFrame:
    """Return (cust_id, model_rank). Purchases missing from the ranking are excluded from the mean."""
    return placements.groupBy("cust_id").agg(
        normalised_rank("pos", n_selected).alias("model_rank")
    )


def both_ranks(placements: DataFrame, n_selected: int) -> DataFrame:
    """Return (cust_id, n_valid, n_unscored, model_rank, benchmark_rank) from model and history placements.

    The benchmark ranks by the customer's purchase history alone, and is null for customers with no history.
    """
    benchmark_pos = when(
        col("any_brand"), benchmark_position("history_pos", n_selected)
    )
    return placements.groupBy("cust_id").agg(
        count("*").alias("n_valid"),
        count_if(col("pos").isNull()).alias("n_unscored"),
        normalised_rank("pos", n_selected).alias("model_rank"),
        normalised_rank(benchmark_pos, n_selected).alias("benchmark_rank"),
    )


def benchmark_variants(matrix: DataFrame, selected: DataFrame) -> DataFrame:
    """Compute the mean benchmark rank for each history sort direction and brand scope (all or selected)."""
    train = matrix.where(is_train())
    n_selected = selected.count()
    with_history = get_selected_purchases(matrix, selected).join(
        train.select("cust_id").distinct(), "cust_id"
    )
    purchases = materialize(with_history, "purchases")

    def evaluate_variant(direction: str, scope: str) -> DataFrame:
        history = rank_purchases(
            train if scope == "all" else filter_by_brands(train, selected),
            direction == "desc",
        )
        rank = normalised_rank(benchmark_position("pos", n_selected), n_selected)
        ranks = (
            locate_in_rankings(purchases, history, selected)
            .groupBy("cust_id")
            .agg(rank.alias("benchmark_rank"))
        )
        return ranks.agg(
            lit(direction).alias("direction"),
            lit(scope).alias("brand_scope"),
            avg("benchmark_rank").alias("benchmark_rank"),
            count("*").alias("customers"),
        )

    variants = [
        partial(evaluate_variant, direction, scope)
        for direction in ("asc", "desc")
        for scope in ("all", "selected")
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(matrix.sparkSession, *variants)
    )


def hit_flags(placements: DataFrame) -> DataFrame:
    """Return (cust_id, brand_id, pos, is_new) for customers eligible for hit rates: those with a list and a history."""
    return placements.where(col("has_list") & col("has_history")).select(
        "cust_id", "brand_id", "pos", "is_new"
    )


def explode_cutoffs(df: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Replicate each row once per cutoff ``n``, so that all cutoffs are evaluated in a single pass."""
    return df.withColumn("n", explode(constant_array(cutoffs, "int")))


def group_by_cutoff(df: DataFrame, cutoffs: Sequence[int]) -> GroupedData:
    """Group by ``n``, padding each group with a null row so that cutoffs with no customers are still reported."""
    padding = explode_cutoffs(df.sparkSession.range(0, 1, 1, 1), cutoffs).select("n")
    return df.unionByName(padding, allowMissingColumns=True).groupBy("n")


def hit_share(condition: Column, is_hit: Column) -> Column:
    """Aggregate to the hit rate among rows matching ``condition``, or null if no rows match."""
    return try_divide(count_if(condition & is_hit), count_if(condition))


def hit_rates_by_customer(flags: DataFrame, rules: EvaluationRules) -> DataFrame:
    """Return (cust_id, n, n_new, n_repeat, new_rate, repeat_rate, all_rate); a rate with no eligible purchases is null.

    Hits at all cutoffs are counted in one aggregation, so each customer is shuffled once rather than once per cutoff.
    """
    hit_counts = [
        expr(
            f"struct({n} AS n, count_if(pos < {n}) AS hits, count_if(pos < {n} AND is_new) AS new_hits)"
        )
        for n in rules.cutoffs
    ]
    counts = flags.groupBy("cust_id").agg(
        count_if("is_new").alias("n_new"),
        count_if(~col("is_new")).alias("n_repeat"),
        array(*hit_counts).alias("at"),
    )
    has_all_rate = col("n_repeat") > 0 if rules.all_rate_needs_repeat else lit(True)
    return counts.select("cust_id", "n_new", "n_repeat", inline("at")).select(
        "cust_id",
        "n",
        "n_new",
        "n_repeat",
        try_divide("new_hits", "n_new").alias("new_rate"),
        try_divide(col("hits") - col("new_hits"), "n_repeat").alias("repeat_rate"),
        when(has_all_rate, col("hits") / (col("n_new") + col("n_repeat"))).alias(
            "all_rate"
        ),
    )


def hit_rates(flags: DataFrame, rules: EvaluationRules) -> DataFrame:
    """Compute the mean new, repeat and overall hit rates at each cutoff ``n``, with the customer count for each."""
    kinds = ("new", "repeat", "all")
    return group_by_cutoff(hit_rates_by_customer(flags, rules), rules.cutoffs).agg(
        *[avg(f"{kind}_rate").alias(f"{kind}_rate") for kind in kinds],
        *[count(f"{kind}_rate").alias(f"{kind}_customers") for kind in kinds],
    )


def scorecard(ranks: DataFrame, rates: DataFrame) -> DataFrame:
    """Combine per-customer ranks and :func:`hit_rates` into (metric, n, metric_value, customers); ranks use n = 0."""

    def build_metric(
        metric: str, n: Column, value: Column, n_customers: Column
    ) -> Column:
        return struct(
            lit(metric).alias("metric"),
            n.alias("n"),
            value.alias("metric_value"),
            n_customers.alias("customers"),
        )

    rank_metrics = [
        build_metric(name, lit(0), avg(name), count(name))
        for name in ("model_rank", "benchmark_rank")
    ]
    rate_metrics = [
        build_metric(
            f"{kind}_rate", col("n"), col(f"{kind}_rate"), col(f"{kind}_customers")
        )
        for kind in ("new", "repeat", "all")
    ]
    metrics = ranks.agg(array(*rank_metrics).alias("lines")).union(
        rates.select(array(*rate_metrics))
    )
    return metrics.select(inline("lines"))
