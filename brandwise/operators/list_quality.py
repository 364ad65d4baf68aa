"""Diagnostics for published rankings: segmented hit rates, confidence intervals, coverage and drift from a model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asc_nulls_last,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    greatest,
    least,
    length,
    lit,
    log2,
    map_entries,
    row_number,
    size,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from brandwise.config import EvaluationRules
from brandwise.functions.numbers import clip_to_bounds, constant_array, total
from brandwise.model import FactorModel
from brandwise.operators.filters import is_train, is_valid, filter_by_brands
from brandwise.operators.measures import (
    explode_cutoffs,
    group_by_cutoff,
    hit_rates_by_customer,
    hit_share,
)
from brandwise.operators.placements import get_selected_positions
from brandwise.operators.scoring import rank_brands
from brandwise.operators.skew import lookup
from brandwise.sources.scratch import ScratchTable


def evaluation_coverage(
    placements: DataFrame, matrix: DataFrame, selected: DataFrame
) -> DataFrame:
    """Count validation rows by their outcome in the hit rate evaluation, as (outcome, purchases, customers).

    A row is excluded if its brand is ``not_selected``, or its customer has ``no_list`` or ``no_history``. Otherwise it
    is either ``listed`` or ``unlisted``; the latter counts as a miss at every cutoff.
    """
    outcome = (
        when(~col("has_list"), "no_list")
        .when(~col("has_history"), "no_history")
        .when(col("pos").isNull(), "unlisted")
        .otherwise("listed")
    )
    unselected = lookup(matrix.where(is_valid()), selected, "brand_id", "left_anti")
    return (
        placements.select("cust_id", outcome.alias("outcome"))
        .union(unselected.select("cust_id", lit("not_selected")))
        .groupBy("outcome")
        .agg(
            count("*").alias("purchases"), count_distinct("cust_id").alias("customers")
        )
    )


def hit_rates_by_brand(flags: DataFrame, n: int) -> DataFrame:
    """Count each brand's new and repeat buyers, and compute the share of each who had it in their top ``n``."""
    is_new, is_hit = col("is_new"), col("pos") < n
    return flags.groupBy("brand_id").agg(
        count_if(is_new).alias("new_buyers"),
        count_if(~is_new).alias("repeat_buyers"),
        hit_share(is_new, is_hit).alias("new_rate"),
        hit_share(~is_new, is_hit).alias("repeat_rate"),
    )


def hit_rates_by_activity(flags: DataFrame, matrix: DataFrame, n: int) -> DataFrame:
    """Compute mean hit rates at ``n`` by ``band``: a customer's training row count rounded down to a power of two."""
    band = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(count("*"))) - 1
    )
    bands = matrix.where(is_train()).groupBy("cust_id").agg(band.alias("band"))
    return (
        hit_rates_by_customer(flags, EvaluationRules(cutoffs=(n,)))
        .join(bands, "cust_id")
        .groupBy("band")
        .agg(
            count("*").alias("customers"),
            avg("new_rate").alias("new_rate"),
            avg("repeat_rate").alias("repeat_rate"),
        )
    )


def hit_rate_intervals(
    flags: DataFrame, cutoffs: Sequence[int], confidence: float = 0.95
) -> DataFrame:
    """Return new and repeat hit rates with bootstrap percentile intervals, as (kind, n, customers, rate, low, high).

    Instead of resampling, the percentiles of the bootstrap mean are approximated from the first three moments of the
    per-customer rates (the Cornish-Fisher expansion), which takes a single pass and is deterministic.
    """
    rates = (
        hit_rates_by_customer(flags, EvaluationRules(cutoffs=tuple(cutoffs)))
        .select("n", col("new_rate").alias("new"), col("repeat_rate").alias("repeat"))
        .unpivot("n", ["new", "repeat"], "kind", "rate")
        .where(col("rate").isNotNull())
    )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    sqrt_count = sqrt(count("*"))
    skew_correction = (
        coalesce(skewness("rate"), lit(0.0)) * (z * z - 1) / (6 * sqrt_count)
    )

    def get_bound(z_score: float) -> Column:
        return clip_to_bounds(
            avg("rate") + stddev_pop("rate") / sqrt_count * (z_score + skew_correction),
            0.0,
            1.0,
        )

    return rates.groupBy("kind", "n").agg(
        count("*").alias("customers"),
        avg("rate").alias("rate"),
        get_bound(-z).alias("low"),
        get_bound(z).alias("high"),
    )


def ranking_quality(placements: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute mean precision, MRR, MAP and NDCG at each cutoff, over the customers who have a ranking."""
    rank_window = Window.partitionBy("cust_id").orderBy(asc_nulls_last("pos"))
    numbered = placements.where("has_list").withColumn(
        "hit_number", row_number().over(rank_window)
    )
    n = col("n")
    hit_rank = when(col("pos") < col("n"), col("pos") + 1)
    max_hits = least(count("*"), n).cast("int")
    ideal_dcg = constant_array(
        accumulate(1 / math.log2(pos + 2) for pos in range(max(cutoffs))), "double"
    )
    metrics = {
        "precision_at_n": count(hit_rank) / n,
        "reciprocal_rank": 1 / F.min(hit_rank),
        "average_precision": F.sum(col("hit_number") / hit_rank) / max_hits,
        "ndcg": F.sum(1 / log2(hit_rank + 1)) / element_at(ideal_dcg, max_hits),
    }
    by_customer = (
        explode_cutoffs(numbered, cutoffs)
        .groupBy("cust_id", "n")
        .agg(
            *[
                coalesce(metric, lit(0.0)).alias(name)
                for name, metric in metrics.items()
            ]
        )
    )
    return group_by_cutoff(by_customer, cutoffs).agg(
        count("cust_id").alias("customers"),
        *[avg(name).alias(name) for name in metrics],
    )


def paired_recall(
    model_placements: DataFrame, saved_placements: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Run a paired comparison of model and saved recall at each cutoff, over the customers who have both rankings."""
    join_keys = ["cust_id", "brand_id"]
    variants = {"model": model_placements, "saved": saved_placements}
    model, saved = (
        df.where("has_list").select(*join_keys, col("pos").alias(name))
        for name, df in variants.items()
    )
    recalls = [
        hit_share(lit(True), col(name) < col("n")).alias(f"{name}_recall")
        for name in variants
    ]
    by_customer = (
        explode_cutoffs(model.join(saved, join_keys), cutoffs)
        .groupBy("cust_id", "n")
        .agg(*recalls)
    )
    recall_diff = col("model_recall") - col("saved_recall")
    return group_by_cutoff(by_customer, cutoffs).agg(
        count("cust_id").alias("customers"),
        avg("model_recall").alias("model_recall"),
        avg("saved_recall").alias("saved_recall"),
        count_if(recall_diff > 0).alias("wins"),
        count_if(recall_diff < 0).alias("losses"),
        try_divide(stddev_samp(recall_diff), sqrt(count("cust_id"))).alias("std_error"),
    )


def ranking_drift(
    model: FactorModel, rankings: DataFrame, selected: DataFrame
) -> DataFrame:
    """Measure drift between the model's and the published ranking of the selected brands, per customer with both."""

    def pair_positions(entry: Column) -> Column:
        return struct(
            entry["value"].alias("old"),
            (array_position("brands", entry["key"]) - 1).alias("new"),
        )

    def count_top_n_overlap(n: int) -> Column:
        return size(
            F.filter("moves", lambda pair: greatest(pair["old"], pair["new"]) < n)
        ).cast("bigint")

    customers = model.customers.join(
        get_selected_positions(rankings, selected), "cust_id"
    )
    position_pairs = F.filter(
        transform(map_entries("places"), pair_positions), lambda pair: pair["new"] >= 0
    )
    ranked = rank_brands(
        customers, model.for_brands(selected).brands, with_scores=False
    )
    rank_changes = ranked.select("cust_id", position_pairs.alias("moves"))
    total_shift = aggregate(
        "moves",
        lit(0).cast("bigint"),
        lambda acc, pair: acc + F.abs(pair["new"] - pair["old"]),
    )
    return rank_changes.select(
        "cust_id",
        size("moves").cast("bigint").alias("common_brands"),
        try_divide(total_shift, size("moves")).alias("mean_shift"),
        count_top_n_overlap(10).alias("top10_overlap"),
        (count_top_n_overlap(1) > 0).alias("same_first"),
    )


def brand_exposure(
    rankings: DataFrame, matrix: DataFrame, selected: DataFrame, n: int
) -> DataFrame:
    """Compare how often each selected brand appears in the top ``n`` with how often it is purchased."""
    impressions = rankings.where(col("pos") < n).select("brand_id", "pos")
    purchases = matrix.where(is_valid() & (col("txn") > 0)).select("brand_id", "txn")
    counts = (
        filter_by_brands(
            impressions.unionByName(purchases, allowMissingColumns=True), selected
        )
        .unionByName(selected, allowMissingColumns=True)
        .groupBy("brand_id")
        .agg(
            count("pos").alias("shown"),
            avg("pos").alias("mean_pos"),
            count("txn").alias("buyers"),
        )
    )
    scratch_table = ScratchTable(
        counts, "exposure", shown=F.sum("shown"), buyers=F.sum("buyers")
    )
    return scratch_table.rows.select(
        "*",
        try_divide("shown", lit(scratch_table.measured["shown"])).alias("shown_share"),
        try_divide("buyers", lit(scratch_table.measured["buyers"])).alias(
            "buyer_share"
        ),
    )


def catalogue_coverage(
    rankings: DataFrame, selected: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute the ranking ``entries``, distinct ``brands`` and ``coverage`` of the selected brands at each cutoff.

    ``effective_brands`` is the inverse Herfindahl index: the number of brands with equal exposure that would give the
    same concentration.
    """
    position_counts = (
        filter_by_brands(rankings.where(col("pos") < max(cutoffs)), selected)
        .groupBy("brand_id", "pos")
        .count()
    )
    within_cutoff = explode_cutoffs(position_counts, cutoffs).where(
        col("pos") < col("n")
    )
    impressions = within_cutoff.groupBy("n", "brand_id").agg(
        F.sum("count").alias("shown")
    )
    return group_by_cutoff(impressions, cutoffs).agg(
        total("shown").alias("entries"),
        count("brand_id").alias("brands"),
        try_divide(count("brand_id"), lit(selected.count())).alias("coverage"),
        (F.pow(F.sum("shown"), 2) / F.sum(F.pow("shown", 2))).alias("effective_brands"),
    )
