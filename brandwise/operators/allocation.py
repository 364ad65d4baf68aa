"""Allocate at most one offer per customer, subject to a per-brand capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from brandwise.functions.numbers import constant_array, floor_div
from brandwise.operators.ordering import add_row_numbers
from brandwise.session import GROUP_ROWS
from brandwise.sources.scratch import materialize


def allocate_offers(candidates: DataFrame, capacity: int) -> DataFrame:
    """Return the (cust_id, brand_id, score, ...) candidates that a greedy allocation would accept.

    Assumes a few candidates per customer. The greedy algorithm ranks pairs by descending score, then ascending
    cust_id and brand_id, and accepts a pair if the customer has no offer yet and the brand has capacity left.
    Deferred acceptance (Gale and Shapley, 1962) computes the same allocation in parallel: each customer requests
    their best candidate whose rank (``turn``) precedes the brand's cutoff, and each oversubscribed brand sets its
    cutoff to the rank of the first request over capacity.

    Each iteration finalizes at least one brand's cutoff, and at most customers / capacity brands can be full.
    This bounds both the number of iterations and the number of cutoffs collected to the driver.
    """
    ranked = add_row_numbers(
        materialize(candidates, "candidates"),
        [desc("score"), "cust_id", "brand_id"],
        "turn",
    )
    offer = struct("turn", *[name for name in candidates.columns if name != "cust_id"])
    prefs = materialize(
        ranked.groupBy("cust_id").agg(sort_array(collect_list(offer)).alias("wishes")),
        "wishes",
    )
    cutoffs: dict[int, int] = {}
    while True:
        requests = _best_available_candidates(prefs, cutoffs)
        new_cutoffs = _find_capacity_cutoffs(requests, capacity)
        if not new_cutoffs:
            return requests.select(*candidates.columns)
        cutoffs |= new_cutoffs


def _best_available_candidates(prefs: DataFrame, cutoffs: dict[int, int]) -> DataFrame:
    brand_ids = constant_array(cutoffs.keys(), "bigint")
    cutoff_ranks = constant_array(cutoffs.values(), "bigint")
    cutoff_map = map_from_arrays(brand_ids, cutoff_ranks)
    available = F.filter(
        "wishes",
        lambda offer: coalesce(
            offer["turn"] < try_element_at(cutoff_map, offer["brand_id"]), lit(True)
        ),
    )
    return prefs.select("cust_id", inline(F.slice(available, 1, 1)))


def _find_capacity_cutoffs(requests: DataFrame, capacity: int) -> dict[int, int]:
    """Map each oversubscribed brand to the global rank of its request number ``capacity + 1``.

    Request counts per rank range locate the bucket containing the cutoff, so only that bucket needs sorting.
    """
    rank_bucket = floor_div(col("turn"), GROUP_ROWS.of(requests.sparkSession))
    bucketed = requests.select("brand_id", rank_bucket.alias("stretch"), "turn")
    preceding_count = F.sum("count").over(
        Window.partitionBy("brand_id").orderBy("stretch")
    ) - col("count")
    cutoff_buckets = (
        bucketed.groupBy("brand_id", "stretch")
        .count()
        .withColumn("room", capacity - preceding_count)
        .where(col("room").between(0, col("count") - 1))
    )
    rank_in_bucket = row_number().over(Window.partitionBy("brand_id").orderBy("turn"))
    # Safe to broadcast: one row per oversubscribed brand.
    ranked = bucketed.join(
        broadcast(cutoff_buckets), ["brand_id", "stretch"]
    ).withColumn("place", rank_in_bucket)
    return dict(
        ranked.where(col("place") == col("room") + 1)
        .select("brand_id", "turn")
        .collect()
    )
