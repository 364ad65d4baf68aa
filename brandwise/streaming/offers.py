"""Jobs that match live purchases against published rankings. ``rows`` is a stream of valid, typed feed records.

Joins run inside each micro-batch rather than on the stream, so adaptive query execution can handle skewed parties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from brandwise.functions.numbers import total
from brandwise.operators.ordering import top_n_per_group
from brandwise.operators.scoring import entries_to_lists
from brandwise.operators.skew import (
    broadcast_if_small,
    lookup,
    lookup_totals,
    restricted,
)
from brandwise.sources.outputs import PendingVersion
from brandwise.sources.scratch import ScratchTable, materialize
from brandwise.streaming.keyed_table import KeyedTable
from brandwise.streaming.runner import StreamJob

OPEN_OFFERS = KeyedTable("open_offers", ("cust_id",))

_PAIR_KEY_COLUMNS = ["cust_id", "brand_id"]


def hit_monitor(
    rows: DataFrame,
    rankings: DataFrame,
    party_map: DataFrame,
    selected_map: DataFrame,
    n: int = 10,
) -> StreamJob:
    """Maintain ``daily_hits``: the number of purchases from the buyer's top ``n`` brands, per purchase date.

    Only parties with a ranked list and brands in ``selected_map`` (brand_id, brand) are counted.
    """
    top_brands = entries_to_lists(rankings.where(col("pos") < n)).join(
        party_map, "cust_id"
    )
    top_brands = materialize(top_brands.select("party_id", "brands"), "leading")

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        purchases = (
            lookup(batch_df, selected_map, "brand")
            .groupBy("party_id", "brand_id", "txn_day")
            .count()
        )
        hits = when(array_contains("brands", col("brand_id")), col("count")).alias(
            "hits"
        )
        counts = lookup(purchases, top_brands, "party_id").select(
            "txn_day", col("count").alias("purchases"), hits
        )
        if pending.previous:
            counts = counts.unionByName(
                pending.previous.read("daily_hits").drop("hit_rate")
            )
        daily_totals = counts.groupBy("txn_day").agg(
            total("purchases").alias("purchases"), total("hits").alias("hits")
        )
        pending.write(
            "daily_hits",
            daily_totals.withColumn("hit_rate", col("hits") / col("purchases")),
        )

    purchases = rows.where((col("txn") > 0) & col("txn_day").isNotNull())
    return StreamJob(purchases.select("party_id", "brand", "txn_day"), process_batch)


def refresh_offers(
    rows: DataFrame,
    rankings: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    count: int = 3,
) -> StreamJob:
    """Maintain :data:`OPEN_OFFERS`: the top ``count`` unpurchased brands in each customer's published ranking.

    Purchased entries are tracked in a separate ``used`` table. Each batch appends the newly purchased entries and
    recomputes offers for the affected customers only; the first batch computes offers for all customers.
    """
    ranked_brand_map = broadcast_if_small(
        brand_map.join(rankings.select("brand_id").distinct(), "brand_id")
    )

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        with ScratchTable(
            lookup(batch_df, ranked_brand_map, "brand")
            .select("party_id", "brand_id")
            .distinct(),
            "new",
        ) as pairs:
            buyers = broadcast_if_small(restricted(party_map, pairs.select("party_id")))
            buyer_rankings = lookup(rankings, buyers, "cust_id", "left_semi")
            purchased_pairs = _join_pairs(
                lookup(pairs, buyers, "party_id").select(*_PAIR_KEY_COLUMNS),
                buyer_rankings,
                "left_semi",
            )
            if pending.previous:
                previous_pairs = lookup(
                    pending.previous.read("used"), buyers, "cust_id", "left_semi"
                )
                purchased_pairs = _join_pairs(
                    purchased_pairs, previous_pairs, "left_anti"
                )
            affected_ids = pending.append("used", purchased_pairs).select("cust_id")
        entries = rankings
        used_pairs = pending.read("used")
        if pending.previous:
            entries = restricted(entries, affected_ids)
            used_pairs = restricted(used_pairs, affected_ids)
        OPEN_OFFERS.upsert(pending, _compute_open_offers(entries, used_pairs, count))

    return StreamJob(
        rows.where(col("txn") > 0).select("party_id", "brand"), process_batch
    )


def _join_pairs(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Force a sort-merge join. ID pairs compress to a byte or two, so the planner would broadcast millions of them."""
    return left.join(right.hint("merge"), _PAIR_KEY_COLUMNS, how)


def _compute_open_offers(
    rankings: DataFrame, used_pairs: DataFrame, count: int
) -> DataFrame:
    """Return (cust_id, offers, n_bought) for each customer with a ranking, excluding ``used_pairs`` from offers."""
    used_counts = used_pairs.groupBy("cust_id").agg(F.count("*").alias("n_used"))
    entries = lookup_totals(rankings, used_counts, "cust_id", "left")
    # Each used entry shifts the offers down the ranking by at most one position.
    candidates = entries.where(col("pos") < coalesce("n_used", lit(0)) + count)
    top_entries = top_n_per_group(
        _join_pairs(candidates, used_pairs, "left_anti"), ["cust_id"], ["pos"], count
    )
    offers = top_entries.select("cust_id", struct("pos", "brand_id").alias("offer"))
    return (
        offers.unionByName(used_pairs.select("cust_id"), allowMissingColumns=True)
        .groupBy("cust_id")
        .agg(
            sort_array(collect_list("offer"))["brand_id"].alias("offers"),
            count_if(col("offer").isNull()).alias("n_bought"),
        )
    )
