"""Reports on the typed feeds. ``rows`` are usable feed rows: (feed, split, party_id, brand, txn, txn_day, ...).

Each report first sums rows up per party and brand, which spreads even the hottest party or brand over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    asc,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from brandwise.config import FEEDS
from brandwise.functions.numbers import constant_array, is_finite, total
from brandwise.operators.encoding import earns_ids
from brandwise.operators.filters import is_train
from brandwise.operators.ordering import add_cumulative_shares, top_n_per_group
from brandwise.operators.skew import broadcast_if_small, lookup, lookup_totals
from brandwise.session import GROUP_ROWS
from brandwise.sources.scratch import ScratchTable, materialize

# Approximate number of sorts and hash tables a purchase passes through before the backtest ranks it once per month.
_STEPS_BEFORE_RANKING = 4
# Target work per backtest task, as a multiple of the threshold above which a party is considered skewed.
_TASK_WORK_PER_GROUP_ROW = 2


def filter_dated_purchases(feed_df: DataFrame) -> DataFrame:
    """Keep rows with a positive transaction count and a purchase date, and add that date's ``month_start``."""
    dated_df = feed_df.where((col("txn") > 0) & col("txn_day").isNotNull())
    return dated_df.withColumn("month_start", trunc("txn_day", "month"))


def encoding_losses(feed_df: DataFrame) -> DataFrame:
    """Summarise, per feed and split, the rows that encoding keeps or drops for a missing party id, brand id or both."""
    pairs = feed_df.groupBy("feed", "split", "party_id", "brand")
    pairs = flagged_pairs = materialize(
        pairs.agg(count("*").alias("n_rows"), F.sum("txn").alias("txn")), "pairs"
    )
    for join_key, flag_col in (("brand", "brand_known"), ("party_id", "party_known")):
        known_keys = (
            pairs.where(earns_ids())
            .select(join_key)
            .distinct()
            .withColumn(flag_col, lit(True))
        )
        flagged_pairs = lookup_totals(flagged_pairs, known_keys, join_key, "left")
    outcome = (
        when(col("party_known") & col("brand_known"), "kept")
        .when(col("brand_known"), "party_unknown")
        .when(col("party_known"), "brand_unknown")
        .otherwise("both_unknown")
    )
    return flagged_pairs.groupBy("feed", "split", outcome.alias("outcome")).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("party_id").alias("parties"),
        count_distinct("brand").alias("brands"),
        F.sum("txn").alias("txn"),
    )


def feed_overlap(feed_df: DataFrame) -> DataFrame:
    """Return each brand's volume per feed and the number of parties that appear in only one feed or in both."""
    pairs = feed_df.groupBy("brand", "party_id").agg(
        *[F.sum(when(col("feed") == feed, col("txn"))).alias(feed) for feed in FEEDS]
    )
    in_credit, in_debit = (col(feed).isNotNull() for feed in FEEDS)
    return pairs.groupBy("brand").agg(
        *[total(feed).alias(f"{feed}_txn") for feed in FEEDS],
        count_if(~in_debit).alias("credit_only_parties"),
        count_if(~in_credit).alias("debit_only_parties"),
        count_if(in_credit & in_debit).alias("shared_parties"),
    )


def delivery_delays(feed_df: DataFrame, wait_days: Sequence[int]) -> DataFrame:
    """Count arrived and missing rows per feed at each of the given ``wait_days`` after the purchase date."""
    delay = datediff(col("received_at").cast("date"), "txn_day")
    delay_counts = (
        feed_df.where(col("txn_day").isNotNull())
        .groupBy("feed", delay.alias("delay"))
        .count()
    )
    arrived_count = total(when(col("delay") <= col("wait_days"), col("count")))
    return (
        delay_counts.withColumn("wait_days", explode(constant_array(wait_days, "int")))
        .groupBy("feed", "wait_days")
        .agg(
            arrived_count.alias("arrived_rows"),
            (F.sum("count") - arrived_count).alias("missing_rows"),
            (arrived_count / F.sum("count")).alias("arrived_share"),
        )
    )


def long_tail(feed_df: DataFrame) -> DataFrame:
    """Rank all merchant names by positive training volume, returning (brand, txn, parties, place, cumulative_share)."""
    purchases = feed_df.where(is_train() & (col("txn") > 0))
    brands = purchases.groupBy("brand").agg(
        F.sum("txn").alias("txn"), count_distinct("party_id").alias("parties")
    )
    return add_cumulative_shares(brands, [desc("txn"), "brand"], "txn")


def category_affinity(credit_df: DataFrame) -> DataFrame:
    """Return (party_id, mcc, txn, share, lift): training volume per party and category, with lift over all parties."""
    is_usable = (
        col("party_id").isNotNull()
        & col("mcc").isNotNull()
        & (col("txn") > 0)
        & is_finite(col("txn"))
    )
    volumes = (
        credit_df.where(is_train() & is_usable)
        .groupBy("party_id", "mcc")
        .agg(F.sum("txn").alias("txn"))
    )
    scratch = ScratchTable(volumes, "categories", txn=total("txn"))
    volumes = scratch.rows
    for key in ("mcc", "party_id"):
        volumes = lookup_totals(
            volumes,
            scratch.rows.groupBy(key).agg(F.sum("txn").alias(f"{key}_txn")),
            key,
        )
    share = col("txn") / col("party_id_txn")
    lift = try_divide(share, col("mcc_txn") / scratch.measured["txn"])
    return volumes.select(
        "party_id", "mcc", "txn", share.alias("share"), lift.alias("lift")
    )


def new_and_repeat_buyers(feed_df: DataFrame) -> DataFrame:
    """Count first-time and repeat buyers per brand and month."""
    pairs = (
        filter_dated_purchases(feed_df)
        .groupBy("brand", "party_id")
        .agg(collect_set("month_start").alias("months"))
    )
    buyer_months = pairs.select(
        "brand", posexplode(sort_array("months")).alias("earlier_months", "month_start")
    )
    is_first_month = col("earlier_months") == 0
    return buyer_months.groupBy("brand", "month_start").agg(
        count_if(is_first_month).alias("new_buyers"),
        count_if(~is_first_month).alias("repeat_buyers"),
    )


def history_backtest(feed_df: DataFrame, top: int = 10) -> DataFrame:
    """Return (month_start, parties, hit_rate) for recommending each party their ``top`` most purchased brands to date.

    A row counts as history only from the first month that begins after both its purchase and its arrival, so
    late-arriving data cannot leak into the recommendations. All months are evaluated in one job.

    A non-skewed party's rows are shuffled once, to the task that evaluates all their months. Skewed parties, whose
    estimated work exceeds ``groupRows``, are distributed across tasks by brand.
    """
    spark = feed_df.sparkSession
    last_event_date = greatest("txn_day", col("received_at").cast("date"))
    known_month = trunc(last_event_date, "month").alias("known_in")
    purchases = filter_dated_purchases(feed_df).select(
        "party_id", "brand", "month_start", known_month, "txn"
    )
    months = collect_set("month_start")
    work = count("*") * (_STEPS_BEFORE_RANKING + size(months))
    parties = materialize(
        purchases.groupBy("party_id").agg(months.alias("months"), work.alias("work")),
        "parties",
    )

    skew_threshold = GROUP_ROWS.of(spark)
    is_skewed = col("work") > skew_threshold
    non_skewed_work, n_skewed = parties.agg(
        total(when(~is_skewed, col("work"))), count_if(is_skewed)
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(non_skewed_work / (_TASK_WORK_PER_GROUP_ROW * skew_threshold)),
    )
    skewed_ids = (
        broadcast_if_small(parties.where(is_skewed).select("party_id"))
        if n_skewed
        else None
    )

    non_skewed_df = (
        purchases
        if skewed_ids is None
        else lookup(purchases, skewed_ids, "party_id", "left_anti")
    )
    hit_rates = _list_hit_rates(
        _build_histories_single_shuffle(non_skewed_df, parties, n_partitions), top
    )
    if skewed_ids is not None:
        hit_rates = hit_rates.union(
            _list_hit_rates(
                _build_histories_skew_safe(
                    lookup(purchases, skewed_ids, "party_id", "left_semi")
                ),
                top,
            )
        )
    return hit_rates.groupBy("month_start").agg(
        count("*").alias("parties"), avg("rate").alias("hit_rate")
    )


def _build_histories_single_shuffle(
    purchases: DataFrame, parties: DataFrame, n_partitions: int
) -> DataFrame:
    """Build :func:`_history_as_of_month` rows with each month's ``brands_bought``, shuffling purchases once by party."""
    timelines = lookup(
        _build_purchase_timelines(purchases.repartition(n_partitions, "party_id")),
        parties,
        "party_id",
    )
    histories = _history_as_of_month(
        timelines.withColumn("month_start", explode("months"))
    ).where(col("known") | col("hit"))
    return histories.withColumn("brands_bought", _monthly_hit_count())


def _build_histories_skew_safe(purchases: DataFrame) -> DataFrame:
    """Like :func:`_build_histories_single_shuffle`, but use several shuffles so no task needs all of a party's rows."""
    timelines = materialize(_build_purchase_timelines(purchases), "timelines")
    active_months = timelines.select(
        "party_id", explode("bought_in").alias("month_start")
    ).groupBy("party_id", "month_start")
    active_months = materialize(
        active_months.agg(count("*").alias("brands_bought")), "months"
    )
    return _history_as_of_month(lookup(timelines, active_months, "party_id"))


def _build_purchase_timelines(purchases: DataFrame) -> DataFrame:
    """(party_id, brand, bought_in, arrivals): a pair's months of purchase, and its volume by when it became known."""
    monthly_volumes = purchases.groupBy(
        "party_id", "brand", "month_start", "known_in"
    ).agg(F.sum("txn").alias("txn"))
    return monthly_volumes.groupBy("party_id", "brand").agg(
        collect_set("month_start").alias("bought_in"),
        sort_array(collect_list(struct("known_in", "txn"))).alias("arrivals"),
    )


def _history_as_of_month(timelines: DataFrame) -> DataFrame:
    """Add ``known`` (brand seen before ``month_start``), ``txn`` (volume by then) and ``hit`` (bought that month)."""
    month = col("month_start")
    prior_arrivals = F.filter("arrivals", lambda arrival: arrival["known_in"] < month)
    history_columns = {
        "known": col("arrivals")[0]["known_in"] < month,
        "txn": aggregate(
            prior_arrivals, lit(0.0), lambda acc, arrival: acc + arrival["txn"]
        ),
        "hit": array_contains("bought_in", month),
    }
    return timelines.withColumns(history_columns)


def _list_hit_rates(histories: DataFrame, top: int) -> DataFrame:
    """Return the fraction (``rate``) of purchased brands that were recommended, per party and month with history."""
    recommendations = top_n_per_group(
        histories.where("known"), ["party_id", "month_start"], _ranking_order(), top
    )
    hit_rates = recommendations.withColumn(
        "rate", _monthly_hit_count() / col("brands_bought")
    )
    return hit_rates.where(col("pos") == 0).select("party_id", "month_start", "rate")


def _monthly_hit_count() -> Column:
    """Count hits per party and month. The window reuses the ranking's sort and needs no hash table."""
    window = Window.partitionBy("party_id", "month_start").orderBy(*_ranking_order())
    return count_if("hit").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _ranking_order() -> list[Column]:
    return [desc("txn"), asc("brand")]
