"""Streaming jobs backfilled from the stored feeds. Each query returns its output table after the final micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from brandwise.config import ModelParams, PreparationRules
from brandwise.operators.encoding import union_by_side, combine_feeds, is_valid_row
from brandwise.operators.filters import is_train, filter_by_brands
from brandwise.operators.skew import broadcast_if_small
from brandwise.queries.inputs import QueryInputs
from brandwise.sources.outputs import Version
from brandwise.streaming import feeds, learning, offers
from brandwise.streaming.replay import replay_extract, replay_feeds
from brandwise.streaming.runner import StreamJob


def stream_ingest_feed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw feed files and count the loaded, header and rejected lines in each.

    Equivalent to ``brandwise ingest``. Use the result to reconcile against the supplier's line counts.

    Columns: feed, split, file_name, n_loaded, n_headers, n_rejected, txn
    """
    inputs = QueryInputs(spark, sf_dir)
    return feeds.summarize_ingested_files(
        replay_extract(inputs["feed_lines"], feeds.ingest_lines, inputs.output("live"))
    )


def stream_pair_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running transaction totals per party and brand.

    This maintains the purchase matrix incrementally by its natural keys, without reaggregating the feeds.

    Columns: party_id, brand, txn, n_rows, last_day
    """
    return feeds.PAIR_TOTALS.read(
        _replay_both_feeds(QueryInputs(spark, sf_dir), feeds.pair_totals)
    )


def stream_weekly_brand_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate brand volume by purchase week, counting rows that arrive over seven days late separately.

    On-time totals are final seven days after the week ends, and no late rows are dropped.

    Columns: week_start, brand, on_time_rows, on_time_txn, late_rows, late_txn
    """
    return feeds.WEEKLY_VOLUMES.read(
        _replay_both_feeds(QueryInputs(spark, sf_dir), feeds.weekly_volumes)
    )


def stream_drop_resent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the credit feed.

    Duplicates can arrive months later, so the deduplication state never expires.

    Columns: party_id, mcc, brand, txn, split, txn_day
    """

    def build_job(credit: DataFrame) -> StreamJob:
        return feeds.deduplicate_resent_rows(credit.where(is_valid_row()))

    return _replay(QueryInputs(spark, sf_dir), ["credit_txns"], build_job).read("rows")


def stream_customer_qualification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parties whose distinct brand count passes the customer threshold, with their qualification date.

    From that date, a party has enough purchase history to be folded into the model.

    Columns: party_id, n_brands, qualified_on
    """
    build_job = partial(
        feeds.customer_qualification, threshold=PreparationRules().customer_threshold
    )
    return feeds.get_qualified_parties(
        _replay_both_feeds(QueryInputs(spark, sf_dir), build_job)
    )


def stream_hit_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily hit rate of selected-brand purchases against each buyer's published top 10.

    A falling hit rate reveals stale rankings well before the next evaluation.

    Columns: txn_day, purchases, hits, hit_rate
    """
    inputs = QueryInputs(spark, sf_dir)
    build_job = partial(
        offers.hit_monitor,
        rankings=inputs["saved_rankings"],
        party_map=inputs["party_map"],
        selected_map=broadcast_if_small(
            filter_by_brands(inputs["brand_map"], inputs.selected)
        ),
    )
    return _replay_both_feeds(inputs, build_job).read("daily_hits")


def stream_refresh_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's top three open offers, excluding brands they purchased in the stream.

    Columns: cust_id, offers, n_bought
    """
    inputs = QueryInputs(spark, sf_dir)
    build_job = partial(
        offers.refresh_offers,
        rankings=inputs["saved_rankings"],
        party_map=inputs["party_map"],
        brand_map=inputs["brand_map"],
    )
    return offers.OPEN_OFFERS.read(_replay_both_feeds(inputs, build_job))


def stream_online_model_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all factor vectors after online updates, each with its streamed rating count (0 if unchanged).

    Updates use only training rows, so validation rows remain held out for evaluation.

    Columns: side, id, live_ratings, features
    """
    inputs = QueryInputs(spark, sf_dir)

    def build_job(transactions: DataFrame) -> StreamJob:
        id_maps = (inputs["party_map"], inputs["brand_map"])
        params = ModelParams(rank=inputs.model.rank)
        return learning.update_factors_online(
            transactions.where(is_train()), *id_maps, inputs.model, params
        )

    updates = _replay_both_feeds(inputs, build_job)
    model = learning.build_live_model(inputs.model, updates)
    rating_counts = union_by_side(
        learning.ONLINE_CUSTOMER_FACTORS.read(updates),
        learning.ONLINE_BRAND_FACTORS.read(updates),
    ).drop("features")
    factors = union_by_side(model.customers, model.brands).join(
        rating_counts, ["side", "id"], "left"
    )
    return factors.select(
        "side", "id", coalesce("n_ratings", lit(0)).alias("live_ratings"), "features"
    )


def _replay_both_feeds(
    inputs: QueryInputs, job_factory: Callable[[DataFrame], StreamJob]
) -> Version:
    def build_job(credit: DataFrame, debit: DataFrame) -> StreamJob:
        return job_factory(combine_feeds(credit, debit).where(is_valid_row()))

    return _replay(inputs, ["credit_txns", "debit_txns"], build_job)


def _replay(
    inputs: QueryInputs,
    table_names: Sequence[str],
    job_factory: Callable[..., StreamJob],
) -> Version:
    return replay_feeds(inputs, table_names, job_factory, inputs.output("live"))
