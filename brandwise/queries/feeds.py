"""Reports and approximate statistics on the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandwise.operators import feed_reports, merchant_names, sketches
from brandwise.queries.inputs import QueryInputs
from brandwise.sources.allow_list import parse_allow_list


def encoding_loss_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each feed is dropped because only names in the credit training rows get ids.

    If the loss is too high, set ``PreparationRules.id_feeds`` to assign ids to debit names as well.

    Columns: feed, split, outcome, n_rows, parties, brands, txn
    """
    return feed_reports.encoding_losses(QueryInputs(spark, sf_dir).usable_rows)


def feed_overlap_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each brand's volume per feed and its buyer overlap between the feeds.

    Columns: brand, credit_txn, debit_txn, credit_only_parties, debit_only_parties, shared_parties
    """
    return feed_reports.feed_overlap(QueryInputs(spark, sf_dir).usable_rows)


def delivery_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the share of each feed's rows that arrive within a given number of days of the purchase.

    Use it to decide how long after a period ends a training run or daily report should wait for late-arriving data.

    Columns: feed, wait_days, arrived_rows, missing_rows, arrived_share
    """
    return feed_reports.delivery_delays(
        QueryInputs(spark, sf_dir).usable_rows, (0, 1, 2, 3, 7, 14, 30, 60, 90)
    )


def brand_long_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all merchant names by training volume, with their cumulative share of transactions.

    Columns: brand, txn, parties, place, cumulative_share
    """
    return feed_reports.long_tail(QueryInputs(spark, sf_dir).usable_rows)


def category_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each credit card holder's merchant category mix with that of the whole population.

    A lift of 2 means that the category's share of the holder's purchases is twice its share of all purchases.

    Columns: party_id, mcc, txn, share, lift
    """
    return feed_reports.category_affinity(QueryInputs(spark, sf_dir)["credit_txns"])


def monthly_new_and_repeat_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each brand's first-time and returning buyers per purchase month.

    Columns: brand, month_start, new_buyers, repeat_buyers
    """
    return feed_reports.new_and_repeat_buyers(QueryInputs(spark, sf_dir).usable_rows)


def rolling_monthly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest the monthly hit rate of recommending each party's ten most purchased brands.

    Recommendations use only data received before the month began. A single validation period gives one estimate;
    this shows how much the metric varies over the year.

    Columns: month_start, parties, hit_rate
    """
    return feed_reports.history_backtest(QueryInputs(spark, sf_dir).usable_rows, top=10)


def brand_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find merchant names that differ only in case, spacing or Unicode normalization but would get separate ids.

    Columns: brand, main_brand, n_rows, n_spellings
    """
    return merchant_names.find_spelling_variants(QueryInputs(spark, sf_dir).feed_rows)


def match_merchant_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match feed merchant names and allow-list entries to known brands, reporting the match method.

    Columns: source, name, n_rows, method, ambiguous, brand_id, brand
    """
    return _match_feed_names(QueryInputs(spark, sf_dir))


def match_typed_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match manually entered names from paper slips and the draft allow-list to known brands.

    Manual entry is more error-prone than card terminals, so an edit distance of up to three is allowed, depending on
    the length of the name.

    Columns: source, name, n_rows, method, ambiguous, brand_id, brand
    """
    inputs = QueryInputs(spark, sf_dir)
    names = merchant_names.get_names_to_match(
        inputs["keyed_txns"], inputs["draft_allow_list"]
    )
    return merchant_names.match_names(names, inputs["brand_map"], typed_by_hand=True)


def matched_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate transactions per known brand, including purchases recorded under its name variants.

    ``recovered_txn`` is the volume that exact name matching would have dropped.

    Columns: split, party_id, brand_id, txn, recovered_txn
    """
    inputs = QueryInputs(spark, sf_dir)
    return merchant_names.aggregate_by_matched_brand(
        inputs.usable_rows, _match_feed_names(inputs)
    )


def approx_brand_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct parties each brand reaches, per month and overall.

    Columns: brand, span, reach
    """
    return sketches.estimate_brand_reach(QueryInputs(spark, sf_dir).usable_rows)


def approx_threshold_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of brand volume, brands per party and pair counts for threshold tuning.

    Columns: measure, pct, estimate
    """
    return sketches.estimate_threshold_quantiles(QueryInputs(spark, sf_dir).usable_rows)


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of allow-listed brands.

    Brands with few buyers in common gain the most from a joint campaign.

    Columns: brand_a, brand_b, combined, shared
    """
    inputs = QueryInputs(spark, sf_dir)
    return sketches.estimate_audience_overlap(
        inputs.usable_rows, parse_allow_list(inputs["allow_list"])
    )


def _match_feed_names(inputs: QueryInputs) -> DataFrame:
    names = merchant_names.get_names_to_match(inputs.feed_rows, inputs["allow_list"])
    return merchant_names.match_names(names, inputs["brand_map"])
