"""Find the position of each validation purchase of a selected brand in the customer's ranking.

All ranking metrics are computed from these *placements*, regardless of how the ranking was produced:

    cust_id, brand_id   the purchase key
    pos                 zero-based position; null if the brand is not in the ranking
    is_new              the customer has no training row for this brand
    has_history         the customer has a training row for at least one selected brand
    has_list            the customer has a ranking

Both sides are first filtered to the selected brands and aggregated to one row per customer. Row size is
therefore bounded by the allow-list, and highly active customers do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    asc,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    map_keys,
    nullif,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from brandwise.functions.numbers import total
from brandwise.model import FactorModel
from brandwise.operators.filters import (
    is_train,
    is_valid,
    mark_selected,
    filter_by_brands,
)
from brandwise.operators.ordering import add_row_numbers, add_group_positions
from brandwise.operators.scoring import rank_brands
from brandwise.operators.skew import lookup, restricted


def get_selected_purchases(matrix: DataFrame, selected: DataFrame) -> DataFrame:
    """Return (cust_id, history, bought): the selected brands in each customer's training and validation rows."""
    return (
        filter_by_brands(matrix, selected)
        .groupBy("cust_id")
        .agg(
            collect_list(when(is_train(), col("brand_id"))).alias("history"),
            collect_list(when(is_valid(), col("brand_id"))).alias("bought"),
        )
    )


def get_selected_positions(rankings: DataFrame, selected: DataFrame) -> DataFrame:
    """Aggregate (cust_id, brand_id, pos) rows into (cust_id, places), mapping each selected brand_id to its pos."""
    entries = collect_list(when(col("allow_listed"), struct("brand_id", "pos")))
    return (
        _filter_selected_or_first(rankings, selected)
        .groupBy("cust_id")
        .agg(map_from_entries(entries).alias("places"))
    )


def locate_in_rankings(
    purchases: DataFrame, rankings: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return placements for rankings given as (cust_id, brand_id, pos) rows."""
    joined = _filter_buyers(purchases).join(
        get_selected_positions(rankings, selected), "cust_id", "left"
    )
    return _build_placements(
        joined, try_element_at("places", "brand_id"), col("places").isNotNull()
    )


def locate_in_lists(purchases: DataFrame, ranked_lists: DataFrame) -> DataFrame:
    """Return placements for rankings given as (cust_id, brands) rows."""
    joined = _filter_buyers(purchases).join(
        ranked_lists.select("cust_id", "brands").hint("merge"), "cust_id", "left"
    )
    return _build_placements(joined, position_in_list(), col("brands").isNotNull())


def locate_in_lists_and_history(
    ranked_purchases: DataFrame, ranked_lists: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return placements in both the (cust_id, brands) lists and the customer's own training purchases.

    ``ranked_purchases`` is the output of :func:`rank_purchases` for both splits. Adds ``history_pos`` (null if the
    brand is new to the customer) and ``any_brand`` (whether the customer has a training row for any brand).
    """
    in_history = is_train() & col("allow_listed")
    purchases = (
        _filter_selected_or_first(ranked_purchases, selected)
        .groupBy("cust_id")
        .agg(
            map_from_entries(
                collect_list(when(in_history, struct("brand_id", "pos")))
            ).alias("places"),
            collect_list(when(is_valid() & col("allow_listed"), col("brand_id"))).alias(
                "bought"
            ),
            bool_or(is_train()).alias("any_brand"),
        )
    )
    buyer_lists = restricted(
        ranked_lists, ranked_purchases.where(is_valid()).select("cust_id")
    )
    # Force a sort-merge join: the lists compress so well that the planner would underestimate and broadcast them.
    joined = _filter_buyers(purchases).join(
        buyer_lists.hint("merge"), "cust_id", "left"
    )
    return _build_placements(
        joined.withColumn("history", map_keys("places")),
        position_in_list(),
        col("brands").isNotNull(),
        try_element_at("places", "brand_id").alias("history_pos"),
        col("any_brand"),
    )


def locate_in_model_ranking(purchases: DataFrame, model: FactorModel) -> DataFrame:
    """Return placements for the model's customers in its full brand ranking, without storing or shuffling lists."""
    ranked = rank_brands(
        model.customers.join(_filter_buyers(purchases), "cust_id"),
        model.brands,
        with_scores=False,
    )
    return _build_placements(ranked, position_in_list(), lit(True))


def locate_in_global_ranking(purchases: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return placements for a single (brand_id, pos) ranking shared by all customers."""
    return lookup(
        _build_placements(purchases, lit(None), lit(True)).drop("pos"),
        ranking,
        "brand_id",
        "left",
    )


def position_in_list() -> Column:
    """Return the zero-based position of ``brand_id`` in ``brands``, or null if it is absent."""
    return nullif(array_position("brands", col("brand_id")), lit(0)).cast("int") - 1


def compute_selected_volumes(matrix: DataFrame, selected: DataFrame) -> DataFrame:
    """Return (brand_id, txn): the training volume of each selected brand, or 0 if it has no rows."""
    volumes = filter_by_brands(matrix.where(is_train()), selected).unionByName(
        selected, allowMissingColumns=True
    )
    return volumes.groupBy("brand_id").agg(total("txn").alias("txn"))


def best_sellers(matrix: DataFrame, selected: DataFrame) -> DataFrame:
    """Return (brand_id, pos): all selected brands ranked by training volume, with ties broken by lower brand_id."""
    return add_row_numbers(
        compute_selected_volumes(matrix, selected), [desc("txn"), "brand_id"], "pos"
    ).drop("txn")


def filter_purchase_list_rows(matrix: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep the rows used in purchase lists: all training rows, plus validation rows for the selected brands."""
    return matrix.where(is_train()).unionByName(
        filter_by_brands(matrix.where(is_valid()), selected)
    )


def rank_purchases(df: DataFrame, descending: bool = False) -> DataFrame:
    """Rank each customer's brands by purchase volume, ascending by default, with ties broken by lower brand_id.

    Returns (split, cust_id, brand_id, pos).
    """
    sort_order = [desc("txn") if descending else asc("txn"), "brand_id"]
    return add_group_positions(df, ["split", "cust_id"], sort_order, "pos").drop("txn")


def purchase_lists(df: DataFrame) -> DataFrame:
    """Return (split, cust_id, brands) for export, in :func:`rank_purchases` order. Brands are unique per list."""
    entries = sort_array(collect_list(struct("txn", "brand_id")))
    return df.groupBy("split", "cust_id").agg(entries["brand_id"].alias("brands"))


def _filter_selected_or_first(entries: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep entries for selected brands, flagged ``allow_listed``, and each list's first entry so no list is lost."""
    return mark_selected(entries, selected).where(
        col("allow_listed") | (col("pos") == 0)
    )


def _filter_buyers(purchases: DataFrame) -> DataFrame:
    return purchases.where(size("bought") > 0)


def _build_placements(
    customers: DataFrame, pos: Column, has_list: Column, *extra_columns: Column
) -> DataFrame:
    return customers.withColumn("brand_id", explode("bought")).select(
        "cust_id",
        "brand_id",
        pos.alias("pos"),
        (~array_contains("history", col("brand_id"))).alias("is_new"),
        (size("history") > 0).alias("has_history"),
        has_list.alias("has_list"),
        *extra_columns,
    )
