"""Compute scores and rankings from a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from brandwise.functions.vectors import dot
from brandwise.model import FactorModel
from brandwise.operators.catalogue import MatchParams, find_top_matches
from brandwise.operators.skew import lookup


def rank_brands(
    customers: DataFrame,
    brands: DataFrame,
    top: int | None = None,
    exclude: str | None = None,
    with_scores: bool = True,
    decimals: int | None = None,
) -> DataFrame:
    """Return (cust_id, brands, scores): each customer's brands by descending score, ties broken by lower brand_id.

    ``top`` limits the list length. ``exclude`` names an array column of brands to omit for that customer.
    Scores equal to ``decimals`` decimal places are treated as ties. Other columns of ``customers`` pass through.
    """
    items = brands.select(col("brand_id").alias("id"), "features")
    match_params = MatchParams(
        top=top, exclude=exclude, decimals=decimals, with_scores=with_scores
    )
    return find_top_matches(
        customers, "cust_id", items, match_params
    ).withColumnRenamed("matches", "brands")


def explode_ranked_lists(ranked_lists: DataFrame) -> DataFrame:
    """Explode ``brands`` and ``scores`` into one row per entry, with pos (zero-based), brand_id and score."""
    other_columns = [
        name for name in ranked_lists.columns if name not in ("brands", "scores")
    ]
    entries = ranked_lists.select(
        *other_columns, posexplode(arrays_zip("brands", "scores")).alias("pos", "entry")
    )
    return entries.select(
        *other_columns,
        "pos",
        col("entry.brands").alias("brand_id"),
        col("entry.scores").alias("score"),
    )


def entries_to_lists(rankings: DataFrame) -> DataFrame:
    """Aggregate (cust_id, brand_id, pos) rows into (cust_id, brands). Brands are unique per list."""
    entries = sort_array(collect_list(struct("pos", "brand_id")))
    return rankings.groupBy("cust_id").agg(entries["brand_id"].alias("brands"))


def score_pairs(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Add the ``score`` of each (cust_id, brand_id) row; null if either side has no vector."""
    joined = lookup(
        pairs,
        model.customers.withColumnRenamed("features", "_customer"),
        "cust_id",
        "left",
    )
    joined = lookup(
        joined, model.brands.withColumnRenamed("features", "_brand"), "brand_id", "left"
    )
    return joined.select(
        *pairs.columns, dot("_customer", "_brand", model.rank).alias("score")
    )
