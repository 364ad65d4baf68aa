"""Build customer offers from brand rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, posexplode, struct, when

from brandwise.functions.numbers import constant_array, rounded_sort_key
from brandwise.functions.vectors import dot, is_nonzero, norm
from brandwise.model import FactorModel, vector_length
from brandwise.operators.filters import positive_interactions
from brandwise.operators.scoring import explode_ranked_lists, rank_brands
from brandwise.operators.skew import lookup, ensure_parallelism


def recommend_new_brands(
    model: FactorModel, purchases: DataFrame, count: int
) -> DataFrame:
    """Return (cust_id, pos, brand_id, score) for each customer's top brands, excluding those in their ``history``."""
    customers = model.customers.join(
        purchases.select("cust_id", "history"), "cust_id", "left"
    )
    return explode_ranked_lists(
        rank_brands(customers, model.brands, count, exclude="history")
    )


def recommend_with_fallback(
    parties: DataFrame,
    party_map: DataFrame,
    model: FactorModel,
    volumes: DataFrame,
    count: int,
) -> DataFrame:
    """Return each party's top brands as (party_id, pos, brand_id, basis).

    Cold-start parties missing from the model fall back to the most popular brands in ``volumes``.
    """
    popular_brand_ids = [
        row.brand_id for row in volumes.orderBy(desc("txn"), "brand_id").take(count)
    ]
    personalized = rank_brands(
        model.customers, model.brands, count, with_scores=False
    ).join(party_map, "cust_id")
    recommendations = (
        parties.select("party_id").distinct().join(personalized, "party_id", "left")
    )
    return recommendations.select(
        "party_id",
        posexplode(
            coalesce("brands", constant_array(popular_brand_ids, "bigint"))
        ).alias("pos", "brand_id"),
        when(col("brands").isNull(), "popular").otherwise("model").alias("basis"),
    )


def explain_offers(
    rankings: DataFrame, matrix: DataFrame, brand_vectors: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` offers, each with the most similar brand they have already purchased.

    Both ``reason_brand_id`` and its ``cosine`` are null when no purchased brand can be compared with the offer.
    """
    offers = rankings.where(col("pos") < count)
    rank = vector_length(brand_vectors) or 1
    nonzero_vectors = brand_vectors.where(is_nonzero("features")).select(
        "brand_id", "features", norm("features", rank)
    )
    purchases = ensure_parallelism(
        positive_interactions(matrix).select(
            "cust_id", col("brand_id").alias("reason_brand_id")
        )
    )
    candidates = lookup(purchases, offers, "cust_id").where(
        col("reason_brand_id") != col("brand_id")
    )
    candidates = lookup(
        candidates,
        nonzero_vectors.toDF("brand_id", "offered", "offered_norm"),
        "brand_id",
    )
    candidates = lookup(
        candidates,
        nonzero_vectors.toDF("reason_brand_id", "reason", "reason_norm"),
        "reason_brand_id",
    )
    cosine = dot("offered", "reason", rank) / (col("offered_norm") * col("reason_norm"))
    scored = candidates.select(
        *offers.columns, "reason_brand_id", cosine.alias("cosine")
    )
    sort_key = struct(-rounded_sort_key(col("cosine"), 9), "reason_brand_id", "cosine")
    return (
        scored.select(*offers.columns, sort_key.alias("entry"))
        .unionByName(offers, allowMissingColumns=True)
        .groupBy(*offers.columns)
        .agg(F.min("entry").alias("best"))
        .select(*offers.columns, "best.reason_brand_id", "best.cosine")
    )
