"""Campaign exports: offers, audiences, segments and propensity scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandwise.model import FactorModel
from brandwise.operators import propensity
from brandwise.operators.encoding import attach_names
from brandwise.operators.offers import recommend_new_brands
from brandwise.operators.placements import get_selected_purchases
from brandwise.operators.prospects import audiences
from brandwise.operators.segments import cluster_customers
from brandwise.sources.outputs import Output, Version


def export_new_brand_offers(
    model: FactorModel,
    matrix: DataFrame,
    selected: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    output: Output,
    count: int = 10,
) -> Version:
    """Publish ``offers``: the top selected brands that each customer has not purchased, with ids and names."""
    offers = recommend_new_brands(
        model.for_brands(selected), get_selected_purchases(matrix, selected), count
    )
    named_offers = attach_names(offers, party_map, brand_map)
    with output.publish() as draft:
        draft.write(
            "offers",
            named_offers.select(
                "cust_id", "pos", "party_id", "brand_id", "brand", "score"
            ),
        )
    return draft


def export_audiences(
    model: FactorModel,
    matrix: DataFrame,
    selected: DataFrame,
    output: Output,
    n_quantiles: int = 100,
) -> Version:
    """Publish ``audiences``: the top ``1 / n_quantiles`` of each selected brand's non-buyers, partitioned by brand."""
    audience_members = audiences(
        model.for_brands(selected),
        get_selected_purchases(matrix, selected),
        n_quantiles,
    )
    with output.publish() as draft:
        draft.write_by("audiences", audience_members, "brand_id")
    return draft


def segment_customers(customers: DataFrame, output: Output, count: int = 12) -> Version:
    """Cluster customers into at most ``count`` preference segments.

    Publishes the assignments as ``members`` and the centroids, which can be used to assign new customers, as ``means``.
    """
    assignments, centroids = cluster_customers(customers, count)
    with output.publish() as draft:
        draft.write("members", assignments)
        draft.write("means", centroids)
    return draft


def predict_repeat_purchases(matrix: DataFrame, output: Output) -> Version:
    """Publish repeat-purchase ``predictions`` and the ``models`` that produced them."""
    result = propensity.predict_repeat_propensity(matrix)
    with output.publish() as draft:
        draft.write("predictions", result.predictions)
        draft.write("models", result.weight_table())
    return draft


def rerank_lists(
    rankings: DataFrame, matrix: DataFrame, model: FactorModel, output: Output
) -> Version:
    """Publish the reranked ``lists`` and the ``models`` trained to rerank them."""
    result = propensity.rerank(rankings, matrix, model)
    with output.publish() as draft:
        draft.write("lists", result.predictions)
        draft.write("models", result.weight_table())
    return draft
