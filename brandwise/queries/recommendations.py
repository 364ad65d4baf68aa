"""Brand rankings, offers and campaign audiences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from brandwise.operators import offers, prospects
from brandwise.operators.allocation import allocate_offers
from brandwise.operators.placements import compute_selected_volumes
from brandwise.operators.scoring import explode_ranked_lists, rank_brands
from brandwise.plans import campaigns
from brandwise.plans.training import RANKED_LISTS, publish_ranked_lists
from brandwise.queries.inputs import QueryInputs


def rank_selected_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all selected brands for each customer by the stored model's score, highest first.

    Columns: cust_id, brands
    """
    inputs = QueryInputs(spark, sf_dir)
    return publish_ranked_lists(
        inputs.model, inputs.selected, inputs.output(RANKED_LISTS)
    )


def top_brands_whole_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's top 10 brands out of all brands in the stored model.

    Unselected brands that appear frequently are candidates for the allow-list.

    Columns: cust_id, pos, brand_id, score
    """
    inputs = QueryInputs(spark, sf_dir)
    return explode_ranked_lists(
        rank_brands(inputs["customer_factors"], inputs["brand_factors"], top=10)
    )


def top_new_brand_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the top 10 selected brands each customer has not yet purchased, with party IDs and brand names.

    Columns: cust_id, pos, party_id, brand_id, brand, score
    """
    inputs = QueryInputs(spark, sf_dir)
    export = campaigns.export_new_brand_offers(
        inputs.model,
        inputs.matrix,
        inputs.selected,
        inputs["party_map"],
        inputs["brand_map"],
        inputs.output("offers"),
    )
    return export.read("offers")


def offers_with_cold_start_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five offers per party in the feeds, falling back to best sellers for parties not in the model.

    Columns: party_id, pos, brand_id, basis
    """
    inputs = QueryInputs(spark, sf_dir)
    volumes = compute_selected_volumes(inputs.matrix, inputs.selected)
    return offers.recommend_with_fallback(
        inputs.usable_rows, inputs["party_map"], inputs.selected_model, volumes, count=5
    )


def offer_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explain each customer's top three published offers with the most similar brand they have purchased.

    This supplies the brand for an offer's "because you shop at ..." message.

    Columns: cust_id, brand_id, pos, reason_brand_id, cosine
    """
    inputs = QueryInputs(spark, sf_dir)
    return offers.explain_offers(
        inputs["saved_rankings"], inputs.matrix, inputs["brand_factors"], count=3
    )


def allocate_capped_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate each customer at most one of their top five brands, capping each brand at 2% of customers.

    Higher scores take priority. A customer gets no offer if all five brands are at capacity.

    Columns: cust_id, brand_id, pos, score
    """
    model = QueryInputs(spark, sf_dir).selected_model
    candidates = explode_ranked_lists(rank_brands(model.customers, model.brands, top=5))
    capacity = math.ceil(model.customers.count() / 50)
    return allocate_offers(
        candidates.select("cust_id", "brand_id", "pos", "score"), capacity
    )


def campaign_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each selected brand, export the highest-scoring 1% of customers who have not purchased it.

    Columns: brand_id, pos, cust_id, score
    """
    inputs = QueryInputs(spark, sf_dir)
    export = campaigns.export_audiences(
        inputs.model, inputs.matrix, inputs.selected, inputs.output("audiences")
    )
    return export.read("audiences")


def campaign_lift_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute first-purchase lift and cumulative gain by prospect score decile for each selected brand.

    Use this to decide how many deciles a campaign should target.

    Columns: brand_id, decile, prospects, buyers, lift, gain
    """
    inputs = QueryInputs(spark, sf_dir)
    return prospects.compute_lift_by_decile(inputs.selected_model, inputs.purchases)


def brand_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored model's AUC per selected brand for first-time buyers versus other prospects.

    An AUC of 0.5 means that targeting by score is no better than random selection for that brand.

    Columns: brand_id, buyers, non_buyers, auc
    """
    inputs = QueryInputs(spark, sf_dir)
    return prospects.compute_auc_by_brand(inputs.selected_model, inputs.purchases)


def repeat_purchase_propensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each customer's repeat-purchase probability for each brand they purchased in the training split.

    This helps avoid discounting purchases that would happen anyway. All probabilities are out of sample.

    Columns: cust_id, brand_id, came_back, probability
    """
    inputs = QueryInputs(spark, sf_dir)
    return campaigns.predict_repeat_purchases(
        inputs.matrix, inputs.output("propensity")
    ).read("predictions")


def rerank_saved_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerank the published lists by a learned blend of position, model score, purchase history and popularity.

    All scores are out of sample, so old and new positions can be compared fairly.

    Columns: cust_id, brand_id, old_pos, bought, score, new_pos
    """
    inputs = QueryInputs(spark, sf_dir)
    reranked = campaigns.rerank_lists(
        inputs["saved_rankings"], inputs.matrix, inputs.model, inputs.output("reranked")
    )
    return reranked.read("lists")
