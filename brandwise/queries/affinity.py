"""Brand and customer affinity queries: similarity, segmentation, co-purchase and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandwise.operators import copurchase, graph, neighbours, overlaps
from brandwise.plans.campaigns import segment_customers
from brandwise.queries.inputs import QueryInputs


def similar_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most similar brands for each brand in the saved model, by cosine similarity.

    Columns: brand_id, pos, other_brand_id, cosine
    """
    return neighbours.find_similar_brands(
        QueryInputs(spark, sf_dir)["brand_factors"], top=10
    )


def approx_lookalike_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate ten nearest neighbours of each customer in the saved model.

    Use these lookalikes to expand an audience that responded well.

    Columns: cust_id, pos, other_cust_id, cosine
    """
    return neighbours.find_lookalike_customers(
        QueryInputs(spark, sf_dir)["customer_factors"], top=10
    )


def customer_taste_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into twelve preference segments, for campaigns that cannot be personalised.

    Columns: cust_id, segment, distance
    """
    inputs = QueryInputs(spark, sf_dir)
    return segment_customers(
        inputs["customer_factors"], inputs.output("segments"), count=12
    ).read("members")


def brand_copurchase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten co-purchased brands for each brand, by Jaccard similarity of their buyers.

    Columns: brand_id, pos, other_brand_id, shared, jaccard
    """
    return overlaps.copurchased_brands(QueryInputs(spark, sf_dir).matrix, top=10)


def copurchase_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten selected brands that are new to each customer, using co-purchases instead of a trained model.

    Columns: cust_id, pos, brand_id, score
    """
    inputs = QueryInputs(spark, sf_dir)
    return copurchase.copurchase_offers(inputs.matrix, inputs.selected, top=10)


def brand_random_walk_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return twenty related brands per selected brand, using a random walk on the customer-brand graph.

    Small brands have too few buyers for direct overlap to be reliable; a random walk also uses indirect connections.

    Columns: seed_brand_id, pos, brand_id, mass
    """
    inputs = QueryInputs(spark, sf_dir)
    return graph.random_walk_partners(inputs.matrix, inputs.selected)


def purchase_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the customer-brand purchase graph.

    Scores across components have no supporting data. Disconnected components usually come from closed-loop cards.

    Columns: side, id, component, customers, brands
    """
    return graph.components(QueryInputs(spark, sf_dir).matrix)
