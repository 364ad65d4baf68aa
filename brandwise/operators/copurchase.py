"""Item-based recommendations using only co-purchase data."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct, when

from brandwise.functions.arrow import from_matrix, find_id_positions, to_ragged
from brandwise.functions.numbers import rounded_sort_key
from brandwise.operators.baskets import (
    baskets,
    brand_blocks,
    brand_sizes_and_heavy_buyers,
    collapse_single_buyer_brands,
    heavy_buyers,
    merge_pair_sums,
    partial_pair_sums,
)
from brandwise.operators.catalogue import top_k_per_row
from brandwise.operators.filters import (
    mark_selected,
    filter_by_brands,
    positive_interactions,
)
from brandwise.operators.link_sums import EdgeTiles, SourceVectors, weighted_sums
from brandwise.operators.ordering import top_n_per_group
from brandwise.operators.scoring import explode_ranked_lists
from brandwise.operators.skew import lookup
from brandwise.session import run_concurrently, create_local_dataframe
from brandwise.sources.scratch import materialize


def copurchase_offers(matrix: DataFrame, selected: DataFrame, top: int) -> DataFrame:
    """Return (cust_id, pos, brand_id, score) for the top selected brands that each customer has not purchased.

    The score is the sum of a brand's Jaccard similarities to the customer's purchased brands, and must be positive.
    """
    links = positive_interactions(matrix)
    brands, hot_keys = brand_sizes_and_heavy_buyers(links)
    blocks = brand_blocks(filter_by_brands(brands, selected))
    if not blocks:
        return create_local_dataframe(
            matrix.sparkSession,
            [],
            "cust_id bigint, pos int, brand_id bigint, score double",
        )
    if hot_keys is None:
        links = links.withColumn("stands_for", lit(1.0))
    else:
        brands = collapse_single_buyer_brands(links, brands, hot_keys, selected, keep=1)
        links = materialize(
            lookup(links, brands, "brand_id").select(
                "cust_id", "brand_id", "stands_for"
            ),
            "links",
        )
        hot_keys = heavy_buyers(links)

    customer_baskets = baskets(
        mark_selected(links, selected), hot_keys, col("allow_listed")
    )
    pairs = _join_brand_stats(
        merge_pair_sums(partial_pair_sums(customer_baskets)), brands
    )
    # Set self-similarity to -inf so that brands a customer already buys are never recommended.
    similarity = when(col("brand_id") == col("other_brand_id"), -np.inf).otherwise(
        _jaccard(col("weight"))
    )
    similarities = pairs.select(
        "brand_id", "other_brand_id", similarity.alias("similarity")
    )
    similarities, purchases = run_concurrently(
        matrix.sparkSession,
        partial(materialize, similarities, "similarities"),
        partial(
            EdgeTiles, links.select("cust_id", "brand_id", "stands_for"), len(blocks[0])
        ),
    )
    if len(blocks) == 1:
        return _offers_from_block(purchases, similarities, blocks[0], top)
    offers = reduce(
        DataFrame.union,
        [_offers_from_block(purchases, similarities, block, top) for block in blocks],
    )
    return top_n_per_group(
        offers, ["cust_id"], [-rounded_sort_key(col("score"), 9), "brand_id"], top
    )


def _join_brand_stats(pairs: DataFrame, brands: DataFrame) -> DataFrame:
    other_brands = brands.toDF(*[f"other_{name}" for name in brands.columns])
    return lookup(lookup(pairs, brands, "brand_id"), other_brands, "other_brand_id")


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (col("buyers") + col("other_buyers") - intersection_size)


def _offers_from_block(
    purchases: EdgeTiles, similarities: DataFrame, block: tuple[int, ...], top: int
) -> DataFrame:
    """Rank a block of brands for each customer by summing the dense similarity vectors of their purchased brands."""
    ids, width = np.array(block), purchases.width

    @arrow_udf("array<double>")
    def to_dense(other_brand_ids: pa.Array, values: pa.Array) -> pa.Array:
        vectors = np.zeros((len(other_brand_ids), width))
        vectors[find_id_positions(other_brand_ids, ids)] = to_ragged(values)[1]
        return from_matrix(vectors)

    def select_top_offers(scores: np.ndarray) -> list[pa.Array]:
        return list(
            top_k_per_row(
                np.where(scores > 0, scores, -np.inf)[:, : len(ids)],
                ids,
                top,
                decimals=9,
            )
        )

    vectors = (
        similarities.where(col("other_brand_id").between(block[0], block[-1]))
        .groupBy("brand_id")
        .agg(collect_list(struct("other_brand_id", "similarity")).alias("row"))
        .select("brand_id", to_dense("row.other_brand_id", "row.similarity"))
    )
    vectors = SourceVectors(vectors, width)
    ranked = purchases.combine(
        vectors,
        weighted_sums,
        select_top_offers,
        "brands array<bigint>, scores array<double>",
    )
    return explode_ranked_lists(ranked)
