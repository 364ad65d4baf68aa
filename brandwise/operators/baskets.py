"""Weighted brand co-occurrence: for each pair of brands, a sum over the customers who buy both.

Baskets are never exploded into one row per pair. Each task multiplies its partition of the sparse purchase matrix
by its transpose and emits each brand pair once, pre-aggregated over the task's customers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, greatest, lit, size, when

from brandwise.functions.arrow import coalesce_batches, start_offsets, to_ragged
from brandwise.operators.filters import filter_by_brands, filter_by_customers
from brandwise.operators.ordering import top_n_per_group
from brandwise.operators.skew import find_hot_groups, salt_hot_groups
from brandwise.session import BASKET_BRANDS, VECTOR_BRANDS, run_concurrently
from brandwise.sources.scratch import materialize

# The index arrays built for a coalesced batch use several times as much memory as the batch itself.
_COALESCE_BYTES = 16 << 20
_PRODUCTS_PER_BATCH = 1 << 21


def brand_sizes_and_heavy_buyers(
    links: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Compute the (brand_id, buyers) counts and :func:`heavy_buyers` concurrently."""
    counts = links.groupBy("brand_id").agg(count("*").alias("buyers"))
    return tuple(
        run_concurrently(
            links.sparkSession,
            partial(materialize, counts, "buyers"),
            partial(heavy_buyers, links),
        )
    )


def heavy_buyers(links: DataFrame) -> DataFrame | None:
    """Return (cust_id, group_rows) for customers with baskets large enough to need sharding, or None if none exist."""
    return find_hot_groups(links, ["cust_id"], BASKET_BRANDS.of(links.sparkSession))


def collapse_single_buyer_brands(
    links: DataFrame,
    brands: DataFrame,
    hot_keys: DataFrame,
    selected: DataFrame,
    keep: int,
) -> DataFrame:
    """Return (brand_id, buyers, stands_for) for the brands to process, with the number of brands each represents.

    Most brands on a pooled card are local shops with no other buyer. Unless selected, these differ only by id,
    so the ``keep`` lowest ids per heavy buyer can represent them all.
    """
    single_buyer = brands.where(col("buyers") == 1).join(
        selected, "brand_id", "left_anti"
    )
    exclusive = materialize(
        filter_by_brands(filter_by_customers(links, hot_keys), single_buyer).select(
            "cust_id", "brand_id"
        ),
        "private",
    )
    weights = exclusive.groupBy("cust_id").agg(
        greatest(count("*") / keep, lit(1.0)).alias("stands_for")
    )
    representatives = top_n_per_group(exclusive, ["cust_id"], ["brand_id"], keep).join(
        weights, "cust_id"
    )
    other_brands = brands.join(exclusive, "brand_id", "left_anti").withColumn(
        "stands_for", lit(1.0)
    )
    return materialize(
        other_brands.union(representatives.select("brand_id", lit(1), "stands_for")),
        "buyers",
    )


def baskets(
    links: DataFrame, hot_keys: DataFrame | None, is_partner: Column
) -> DataFrame:
    """Return (brands, partners, weight): each customer's brands, the subset to pair them with, and a weight of 1.

    Baskets of customers in ``hot_keys`` are salted into shards, with one row per pair of shards to be combined.
    """
    partner = when(is_partner, col("brand_id"))
    shards = (
        salt_hot_groups(
            links, hot_keys, "cust_id", "brand_id", BASKET_BRANDS.of(links.sparkSession)
        )
        .groupBy("cust_id", "shards", "shard")
        .agg(
            collect_list("brand_id").alias("brands"),
            collect_list(partner).alias("partners"),
        )
    )
    if hot_keys is not None:
        shards = materialize(shards, "baskets")
        salted = shards.where(col("shards") > 1)
        right = salted.where(size("partners") > 0).select(
            "cust_id", "partners", col("shard").alias("facing")
        )
        shard_pairs = (
            salted.drop("partners")
            .join(right, "cust_id")
            .repartition("cust_id", "shard", "facing")
        )
        shards = shards.where(col("shards") == 1).unionByName(
            shard_pairs.drop("facing")
        )
    return shards.select("brands", "partners", lit(1.0).alias("weight"))


def partial_pair_sums(weighted_baskets: DataFrame) -> DataFrame:
    """Sum basket weights per brand pair within each task, returning (brand_id, other_brand_id, weight)."""
    return weighted_baskets.mapInArrow(
        _multiply_baskets, "brand_id bigint, other_brand_id bigint, weight double"
    )


def merge_pair_sums(partial_sums: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`partial_pair_sums` to one row per pair."""
    return partial_sums.groupBy("brand_id", "other_brand_id").agg(
        F.sum("weight").alias("weight")
    )


def brand_blocks(selected: DataFrame) -> list[tuple[int, ...]]:
    """Split the allow-listed brand ids into ascending blocks, each small enough to index a dense vector."""
    block_size, remaining, blocks = (
        VECTOR_BRANDS.of(selected.sparkSession),
        selected,
        [],
    )
    while block := tuple(
        row.brand_id for row in remaining.orderBy("brand_id").take(block_size)
    ):
        blocks.append(block)
        if len(block) < block_size:
            break
        remaining = selected.where(col("brand_id") > block[-1])
    return blocks


def sparse_product_rows(
    n_brands: np.ndarray,
    rows: np.ndarray,
    n_partners: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cell indices and sums of a sparse matrix product, in chunks of complete rows.

    Cells are indexed as ``row * width + column``, in ascending order. Each basket has ``n_brands`` entries in
    ``rows`` and ``n_partners`` entries in ``columns``, and adds its weight to each of its (row, column) pairs.
    """
    link_to_basket = np.repeat(np.arange(len(n_brands)), n_brands)
    partner_offsets = start_offsets(n_partners)
    # Sort the (basket, brand) links by brand and split at brand boundaries into chunks with similar product counts.
    brand_order = np.argsort(rows, kind="stable")
    brand_order = brand_order[n_partners[link_to_basket[brand_order]] > 0]
    brand_offsets = np.searchsorted(rows[brand_order], rows[brand_order])
    link_to_chunk = (
        start_offsets(n_partners[link_to_basket[brand_order]])[brand_offsets]
        // _PRODUCTS_PER_BATCH
    )
    for links in filter(
        len, np.split(brand_order, np.flatnonzero(np.diff(link_to_chunk)) + 1)
    ):
        basket = link_to_basket[links]
        spans = n_partners[basket]
        partner = np.repeat(
            partner_offsets[basket] - start_offsets(spans), spans
        ) + np.arange(spans.sum())
        yield _sum_by_cell(
            np.repeat(rows[links] * width, spans) + columns[partner],
            np.repeat(weights[basket], spans),
        )


def _multiply_baskets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _COALESCE_BYTES):
        n_brands, brands = to_ragged(batch["brands"])
        n_partners, partners = to_ragged(batch["partners"])
        brand_ids, rows = np.unique(brands, return_inverse=True)
        partner_ids, columns = np.unique(partners, return_inverse=True)
        weights = np.asarray(batch["weight"])
        width = len(partner_ids)
        for cells, sums in sparse_product_rows(
            n_brands, rows, n_partners, columns, weights, width
        ):
            row, column = np.divmod(cells, width)
            yield pa.record_batch(
                {
                    "brand_id": brand_ids[row],
                    "other_brand_id": partner_ids[column],
                    "weight": sums,
                }
            )


def _sum_by_cell(
    cells: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum positive weights per distinct cell, by direct addressing if the index range is small, else by sorting."""
    min_cell = cells.min()
    if cells.max() - min_cell < 4 * _PRODUCTS_PER_BATCH:
        sums = np.bincount(cells - min_cell, weights)
        nonzero = np.flatnonzero(sums)
        return nonzero + min_cell, sums[nonzero]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, weights)
