"""Find each brand's top co-purchased brands by Jaccard similarity, without materializing all pairs.

Brands are partitioned into tiles, and a customer's basket is shuffled once to each tile containing one of its brands.
Each task then has all buyers of its brands, counts their overlaps in small batches, and emits only the top candidates.
Hot brands, whose buyers' baskets would not fit in a tile, use map-side partial aggregation instead.

Among partners (co-purchased brands) with the same shared-buyer count, those with the fewest buyers score highest.
Brands are therefore reindexed by buyer count, so a tile can select candidates without receiving those counts. Until
the final step, ``brand_id`` is this index and ``given_id`` is the original id from the matrix.

A *pooled* card, used at nearly every brand, would still pair every brand with every other. However, with respect to
those cards, brands bought by the same set of pooled cards differ only in buyer count. A pooled basket therefore
contributes only the smallest few of each such group as partners, and the first is the group's representative
(``stand_in``) when counting the others' pooled buyers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from brandwise.functions.arrow import find, to_ragged
from brandwise.functions.numbers import total
from brandwise.operators.baskets import (
    heavy_buyers,
    merge_pair_sums,
    partial_pair_sums,
    sparse_product_rows,
)
from brandwise.operators.filters import positive_interactions
from brandwise.operators.ordering import (
    add_cumulative_shares,
    add_row_numbers,
    top_n_per_group,
)
from brandwise.operators.skew import lookup, lookup_totals, salt_hot_groups
from brandwise.session import BASKET_BRANDS, GROUP_ROWS
from brandwise.sources.scratch import ScratchTable, materialize

# Approximate tile capacity in pairwise products, as a multiple of the hot-key row threshold.
_PRODUCTS_PER_GROUP_ROW = 4
_MIN_PRODUCTS_PER_TASK = 200_000
# Each task shuffles the baskets for about this many pairwise products.
_SHUFFLE_PRODUCTS_PER_TASK = 8_000_000
# Sentinel tile id for hot brands.
_NO_TILE = -1


def copurchased_brands(matrix: DataFrame, top: int) -> DataFrame:
    """Return (brand_id, pos, other_brand_id, shared, jaccard) for each brand's ``top`` co-purchased brands.

    Ties are broken by lower id.
    """
    spark = matrix.sparkSession
    interactions = positive_interactions(matrix).drop("txn")
    hot_customers = heavy_buyers(interactions)
    interactions = salt_hot_groups(
        interactions, hot_customers, "cust_id", "brand_id", BASKET_BRANDS.of(spark)
    )
    interactions = interactions.withColumn(
        "pooled", col("shards") > 1
    ).withColumnRenamed("brand_id", "given_id")
    brands = _build_brand_profiles(
        interactions, top, any_pooled=hot_customers is not None
    )
    is_pooled = lit(False) if hot_customers is None else col("pooled")
    total_products = total(when(~is_pooled, size("brands") ** 2))
    basket_table = ScratchTable(
        _baskets(interactions, brands), "baskets", products=total_products
    )

    purchases = basket_table.rows.select(
        "cust_id", "pooled", "brands", size("brands").alias("size")
    )
    purchases = purchases.withColumn("brand_id", explode("brands")).drop("brands")
    pooled_partners = basket_table.rows.where(
        is_pooled & (size("partners") > 0)
    ).select("cust_id", "partners")
    tiles, has_hot_brands = _assign_tiles(
        purchases.where(is_pooled),
        pooled_partners,
        sized_links=purchases.where(~is_pooled),
    )
    tiles = materialize(_join_profiles(tiles, brands), "tiles")

    tiled_purchases = lookup(purchases, tiles, "brand_id")
    tile_baskets = _build_regular_tile_baskets(
        tiled_purchases.where(~is_pooled), basket_table.measured["products"]
    )
    tile_baskets = tile_baskets.unionByName(
        _build_pooled_tile_baskets(tiled_purchases.where(is_pooled), pooled_partners)
    )
    overlaps = _compute_tile_overlaps(tile_baskets.where(col("tile") != _NO_TILE), top)
    if has_hot_brands:
        overlaps = overlaps.union(
            _compute_hot_brand_overlaps(
                tile_baskets.where(col("tile") == _NO_TILE), brands
            )
        )
    order = [desc("jaccard"), "other_brand_id"]
    top_pairs = top_n_per_group(
        _with_jaccard(overlaps, tiles, brands), ["brand_id"], order, top
    )
    return top_pairs.select(
        col("given_id").alias("brand_id"), "pos", "other_brand_id", "shared", "jaccard"
    )


def _build_brand_profiles(
    interactions: DataFrame, top: int, any_pooled: bool
) -> DataFrame:
    """Return (given_id, brand_id, buyers, stand_in, is_smallest) for each brand.

    The last two columns are computed per group of brands with the same set of pooled cards, identified by a 128-bit
    hash. A partner outside its group's ``top + 1`` smallest that shares only pooled buyers with a brand is outranked
    by at least ``top`` others.
    """
    card_hashes = [
        bit_xor(when(col("pooled"), xxhash64(lit(seed), "cust_id")))
        for seed in range(2)
    ]
    brands = interactions.groupBy("given_id").agg(
        count("*").alias("buyers"), array(*card_hashes).alias("cards")
    )
    brands = add_row_numbers(
        materialize(brands, "buyers"), ["buyers", "given_id"], "brand_id"
    )
    brands = brands.withColumn("brand_id", col("brand_id").cast("int"))
    if not any_pooled:
        return brands.withColumns({"stand_in": lit(0), "is_smallest": lit(False)}).drop(
            "cards"
        )
    smallest = materialize(
        top_n_per_group(brands, ["cards"], ["brand_id"], top + 1), "smallest"
    )
    representatives = smallest.where(col("pos") == 0).select(
        "cards", col("brand_id").alias("stand_in")
    )
    profiles = lookup(brands, representatives, "cards").join(
        smallest.select("brand_id", "pos"), "brand_id", "left"
    )
    return materialize(
        profiles.withColumn("is_smallest", col("pos").isNotNull()).drop("cards", "pos"),
        "buyers",
    )


def _baskets(interactions: DataFrame, brands: DataFrame) -> DataFrame:
    """Return (cust_id, pooled, shard, brands, partners): purchased brands, plus candidate partners for pooled cards."""
    indexed = lookup(interactions.where(col("cust_id").isNotNull()), brands, "given_id")
    partner = when(col("pooled") & col("is_smallest"), struct("brand_id", "stand_in"))
    agg_exprs = collect_list("brand_id").alias("brands"), collect_list(partner).alias(
        "partners"
    )
    return indexed.groupBy("cust_id", "pooled", "shard").agg(*agg_exprs)


def _assign_tiles(
    interactions: DataFrame, baskets: DataFrame, sized_links: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Return tile assignments as (brand_id, buyers, tile), and whether any brand is hot.

    An interaction's cost is the number of partners in its customer's ``baskets``; ``sized_links`` holds interactions
    with a precomputed cost in ``size``. Brands are sorted by descending cost and split at intervals of half a tile's
    capacity, so no tile overflows regardless of skew. Hot brands need no tile: all hot brands in a basket are
    processed in one pass.
    """
    spark = interactions.sparkSession
    tile_capacity = _PRODUCTS_PER_GROUP_ROW * GROUP_ROWS.of(spark)
    basket_sizes = baskets.groupBy("cust_id").agg(F.sum(size("partners")).alias("size"))
    costs = lookup_totals(
        interactions.select("cust_id", "brand_id"), basket_sizes, "cust_id"
    )
    if sized_links is not None:
        costs = costs.union(sized_links.select(*costs.columns))
    costs = costs.groupBy("brand_id").agg(
        count("*").alias("buyers"), F.sum("size").alias("products")
    )
    flagged = costs.withColumn("is_hot", col("products") > tile_capacity)
    tiled_products = total(when(~col("is_hot"), col("products")))
    cost_table = ScratchTable(
        flagged, "work", products=tiled_products, hot=count_if("is_hot")
    )
    total_products = cost_table.measured["products"]
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_products // _MIN_PRODUCTS_PER_TASK
    )
    n_tiles = max(parallelism, math.ceil(2 * total_products / tile_capacity))
    assignments = cost_table.rows.withColumn(
        "tile", when(col("is_hot"), _NO_TILE).otherwise(0)
    )
    if n_tiles > 1:
        ranked = add_cumulative_shares(
            cost_table.rows.where(~col("is_hot")),
            [desc("products"), "brand_id"],
            "products",
        )
        tile = (
            (col("cumulative_share") - col("products") / total_products) * n_tiles
        ).cast("int")
        assignments = assignments.where("is_hot").union(
            ranked.withColumn("tile", tile).select(*assignments.columns)
        )
    return assignments.drop("products", "is_hot"), cost_table.measured["hot"] > 0


def _join_profiles(tiles: DataFrame, brands: DataFrame) -> DataFrame:
    """Return (brand_id, given_id, stand_in, tile, buyers). ``buyers`` includes null customers only for hot brands."""
    joined = lookup(tiles, brands.withColumnRenamed("buyers", "links"), "brand_id")
    buyers = when(col("tile") == _NO_TILE, col("links")).otherwise(col("buyers"))
    return joined.select(
        "brand_id", "given_id", "stand_in", "tile", buyers.alias("buyers")
    )


def _build_regular_tile_baskets(
    interactions: DataFrame, total_products: float
) -> DataFrame:
    """Return (tile, pooled, brands, others, stand_ins): a customer's brands in each tile, with their full basket.

    The output is far larger than the input interactions, so the partition count is based on ``total_products``.
    """
    n_partitions = max(
        interactions.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_products / _SHUFFLE_PRODUCTS_PER_TASK),
    )
    partitioned = interactions.select(
        "cust_id", "brand_id", "stand_in", "tile"
    ).repartition(n_partitions, "cust_id")
    basket = sort_array(collect_list(struct("brand_id", "stand_in", "tile")))
    baskets = partitioned.groupBy("cust_id").agg(basket.alias("basket"))
    with_partners = baskets.withColumns(
        {"others": col("basket.brand_id"), "stand_ins": col("basket.stand_in")}
    )
    tile_baskets = with_partners.withColumn(
        "tile", explode(array_distinct("basket.tile"))
    )
    tile_brands = F.filter("basket", lambda brand: brand["tile"] == col("tile"))[
        "brand_id"
    ]
    return tile_baskets.select(
        "tile",
        lit(False).alias("pooled"),
        tile_brands.alias("brands"),
        "others",
        "stand_ins",
    )


def _build_pooled_tile_baskets(
    interactions: DataFrame, pooled_partners: DataFrame
) -> DataFrame:
    """Like :func:`_build_regular_tile_baskets`, but with a row for each shard of a pooled card's partners."""
    tile_brands = interactions.groupBy("cust_id", "pooled", "tile").agg(
        sort_array(collect_list("brand_id")).alias("brands")
    )
    partner_cols = col("partners.brand_id").alias("others"), col(
        "partners.stand_in"
    ).alias("stand_ins")
    return lookup(tile_brands.hint("rebalance"), pooled_partners, "cust_id").select(
        "tile", "pooled", "brands", *partner_cols
    )


def _compute_tile_overlaps(tile_baskets: DataFrame, top: int) -> DataFrame:
    def process_tile(tile):
        return pa.concat_tables(_select_top_overlaps(tile, top))

    return tile_baskets.groupBy("tile").applyInArrow(
        process_tile, "brand_id int, other_brand_id int, shared bigint"
    )


def _select_top_overlaps(tile: pa.Table, top: int) -> Iterator[pa.Table]:
    """Yield the ``top`` partners with the fewest buyers for each brand and shared-buyer count.

    Each partner has two columns in the sparse matrix product: even for regular buyers, odd for pooled cards.
    """
    (n_brands, brands), (n_others, others) = to_ragged(tile["brands"]), to_ragged(
        tile["others"]
    )
    brand_ids, rows = np.unique(brands, return_inverse=True)
    is_pooled = np.asarray(tile["pooled"])
    basket_idx = np.repeat(np.arange(tile.num_rows), n_brands)
    regular_buyers = np.bincount(rows, ~is_pooled[basket_idx])
    duplicate_rows = rows[_position_in_run(basket_idx, rows) > 0]
    other_ids = np.unique(others)
    columns = np.searchsorted(other_ids, others)
    entry_idx = np.empty(len(other_ids), dtype=np.int64)
    entry_idx[columns] = np.arange(len(others))
    representative_idx, has_representative = find(
        other_ids, to_ragged(tile["stand_ins"])[1][entry_idx]
    )
    columns = 2 * columns + np.repeat(is_pooled, n_others)
    width = 2 * len(other_ids)
    for flat_idx, counts in sparse_product_rows(
        n_brands, rows, n_others, columns, np.ones(tile.num_rows), width
    ):
        row, other = np.divmod(flat_idx // 2, len(other_ids))
        pooled_idx, has_pooled_count = find(
            flat_idx, row * width + 2 * representative_idx[other] + 1
        )
        shared = counts * (flat_idx % 2 == 0) + counts[pooled_idx] * (
            has_pooled_count & has_representative[other]
        )
        pair_idx = np.flatnonzero(
            (np.diff(flat_idx // 2, prepend=-1) != 0)
            & (brand_ids[row] != other_ids[other])
        )
        sorted_idx = pair_idx[np.lexsort((shared[pair_idx], row[pair_idx]))]
        # Buyer count may not determine rank if duplicates inflate the overlap or a null representative leaves it at 0.
        skip_pruning = (
            np.isin(row, duplicate_rows) & (shared > regular_buyers[row])
        ) | (shared == 0)
        top_idx = sorted_idx[
            (_position_in_run(row[sorted_idx], shared[sorted_idx]) < top)
            | skip_pruning[sorted_idx]
        ]
        ids = {
            "brand_id": brand_ids[row[top_idx]],
            "other_brand_id": other_ids[other[top_idx]],
        }
        yield pa.table({**ids, "shared": shared[top_idx].astype(np.int64)})


def _position_in_run(first_key: np.ndarray, second_key: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position in its run of consecutive equal key pairs. Keys must be non-negative."""
    is_run_start = (np.diff(first_key, prepend=-1) != 0) | (
        np.diff(second_key, prepend=-1) != 0
    )
    index = np.arange(len(first_key))
    return index - np.maximum.accumulate(index * is_run_start)


def _compute_hot_brand_overlaps(
    tile_baskets: DataFrame, brands: DataFrame
) -> DataFrame:
    def compute_partial_counts(df: DataFrame) -> DataFrame:
        weighted_baskets = df.select(
            col("brands").cast("array<bigint>"),
            col("others").cast("array<bigint>"),
            lit(1.0),
        )
        return partial_pair_sums(weighted_baskets.toDF("brands", "partners", "weight"))

    pooled_counts = materialize(
        merge_pair_sums(compute_partial_counts(tile_baskets.where("pooled"))),
        "pooled-overlaps",
    )
    pairs = merge_pair_sums(
        compute_partial_counts(tile_baskets.where(~col("pooled"))).union(
            pooled_counts.withColumn("weight", lit(0.0))
        )
    )
    pairs = lookup(
        pairs,
        brands.select(col("brand_id").alias("other_brand_id"), "stand_in"),
        "other_brand_id",
    )
    pairs = lookup(
        pairs,
        pooled_counts.toDF("brand_id", "stand_in", "cards"),
        ["brand_id", "stand_in"],
        "left",
    )
    shared = (col("weight") + coalesce("cards", lit(0))).cast("bigint")
    return pairs.where("brand_id != other_brand_id").select(
        "brand_id", "other_brand_id", shared
    )


def _with_jaccard(
    overlaps: DataFrame, tiles: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return (brand_id, given_id, other_brand_id, shared, jaccard), restoring the other brand's original id."""
    other_brands = brands.select("brand_id", "given_id", "buyers").toDF(
        "other_brand_id", "other_given_id", "other_buyers"
    )
    pairs = lookup(lookup(overlaps, other_brands, "other_brand_id"), tiles, "brand_id")
    # The denominator can be zero only if the input has duplicate rows.
    union_size = col("buyers") + col("other_buyers") - col("shared")
    jaccard = coalesce(try_divide("shared", union_size), lit(math.inf)).alias("jaccard")
    return pairs.select(
        "brand_id",
        "given_id",
        col("other_given_id").alias("other_brand_id"),
        "shared",
        jaccard,
    )
