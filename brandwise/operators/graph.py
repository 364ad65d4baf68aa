"""Algorithms on the bipartite customer-brand graph, which has one edge per positive training interaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
    when,
)

from brandwise.functions.numbers import constant_array, rounded_sort_key
from brandwise.operators.baskets import (
    brand_blocks,
    brand_sizes_and_heavy_buyers,
    collapse_single_buyer_brands,
)
from brandwise.operators.components import label_components
from brandwise.operators.encoding import CUSTOMER, union_by_side
from brandwise.operators.filters import filter_by_brands, positive_interactions
from brandwise.operators.link_sums import (
    EdgeTiles,
    SourceVectors,
    ReverseAggregation,
    as_vectors,
    weighted_sums,
)
from brandwise.operators.ordering import top_n_per_group
from brandwise.operators.skew import lookup, lookup_totals
from brandwise.session import create_local_dataframe
from brandwise.sources.scratch import ScratchTable, materialize


def components(matrix: DataFrame) -> DataFrame:
    """Return (side, id, component, customers, brands): the connected component of each node that has an edge.

    A component is identified by its lowest cust_id. Every customer is first contracted into one of their brands,
    so subsequent iterations process only brand nodes.
    """
    links = positive_interactions(matrix)
    anchor_brands = materialize(
        links.groupBy("cust_id").agg(F.min("brand_id").alias("home")), "homes"
    )
    edges = materialize(
        lookup(links, anchor_brands, "cust_id").select("brand_id", "home").distinct(),
        "edges",
    )
    labels = materialize(label_components(edges.toDF("node", "neighbour")), "labels")
    customers = lookup(anchor_brands, labels.toDF("home", "label"), "home").drop("home")
    nodes = union_by_side(customers, labels.toDF("brand_id", "label"))
    is_customer = col("side") == CUSTOMER
    component_sizes = nodes.groupBy("label").agg(
        F.min(when(is_customer, col("id"))).alias("component"),
        count_if(is_customer).alias("customers"),
        count_if(~is_customer).alias("brands"),
    )
    return lookup_totals(nodes, component_sizes, "label").drop("label")


def random_walk_partners(
    matrix: DataFrame,
    selected: DataFrame,
    steps: int = 10,
    restart: float = 0.15,
    top: int = 20,
) -> DataFrame:
    """Rank the brands related to each selected brand by random walk with restart (personalised PageRank).

    In each step, a brand distributes its probability mass evenly over its customers, who distribute it evenly over
    their brands. Returns (seed_brand_id, pos, brand_id, mass).
    """
    links = positive_interactions(matrix)
    brands, heavy_buyers = brand_sizes_and_heavy_buyers(links)
    seed_blocks = brand_blocks(filter_by_brands(brands, selected))
    if not seed_blocks:
        return create_local_dataframe(
            matrix.sparkSession,
            [],
            "seed_brand_id bigint, pos int, brand_id bigint, mass double",
        )
    if heavy_buyers is None:
        brands = brands.withColumn("stands_for", lit(1.0))
    else:
        # Collapsed brands have equal mass and ties break by lower id, so only the lowest ids can reach the top N.
        brands = collapse_single_buyer_brands(
            links, brands, heavy_buyers, selected, keep=top
        )
    walk = _RandomWalk(links, brands, len(seed_blocks[0]), restart)
    masses = reduce(
        DataFrame.union, [walk.masses(seeds, steps) for seeds in seed_blocks]
    )
    candidates = masses.where(col("brand_id") != col("seed_brand_id"))
    top_brands = top_n_per_group(
        candidates,
        ["seed_brand_id"],
        [-rounded_sort_key(col("mass"), 12), "brand_id"],
        top,
    )
    return top_brands.select("seed_brand_id", "pos", "brand_id", "mass")


class _RandomWalk:
    """Propagates probability mass from brands to customers and back for many seeds at once, with one vector per node.

    The cost of a step scales with the number of edges. Brand pairs are never generated, regardless of basket size, and
    customer vectors are never shuffled. A node that represents several collapsed brands holds the mass of one of them.
    """

    def __init__(
        self, links: DataFrame, brands: DataFrame, width: int, restart: float
    ) -> None:
        self._brands = brands
        self._width = width
        self._restart = restart
        self._n_brands = brands.count()
        basket_sizes = links.groupBy("cust_id").agg(count("*").alias("basket"))
        basket_table = ScratchTable(
            basket_sizes, "basket-sizes", largest=F.max("basket")
        )
        weight = (1 - restart) * col("stands_for") / col("buyers") / col("basket")
        with basket_table as baskets:
            edges = lookup(
                lookup(links, brands, "brand_id"), baskets, "cust_id"
            ).select("cust_id", "brand_id", weight)
            self._baskets = EdgeTiles(edges, width, basket_table.measured["largest"])

    def masses(self, seeds: tuple[int, ...], steps: int) -> DataFrame:
        """Return the (seed_brand_id, brand_id, mass) rows with positive mass after the given number of steps."""
        seed_ids = constant_array(seeds, "bigint")
        seed_index = array_position(seed_ids, col("brand_id")) - 1

        def add_seed_mass(vectors: DataFrame, amount: float) -> SourceVectors:
            updated = transform(
                "features",
                lambda mass, i: when(i == col("own"), mass + amount).otherwise(mass),
            )
            features = (
                when(col("own") < 0, col("features"))
                .otherwise(updated)
                .alias("features")
            )
            updated_df = vectors.withColumn("own", seed_index).select(
                "brand_id", features
            )
            return SourceVectors(updated_df, self._width, self._n_brands)

        zero_vector = array_repeat(lit(0.0), self._width).alias("features")
        brand_vectors = add_seed_mass(
            self._brands.where(seed_index >= 0).select("brand_id", zero_vector), 1.0
        )
        sum_by_brand = ReverseAggregation(
            lambda _, vectors: vectors.sum(axis=1), as_vectors, "features array<double>"
        )
        for _ in range(steps):
            previous_vectors = brand_vectors
            propagated = self._baskets.there_and_back(
                previous_vectors, weighted_sums, lambda sums: sums, sum_by_brand
            )
            brand_vectors = add_seed_mass(propagated, self._restart)
            previous_vectors.release()
        entries = brand_vectors.rows().select(
            "brand_id", posexplode("features").alias("column", "mass")
        )
        positive_entries = entries.where(col("mass") > 0)
        return positive_entries.select(
            seed_ids[col("column")].alias("seed_brand_id"), "brand_id", "mass"
        )
