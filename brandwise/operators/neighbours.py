"""Nearest-neighbour search for brands and customers by cosine similarity. Zero vectors (no direction) are excluded."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brandwise.functions.arrow import find, to_matrix
from brandwise.functions.numbers import hash_bucket, ceil_div
from brandwise.functions.vectors import divide_vector, is_nonzero, mean_vector, norm
from brandwise.model import vector_length
from brandwise.operators.catalogue import (
    Catalogue,
    MatchParams,
    find_top_matches,
    split_into_blocks,
    apply_tiled_kernel,
)
from brandwise.operators.ordering import sample_by_hash, top_n_per_group
from brandwise.operators.skew import broadcast_if_small, lookup
from brandwise.session import TILE_ROWS, run_concurrently, create_local_dataframe
from brandwise.sources.scratch import ScratchTable, materialize

_PAIRS_SCHEMA = "cust_id bigint, other_cust_id bigint, cosine double"
# Centroids are searched by brute force as long as they would fit in this many cells.
_TOP_LEVEL_CELLS = 4
_CALIBRATION_SAMPLE_SIZE = 512
_SMALLEST_CELL, _LARGEST_CELL = 200, 16_000
# Each customer is shuffled once per probed cell, so beyond this count cells grow in size rather than in number.
_TARGET_CELL_COUNT = 128
# A search tile emits only a few matches per customer, so each side can be this many times that of a scoring tile.
_SEARCH_TILE_FACTOR = 16
# Sentinel lower than any cosine similarity.
_NO_COSINE_THRESHOLD = -2.0


def find_similar_brands(brands: DataFrame, top: int) -> DataFrame:
    """Return each brand's exact nearest neighbours as (brand_id, pos, other_brand_id, cosine).

    Ties at 9 decimal places are broken by lower id.
    """
    nonzero = brands.where(is_nonzero("features")).select("brand_id", "features")
    queries = nonzero.withColumn("itself", array("brand_id"))
    items = nonzero.toDF("id", "features")
    matches = find_top_matches(
        queries,
        "brand_id",
        items,
        MatchParams(top, exclude="itself", cosine=True, decimals=9),
    )
    entries = matches.select(
        "brand_id", posexplode(arrays_zip("matches", "scores")).alias("pos", "entry")
    )
    return entries.select("brand_id", "pos", "entry.*").toDF(
        "brand_id", "pos", "other_brand_id", "cosine"
    )


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Drop zero vectors and scale ``features`` to unit length in double precision."""
    with_norms = vectors.where(is_nonzero("features")).withColumn(
        "length", norm("features", rank)
    )
    return with_norms.withColumn(
        "features", divide_vector("features", "length", rank)
    ).drop("length")


def find_lookalike_customers(
    customers: DataFrame,
    top: int = 10,
    recall: float = 0.96,
    cell_size: int | None = None,
) -> DataFrame:
    """Return each customer's ``top`` approximate nearest neighbours as (cust_id, pos, other_cust_id, cosine).

    Uses an inverted-file (IVF) index. Customers are clustered by cosine similarity into cells of about ``cell_size``,
    and each is compared with all members of their nearest cells. The number of cells to probe is calibrated against
    a small sample's exact neighbours to reach roughly the target ``recall``. Cosines are exact; only cell selection
    is approximate. By default, cell size grows with the customer count to keep the probe count roughly constant.
    """
    if cell_size is not None and cell_size < 2:
        raise ValueError("cell_size must be at least 2")
    spark = customers.sparkSession
    rank = vector_length(customers) or 1
    unit_vectors = ScratchTable(
        normalize_vectors(customers.select("cust_id", "features"), rank), "directions"
    )
    candidates = ScratchTable(
        _get_neighbour_candidates(unit_vectors.rows, top), "candidates"
    )
    if candidates.count < 2:
        return create_local_dataframe(
            spark, [], "cust_id bigint, pos int, other_cust_id bigint, cosine double"
        )
    cell_size = cell_size or min(
        max(_SMALLEST_CELL, math.ceil(candidates.count / _TARGET_CELL_COUNT)),
        _LARGEST_CELL,
    )
    calibration_sample = sample_by_hash(
        unit_vectors, "cust_id", _CALIBRATION_SAMPLE_SIZE, seed=1
    )
    index, ground_truth = run_concurrently(
        spark,
        partial(_IvfIndex, candidates.rows, rank, cell_size),
        partial(_find_exact_neighbours, calibration_sample, candidates.rows, top),
    )
    # No cell is empty, so top + 1 cells always hold enough candidates.
    n_probes = max(
        top + 1, _calibrate_probe_count(calibration_sample, ground_truth, index, recall)
    )
    queries = materialize(index.nearest(unit_vectors.rows, n_probes), "queries")

    # Search the nearest cell first to get a cosine threshold, so other cells emit only the few members that meet it.
    initial_matches = _search_cells(
        queries.withColumns(
            {"cell": F.col("cells")[0], "floor": lit(_NO_COSINE_THRESHOLD)}
        ),
        index.members,
        top,
    )
    initial_matches = materialize(
        _select_top_neighbours(initial_matches, top), "neighbours"
    )
    thresholds = initial_matches.where(F.col("pos") == top - 1).select(
        "cust_id", F.col("cosine").alias("floor")
    )
    with_thresholds = queries.join(thresholds, "cust_id", "left").fillna(
        _NO_COSINE_THRESHOLD, ["floor"]
    )
    extra_matches = _search_cells(
        with_thresholds.withColumn("cell", explode(F.slice("cells", 2, n_probes))),
        index.members,
        top,
    )
    return _select_top_neighbours(
        initial_matches.drop("pos").unionByName(extra_matches), top
    ).select("cust_id", "pos", "other_cust_id", "cosine")


def _get_neighbour_candidates(vectors: DataFrame, top: int) -> DataFrame:
    """Keep the ``top + 1`` lowest ids per distinct vector. Ties are broken by lower id, so the rest never qualify."""
    # The hash is the first key only because integers sort faster than arrays.
    hashed = vectors.withColumn("hash", xxhash64("features"))
    return top_n_per_group(hashed, ["hash", "features"], ["cust_id"], top + 1).select(
        "cust_id", "features"
    )


def _select_top_neighbours(pairs: DataFrame, top: int) -> DataFrame:
    return top_n_per_group(pairs, ["cust_id"], [desc("cosine"), "other_cust_id"], top)


class _IvfIndex:
    """Inverted-file index of (cust_id, features) vectors in non-empty cells. ``members`` is (cell, id, features).

    Centroids are seeded by hash sampling, so dense regions get more, then updated to the mean of their members. Large
    sets of centroids are indexed recursively, so a search takes one extra level for every ``size``-fold growth.
    """

    def __init__(self, vectors: DataFrame, rank: int, size: int) -> None:
        self._rank, self._size = rank, size
        (min_id,) = vectors.agg(F.min("cust_id")).first()
        is_sampled = hash_bucket(size, "cust_id", lit(vectors.count())) == 0
        seeds = vectors.where(is_sampled | (F.col("cust_id") == min_id)).toDF(
            "cell", "features"
        )
        self._move_to(seeds)
        means = (
            self._assign(vectors)
            .groupBy("cell")
            .agg(mean_vector("features", rank).alias("mean"))
        )
        centroid = when(is_nonzero("mean"), F.col("mean")).otherwise(F.col("features"))
        self._move_to(
            normalize_vectors(
                means.join(seeds, "cell").select("cell", centroid.alias("features")),
                rank,
            )
        )
        self.members = materialize(self._assign(vectors), "members")
        self._move_to(
            self._centres.join(self.members.select("cell").distinct(), "cell")
        )

    def nearest(self, customers: DataFrame, n_cells: int) -> DataFrame:
        """Return (cust_id, features, cells) with each customer's ``n_cells`` nearest cells, nearest first."""
        if self._above is None:
            queries = customers.withColumn("own", F.col("features"))
            centroids = self._centres.toDF("id", "features")
            matches = find_top_matches(
                queries, "cust_id", centroids, MatchParams(n_cells, with_scores=False)
            )
            return matches.select(
                "cust_id",
                F.col("own").alias("features"),
                F.col("matches").alias("cells"),
            )
        parent_cells = materialize(
            self._above.nearest(customers, max(n_cells, _TOP_LEVEL_CELLS)), "queries"
        )
        probes = parent_cells.withColumn("cell", explode("cells")).withColumn(
            "floor", lit(_NO_COSINE_THRESHOLD)
        )
        matches = _select_top_neighbours(
            _search_cells(probes, self._above.members, n_cells, skip_own_id=False),
            n_cells,
        )
        cells = sort_array(collect_list(struct("pos", "other_cust_id")))[
            "other_cust_id"
        ]
        return customers.join(
            matches.groupBy("cust_id").agg(cells.alias("cells")), "cust_id"
        )

    def _move_to(self, centroids: DataFrame) -> None:
        centroid_table = ScratchTable(centroids, "cells")
        self._centres, self._above = centroid_table.rows, None
        if centroid_table.count > _TOP_LEVEL_CELLS * self._size:
            self._above = _IvfIndex(
                centroid_table.rows.toDF("cust_id", "features"), self._rank, self._size
            )

    def _assign(self, vectors: DataFrame) -> DataFrame:
        return (
            self.nearest(vectors, 1)
            .select(F.col("cells")[0], "cust_id", "features")
            .toDF("cell", "id", "features")
        )


def _find_exact_neighbours(
    few: DataFrame, candidates: DataFrame, top: int
) -> DataFrame:
    def search_batches(
        batches: Iterable[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        queries = queries.rename_columns({"id": "cust_id"}).to_batches()
        for batch in filter(len, batches):
            yield from _search_tile(
                queries,
                pa.table(batch).rename_columns({"cust_id": "id"}).sort_by("id"),
                top,
            )

    queries = Catalogue(
        few.toDF("id", "features").withColumn("floor", lit(_NO_COSINE_THRESHOLD))
    )
    return materialize(
        _select_top_neighbours(
            queries.sweep(candidates, "cust_id", search_batches, _PAIRS_SCHEMA), top
        ),
        "truth",
    )


def _calibrate_probe_count(
    few: DataFrame, ground_truth: DataFrame, index: _IvfIndex, recall: float
) -> int:
    """Return the number of cells to probe to reach the target ``recall`` on the calibration sample ``few``."""
    neighbour_cells = ground_truth.join(
        index.members.select(F.col("id").alias("other_cust_id"), "cell"),
        "other_cust_id",
    )
    max_probes = 64
    while True:
        probe_depth = coalesce(
            nullif(array_position("cells", F.col("cell")), lit(0)), lit(max_probes + 1)
        )
        (n_probes,) = (
            neighbour_cells.join(index.nearest(few, max_probes), "cust_id")
            .agg(percentile_approx(probe_depth, recall))
            .first()
        )
        if n_probes <= max_probes:
            return n_probes
        max_probes *= 4


def _search_cells(
    queries: DataFrame, members: DataFrame, top: int, skip_own_id: bool = True
) -> DataFrame:
    """Compare (cell, cust_id, features, floor) queries with their cell's members, splitting large cells into tiles."""
    tile_rows = _SEARCH_TILE_FACTOR * TILE_ROWS.of(queries.sparkSession)
    query_blocks, member_blocks = (
        df.groupBy("cell").agg(ceil_div(count("*"), tile_rows).alias(col_name))
        for df, col_name in ((queries, "row_blocks"), (members, "item_blocks"))
    )
    block_counts = broadcast_if_small(
        query_blocks.join(member_blocks, "cell").hint("rebalance")
    )
    queries = lookup(
        queries.select("cell", "cust_id", "features", "floor"), block_counts, "cell"
    )
    kernel = partial(_search_tile, top=top, skip_own_id=skip_own_id)
    return apply_tiled_kernel(
        queries,
        lookup(members, block_counts, "cell"),
        "cust_id",
        kernel,
        _PAIRS_SCHEMA,
        ["cell"],
    )


def _search_tile(
    queries: Iterable[pa.RecordBatch],
    members: pa.Table,
    top: int,
    skip_own_id: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``top`` members with a cosine of at least ``floor``. ``members`` must be sorted by id."""
    member_ids = np.asarray(members["id"])
    member_matrix = np.ascontiguousarray(to_matrix(members["features"]).T)
    chunk_starts = np.arange(0, len(member_ids), max(1, len(member_ids) // (4 * top)))
    for block in split_into_blocks(queries, len(member_ids)):
        cust_ids = np.asarray(block["cust_id"])
        thresholds = np.asarray(block["floor"])
        cosines = to_matrix(block["features"]) @ member_matrix
        if skip_own_id:
            self_idx, is_member = find(member_ids, cust_ids)
            cosines[is_member, self_idx[is_member]] = -np.inf
        if len(chunk_starts) > top:
            # The k-th largest chunk maximum is a lower bound on the k-th best cosine, leaving few extra pairs to sort.
            chunk_maxima = np.maximum.reduceat(cosines, chunk_starts, axis=1)
            thresholds = np.maximum(
                thresholds, np.partition(chunk_maxima, -top, axis=1)[:, -top]
            )
        row, col = np.divmod(
            np.flatnonzero(cosines >= thresholds[:, None]), len(member_ids)
        )
        sorted_idx = np.lexsort((-cosines[row, col], row))
        top_idx = sorted_idx[np.arange(len(row)) - np.searchsorted(row, row) < top]
        row, col = row[top_idx], col[top_idx]
        yield pa.record_batch(
            {
                "cust_id": cust_ids[row],
                "other_cust_id": member_ids[col],
                "cosine": cosines[row, col],
            }
        )
