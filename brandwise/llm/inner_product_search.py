"""Exact top-k inner product search with norm-based and SVD partial product pruning (Li et al., 2017).

Item vectors are sorted by descending norm and partitioned into bands. By Cauchy-Schwarz, a query can terminate once
its norm times the item norm falls below its k-th best score. Queries and items are also rotated onto the singular
vectors of the items, which concentrates most of each inner product in the leading dimensions. The partial product over
those dimensions plus the product of the tail norms is an upper bound on the score; the exact integer product is
computed only for pairs that this bound does not prune.

The highest-norm vectors are broadcast to give each query a lower bound on its k-th best score, which determines how
many bands it must scan. Query blocks are then cogrouped with those bands into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from brandwise.functions.arrow import coalesce_batches, to_ragged
from brandwise.functions.numbers import (
    hash_bucket,
    explode_buckets,
    floor_div,
    is_finite,
)
from brandwise.llm.frames import (
    LookupTable,
    deduplicate_by_id,
    materialize,
    with_struct_fields,
)
from brandwise.llm.workers import WorkerLocal, make_batch_udf
from brandwise.operators.ordering import add_row_numbers, top_n_per_group

_HIGHEST = np.iinfo(np.int64).max
_LOWEST = -np.iinfo(np.int64).max
# Tolerance for floating-point error: bounds are widened by this fraction of the product of the norms.
_SLACK = 1e-9
# Maximum number of band boundary norms to broadcast, sampled at even intervals.
_MOST_MARKS = 1 << 16
_QUERIES_AT_ONCE = 1024
_VECTORS_AT_ONCE = 512
_COMPONENTS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SearchPlan:
    """Tuning parameters: band, query block and broadcast sizes, and the energy fraction in the leading dimensions.

    They affect speed and memory only. The band size is reduced if there would be fewer bands than cores.
    """

    band_rows: int = 8192
    block_rows: int = 8192
    leading_rows: int = 2048
    head_energy: float = 0.8


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_valid = forall(vector, lambda x: coalesce(is_finite(x), lit(False)))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Return each query's ``k`` highest inner products as (query_id, rank, vec_id, score), ranked from 1.

    Both inputs have (vec_id, vector) with integer components. A query never matches its own id, and matches all other
    vectors if there are fewer than ``k``. Ties go to the smaller id. Rows with a null id, vector or component are
    dropped, and rows are deduplicated by id. Shorter vectors are zero-padded. Scores that overflow 64 bits are
    clamped. Other columns are ignored, and an empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items, valid_queries = (
        materialize(_prepare_vectors(df), "vectors", width=F.max(size("vector")))
        for df in (vectors, queries)
    )
    rows_per_core = (
        items.count // vectors.sparkSession.sparkContext.defaultParallelism + 1
    )
    plan = replace(plan, band_rows=min(plan.band_rows, rows_per_core))
    with items, valid_queries:
        width = max(items.measured["width"] or 1, valid_queries.measured["width"] or 1)
        rotation = WorkerLocal(
            vectors.sparkSession,
            _Rotation,
            *_singular_basis(items.rows, width, plan.head_energy),
        )
        sorted_items = add_row_numbers(items.rows, [desc("length"), "vec_id"], "place")
        sorted_items = sorted_items.withColumn(
            "band", floor_div(col("place"), plan.band_rows).cast("int")
        )
        routed = _with_score_lower_bounds(
            valid_queries.rows, sorted_items, rotation, k, plan
        ).where(col("bands") > 0)
        routed = materialize(
            routed.withColumn(
                "block",
                hash_bucket(valid_queries.count // plan.block_rows + 1, "vec_id"),
            ),
            "queries",
        )

    def search_tile(block, band):
        top_k = _search(
            rotation.get().of(block),
            rotation.get().of(band),
            np.asarray(block["floor"]),
            k,
        )
        return pa.table(
            {
                "query_id": block["vec_id"].take(top_k.query),
                "vec_id": top_k.vec_id,
                "score": top_k.score,
            }
        )

    bands_per_block = routed.rows.groupBy("block").agg(F.max("bands").alias("bands"))
    tiles = LookupTable(
        bands_per_block.select("block", explode_buckets(col("bands")).alias("band")),
        "tiles",
    )
    blocks = routed.rows.select(
        "block",
        explode_buckets(col("bands")).alias("band"),
        "vec_id",
        "vector",
        "floor",
    )
    bands = tiles.joined_to(sorted_items, "band").select(
        "block", "band", "vec_id", "vector"
    )
    cogrouped = blocks.groupBy("block", "band").cogroup(bands.groupBy("block", "band"))
    candidates = cogrouped.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", (col("pos") + 1).alias("rank"), "vec_id", "score")


class _Vectors(NamedTuple):
    ids: np.ndarray
    exact: np.ndarray
    length: np.ndarray
    head: np.ndarray
    tail_length: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _Vectors:
        return _Vectors(*(array[rows] for array in self))


class _Rotation(NamedTuple):
    basis: np.ndarray
    head: int

    def of(self, rows: pa.Table) -> _Vectors:
        exact = _to_padded_matrix(rows["vector"], len(self.basis))
        rotated = exact.astype(np.float64) @ self.basis
        norms, tail_norms = (
            np.linalg.norm(matrix, axis=1)
            for matrix in (rotated, rotated[:, self.head :])
        )
        return _Vectors(
            np.asarray(rows["vec_id"]),
            exact,
            norms,
            rotated[:, : self.head],
            tail_norms,
        )


class _Matches(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = deduplicate_by_id(typed, "vec_id").where(
        forall("vector", lambda x: x.isNotNull())
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return valid.withColumn("length", sqrt(squared_norm))


def _singular_basis(
    items: DataFrame, width: int, energy_fraction: float
) -> tuple[np.ndarray, int]:
    """Return the items' right singular vectors, via their Gram matrix, and how many capture ``energy_fraction``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in coalesce_batches(batches, 8 << 20):
            matrix = _to_padded_matrix(batch["vector"], width).astype(np.float64)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    cells = items.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cell_sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(
        np.asarray(cell_sums["cell"]), np.asarray(cell_sums["value"]), width * width
    )
    basis, energies, _ = np.linalg.svd(gram.reshape(width, width).astype(np.float64))
    return (
        basis,
        int(np.searchsorted(np.cumsum(energies), energy_fraction * energies.sum())) + 1,
    )


def _with_score_lower_bounds(
    query_df: DataFrame,
    sorted_items: DataFrame,
    rotation: WorkerLocal,
    k: int,
    plan: SearchPlan,
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's k-th best score, and ``bands``, the number of bands to scan."""

    def build_worker_state(seed_items, boundary_norms):
        return rotation.get().of(seed_items), boundary_norms

    def compute_initial_bounds(ids, vectors):
        seed_items, boundary_norms = worker_state.get()
        queries = rotation.get().of(pa.table({"vec_id": ids, "vector": vectors}))
        lower_bounds = np.full(len(ids), -np.inf)
        _update_lower_bounds(
            lower_bounds, _search(queries, seed_items, lower_bounds, k), k
        )
        min_norms = np.divide(
            lower_bounds,
            queries.length * (1 + _SLACK),
            out=np.zeros(len(ids)),
            where=lower_bounds > 0,
        )
        return lower_bounds, np.minimum(
            np.searchsorted(-boundary_norms, -min_norms, side="right") * stride, n_bands
        )

    n_bands = math.ceil(sorted_items.count() / plan.band_rows)
    stride = n_bands // _MOST_MARKS + 1
    seed_items = (
        sorted_items.where(col("place") < plan.leading_rows)
        .select("vec_id", "vector")
        .toArrow()
    )
    band_starts = (
        sorted_items.where(col("place") % (stride * plan.band_rows) == 0)
        .select("length")
        .toArrow()
    )
    worker_state = WorkerLocal(
        query_df.sparkSession,
        build_worker_state,
        seed_items,
        -np.sort(-np.asarray(band_starts["length"])),
    )
    bounds = make_batch_udf(compute_initial_bounds, "floor double, bands bigint")(
        "vec_id", "vector"
    )
    return with_struct_fields(query_df, bounds, ["floor", "bands"])


def _search(
    queries: _Vectors, items: _Vectors, lower_bounds: np.ndarray, k: int
) -> _Matches:
    """Return each query's top ``k`` items among those that meet its lower bound, sorted by query and rank."""
    items = items.take(np.argsort(-items.length, kind="stable"))
    results = [_Matches(*np.empty((3, 0), np.int64))]
    for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        top_k = _scan(queries.take(chunk), items, lower_bounds[chunk].copy(), k)
        results.append(top_k._replace(query=top_k.query + start))
    return _Matches(*map(np.concatenate, zip(*results)))


def _scan(
    queries: _Vectors, items_by_norm_desc: _Vectors, lower_bounds: np.ndarray, k: int
) -> _Matches:
    top_k = _Matches(*np.empty((3, 0), np.int64))
    for start in range(0, len(items_by_norm_desc.ids), _VECTORS_AT_ONCE):
        items = items_by_norm_desc.take(slice(start, start + _VECTORS_AT_ONCE))
        norm_bounds = queries.length * items.length[0]
        thresholds = lower_bounds - _SLACK * norm_bounds
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        upper_bounds = queries.head[active] @ items.head.T + np.outer(
            queries.tail_length[active], items.tail_length
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        query_idx = active[rows]
        vec_id = items.ids[columns]
        scores = _exact_products(queries, items, query_idx, columns)
        is_candidate = ((scores >= thresholds[query_idx]) | (scores == _HIGHEST)) & (
            vec_id != queries.ids[query_idx]
        )
        candidates = (
            query_idx[is_candidate],
            vec_id[is_candidate],
            scores[is_candidate],
        )
        top_k = _top_k_per_query(
            _Matches(*map(np.concatenate, zip(top_k, candidates))), k
        )
        _update_lower_bounds(lower_bounds, top_k, k)
    return top_k


def _exact_products(
    queries: _Vectors, items: _Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    may_overflow = queries.length.max() * items.length.max() >= 2.0**62
    chunk_size = _COMPONENTS_AT_ONCE // queries.exact.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        left = queries.exact[rows[chunk]]
        right = items.exact[columns[chunk]]
        if may_overflow:
            scores[chunk] = (
                (left.astype(object) * right.astype(object))
                .sum(axis=1)
                .clip(_LOWEST, _HIGHEST)
            )
        else:
            scores[chunk] = np.einsum("ij,ij->i", left, right)
    return scores


def _top_k_per_query(matches: _Matches, k: int) -> _Matches:
    order = np.lexsort((matches.vec_id, -matches.score, matches.query))
    top_k_idx = order[_rank_within_query(matches.query[order]) < k]
    return _Matches(*(array[top_k_idx] for array in matches))


def _update_lower_bounds(lower_bounds: np.ndarray, top_k: _Matches, k: int) -> None:
    is_kth = (_rank_within_query(top_k.query) == k - 1) & (top_k.score > _LOWEST)
    np.maximum.at(lower_bounds, top_k.query[is_kth], top_k.score[is_kth])


def _rank_within_query(sorted_queries: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_queries)) - np.searchsorted(
        sorted_queries, sorted_queries
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lengths, values = to_ragged(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
