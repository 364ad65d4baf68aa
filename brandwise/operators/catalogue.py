"""Score vectors against a catalogue of vectors without materializing a row per pair.

Each task computes scores in small matrix blocks and reduces them before emitting any output.
A small catalogue is broadcast, so scoring needs no shuffle. A large one is partitioned into tiles,
and the per-tile results are merged for each row. Both strategies give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    flatten,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from brandwise.functions.arrow import from_ragged, find_id_positions, to_matrix
from brandwise.functions.numbers import hash_bucket, explode_buckets, rounded_sort_key
from brandwise.operators.skew import collect_if_small, ensure_parallelism
from brandwise.session import TILE_ROWS
from brandwise.sources.scratch import ScratchTable

# Takes row batches and a catalogue partition sorted by id. The partition is empty only if the catalogue is empty.
Kernel = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]

_SCORES_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class MatchParams:
    """Parameters for selecting each row's top items.

    The score is the double-precision dot product, or cosine similarity if ``cosine`` is set. Scores tie if they are
    equal, or equal when rounded to ``decimals`` places. ``top`` limits the matches per row, and ``exclude`` names an
    array column of ids to exclude.
    """

    top: int | None = None
    exclude: str | None = None
    cosine: bool = False
    decimals: int | None = None
    with_scores: bool = True


class Catalogue:
    """The (id, features, ...) items against which every row of another table is scored."""

    def __init__(self, items: DataFrame) -> None:
        collected = collect_if_small(items)
        self.is_tiled = collected is None
        if self.is_tiled:
            self._stored = ScratchTable(items, "catalogue")
        else:
            self._shared = items.sparkSession.sparkContext.broadcast(
                collected.sort_by("id")
            )

    def sweep(
        self, df: DataFrame, key: str, kernel: Kernel, schema: StructType | str
    ) -> DataFrame:
        """Apply the kernel so that each (row, item) pair is processed exactly once."""
        if not self.is_tiled:
            broadcast_items = self._shared
            return ensure_parallelism(df).mapInArrow(
                lambda batches: kernel(batches, broadcast_items.value), schema
            )
        tile_size = TILE_ROWS.of(df.sparkSession)
        stored = ScratchTable(df, "scored")
        grid = {
            "row_blocks": lit(max(1, math.ceil(stored.count / tile_size))),
            "item_blocks": lit(max(1, math.ceil(self._stored.count / tile_size))),
        }
        return apply_tiled_kernel(
            stored.rows.withColumns(grid),
            self._stored.rows.withColumns(grid),
            key,
            kernel,
            schema,
        )


def apply_tiled_kernel(
    df: DataFrame,
    items: DataFrame,
    key: str,
    kernel: Kernel,
    schema: StructType | str,
    group_by: Iterable[str] = (),
) -> DataFrame:
    """Apply the kernel to a grid of tiles, sized by the ``row_blocks`` and ``item_blocks`` columns of both inputs.

    With ``group_by``, rows are paired only with items that match on those columns, and each group has its own grid.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    row_blocks = col("row_blocks")
    item_blocks = col("item_blocks")
    df = df.withColumn("_row", hash_bucket(row_blocks, key)).withColumn(
        "_item", explode_buckets(item_blocks)
    )
    items = items.withColumn("_row", explode_buckets(row_blocks)).withColumn(
        "_item", hash_bucket(item_blocks, "id")
    )

    def process_tile(tile_rows: pa.Table, tile_items: pa.Table) -> pa.Table:
        results = (
            kernel(tile_rows.to_batches(), tile_items.sort_by("id"))
            if tile_items.num_rows
            else ()
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    df, items = (
        side.drop("row_blocks", "item_blocks").groupBy(*group_by, "_row", "_item")
        for side in (df, items)
    )
    return df.cogroup(items).applyInArrow(process_tile, schema)


def find_top_matches(
    df: DataFrame, key: str, items: DataFrame, matching: MatchParams = MatchParams()
) -> DataFrame:
    """Replace each row's ``features`` with the ids (``matches``) and ``scores`` of its top items, highest score first.

    Ties are broken by ascending id. ``key`` must be unique; all other columns pass through.
    """
    catalogue = Catalogue(items)
    task_params = (
        replace(matching, with_scores=True) if catalogue.is_tiled else matching
    )
    passthrough_cols = [
        name for name in df.columns if name not in ("features", matching.exclude)
    ]
    schema = StructType([df.schema[name] for name in passthrough_cols]).add(
        "matches", ArrayType(LongType())
    )
    if task_params.with_scores:
        schema = schema.add("scores", ArrayType(DoubleType()))
    matches = catalogue.sweep(
        df,
        key,
        partial(_match_batches, carried=passthrough_cols, matching=task_params),
        schema,
    )
    return _merge_tiles(matches, key, matching) if catalogue.is_tiled else matches


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], n_items: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose score matrix against ``n_items`` items fits in a few megabytes."""
    block_size = max(1, _SCORES_PER_BLOCK // max(1, n_items))
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            yield batch.slice(start, block_size)


def dot_products(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute ``rows @ columns`` with the same summation order for every cell, so equal vectors tie exactly.

    BLAS may use a different order for cells at the edge of a block, as may einsum for a single column.
    """
    if columns.shape[1] == 1:
        return dot_products(rows, np.repeat(columns, 2, axis=1))[:, :1]
    return np.einsum("ik,kj->ij", rows, np.ascontiguousarray(columns))


def top_k_per_row(
    scores: np.ndarray, ids: np.ndarray, top: int | None, decimals: int | None = None
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the ids and scores of each row's top columns, excluding ``-inf``. Ties go to the lower column index."""
    cost = -scores if decimals is None else -np.rint(scores * 10.0**decimals)
    order = _partial_argsort(cost, top)
    top_scores = np.take_along_axis(scores, order, axis=1)
    is_valid = top_scores > -np.inf
    lengths = is_valid.sum(axis=1)
    return from_ragged(lengths, ids[order][is_valid]), from_ragged(
        lengths, top_scores[is_valid]
    )


def _partial_argsort(cost: np.ndarray, top: int | None) -> np.ndarray:
    """Return the first ``top`` indices of each row's stable argsort, without sorting the rest."""
    if top is None or top >= cost.shape[1]:
        return np.argsort(cost, axis=1, kind="stable")
    cutoff = np.partition(cost, top - 1, axis=1)[:, top - 1, None]
    top_mask = cost <= cutoff
    # Break ties at the cutoff by ascending column index.
    overflow_rows = np.flatnonzero(np.count_nonzero(top_mask, axis=1) > top)
    tied = cost[overflow_rows] == cutoff[overflow_rows]
    remaining_slots = top - (cost[overflow_rows] < cutoff[overflow_rows]).sum(
        axis=1, keepdims=True
    )
    top_mask[overflow_rows] &= ~tied | (tied.cumsum(axis=1) <= remaining_slots)
    columns = (np.flatnonzero(top_mask) % cost.shape[1]).reshape(-1, top)
    order = np.argsort(np.take_along_axis(cost, columns, axis=1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, axis=1)


def _match_batches(
    batches: Iterable[pa.RecordBatch],
    items: pa.Table,
    carried: list[str],
    matching: MatchParams,
) -> Iterator[pa.RecordBatch]:
    ids = np.asarray(items["id"], dtype=np.int64)
    item_matrix = (
        np.ascontiguousarray(to_matrix(items["features"]).T) if len(ids) else None
    )

    def score_block(block: pa.RecordBatch) -> np.ndarray:
        if item_matrix is None:
            return np.empty((block.num_rows, 0))
        vectors = to_matrix(block["features"])
        scores = dot_products(vectors, item_matrix)
        if matching.cosine:
            scores /= np.outer(
                np.linalg.norm(vectors, axis=1), np.linalg.norm(item_matrix, axis=0)
            )
        if matching.exclude:
            scores[find_id_positions(block[matching.exclude], ids)] = -np.inf
        return scores

    for block in split_into_blocks(batches, len(ids)):
        matches, scores = top_k_per_row(
            score_block(block), ids, matching.top, matching.decimals
        )
        matched = block.select(carried).append_column("matches", matches)
        yield (
            matched.append_column("scores", scores) if matching.with_scores else matched
        )


def _merge_tiles(tile_matches: DataFrame, key: str, matching: MatchParams) -> DataFrame:
    def make_entry(item_id: Column, score: Column) -> Column:
        cost = (
            -score
            if matching.decimals is None
            else -rounded_sort_key(score, matching.decimals)
        )
        return struct(cost.alias("cost"), item_id.alias("id"), score.alias("score"))

    passthrough_cols = tile_matches.columns[:-2]
    entries = sort_array(
        flatten(collect_list(zip_with("matches", "scores", make_entry)))
    )
    merged = tile_matches.groupBy(key).agg(
        (entries if matching.top is None else F.slice(entries, 1, matching.top)).alias(
            "entries"
        ),
        *[first(name).alias(name) for name in passthrough_cols if name != key],
    )
    matched = merged.select(
        *passthrough_cols,
        col("entries.id").alias("matches"),
        col("entries.score").alias("scores"),
    )
    return matched if matching.with_scores else matched.drop("scores")
