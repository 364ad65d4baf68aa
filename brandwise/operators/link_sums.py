"""Aggregate source vectors per target over a weighted edge list: a sparse-by-dense matrix product.

Joining vectors to edges would shuffle one vector copy per edge. Instead, each target's edges are packed once into an
adjacency list. If the vectors are small enough they are broadcast, and the product needs no shuffle. Otherwise the
adjacency lists are grouped into tiles of bounded size, and each vector is shuffled once to each tile that needs it.

Hot targets are all salted with the same hash of the source. A source's edges to hot targets, which are most of its
edges in skewed data, therefore share one tile and one copy of its vector. The partial sums are merged afterwards.

In a source-to-target-to-source iteration, target vectors are only needed in the task that computes them. That task
pre-aggregates them by source, so shuffle size scales with the number of sources rather than the number of edges.
Sums can be much wider than a vector, so edges to sources with few edges in the task are shuffled unaggregated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pandas import factorize
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brandwise.functions.arrow import (
    find,
    from_matrix,
    coalesce_batches,
    start_offsets,
    to_matrix,
    to_ragged,
)
from brandwise.functions.numbers import hash_bucket, total
from brandwise.operators.skew import (
    collect_if_small,
    find_hot_groups,
    lookup,
    lookup_totals,
    ensure_parallelism,
)
from brandwise.session import GROUP_ROWS
from brandwise.sources.scratch import ScratchTable

# For m targets with n edges each: weights (m, n) and source vectors (m, n, width) -> additive sums (m, d).
Accumulate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Final sums (m, d), followed by any target attribute columns -> the output columns after ``target``.
Finish = Callable[..., list[pa.Array]]
# Takes tiles of adjacency lists and their source vectors, sorted by source.
_TileKernel = Callable[[Iterable[pa.Table], pa.Table], Iterator[pa.RecordBatch]]
# Unique ids in ascending order, and one row of sums per id.
_Totals = tuple[np.ndarray, np.ndarray]
# A tile, the target vector of each row, and the subset of those vectors that belong to a target's first row.
_Solved = tuple[pa.Table, np.ndarray, np.ndarray]

_VALUES_PER_TILE = 1 << 24
_VALUES_PER_BATCH = 1 << 17
_TARGETS_PER_BATCH = 2048
_MIN_EDGES_PER_TASK = 10_000
_COALESCE_BYTES = 4 << 20
# A task flushes its per-source sums once the buffer holds this many values.
_MAX_BUFFERED_SUMS = 1 << 23
# The equivalent flush threshold for the vectors of unaggregated edges.
_MAX_BUFFERED_UNAGGREGATED = 1 << 22
_SUMS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ReverseAggregation:
    """Defines how target vectors are aggregated into the output ``columns`` of each source.

    ``common`` reduces vectors (m, width) to global sums (d) that are added to every source, regardless of its edges.
    """

    accumulate: Accumulate
    finish: Finish
    columns: str
    common: Callable[[np.ndarray], np.ndarray] | None = None


@dataclass(frozen=True)
class _Edges:
    """A task-local edge list: each edge's source, weight and target, the last as a row index into ``vectors``."""

    sources: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, vectors: np.ndarray) -> _Edges:
        lengths, sources = to_ragged(tile["source"])
        return cls(
            sources,
            to_ragged(tile["weight"])[1],
            np.repeat(np.arange(len(lengths)), lengths),
            vectors,
        )

    def __len__(self) -> int:
        return len(self.sources)

    def where(self, indexer: np.ndarray) -> _Edges:
        return _Edges(
            self.sources[indexer],
            self.weights[indexer],
            self.targets[indexer],
            self.vectors,
        )

    def plus(self, other: _Edges | None) -> _Edges:
        if not other:
            return self
        return _Edges(
            np.concatenate([self.sources, other.sources]),
            np.concatenate([self.weights, other.weights]),
            np.concatenate([self.targets, len(self.vectors) + np.arange(len(other))]),
            np.vstack([self.vectors, other.vectors[other.targets]]),
        )

    def added_to(
        self, totals: _Totals | None, accumulate: Accumulate
    ) -> _Totals | None:
        if not self:
            return totals
        by_source = self.where(np.argsort(self.sources, kind="stable"))
        ids, counts = np.unique(by_source.sources, return_counts=True)
        rows, sums = zip(
            *_sum_adjacency_lists(
                counts, by_source.weights, by_source.targets, self.vectors, accumulate
            )
        )
        return _merge_totals(
            totals, ids, np.vstack(sums)[np.argsort(np.concatenate(rows))]
        )


class SourceVectors:
    """Materialized (key, vector) rows: broadcast if small enough, otherwise written to a scratch table.

    Exactly one of ``held`` and ``stored`` is set. ``count`` is the row count, if known in advance.
    """

    def __init__(
        self, vectors: DataFrame, width: int, count: int | None = None
    ) -> None:
        self._spark = vectors.sparkSession
        self._schema = vectors.schema
        vectors = vectors.toDF("source", "features")
        collected = collect_if_small(vectors, row_bytes=8 * width + 16, count=count)
        self.held = None if collected is None else collected.sort_by("source")
        self.stored = ScratchTable(vectors, "vectors") if collected is None else None
        self.broadcast = (
            None if collected is None else self._spark.sparkContext.broadcast(self.held)
        )

    def rows(self) -> DataFrame:
        """Return the vectors with their original column names, without recomputing them."""
        if self.stored:
            return self.stored.rows.toDF(*self._schema.names)
        return self._spark.createDataFrame(
            self.held.rename_columns(self._schema.names), self._schema
        )

    def release(self) -> None:
        """Free the broadcast or scratch table. Call only after all products using these vectors are materialized."""
        if self.stored:
            self.stored.drop()
        else:
            self.broadcast.destroy()


class EdgeTiles:
    """Tiled adjacency lists, built once and reused across products with vectors of length ``width``.

    ``links`` has three columns: target, source and weight. Results keep the target column's name.
    Passing ``max_degree``, the maximum number of edges per target, may allow hot key detection to be skipped.
    """

    def __init__(
        self, links: DataFrame, width: int, max_degree: float = math.inf
    ) -> None:
        spark, (self._target_name, self._source_name, _) = (
            links.sparkSession,
            links.columns,
        )
        links = links.toDF("target", "source", "weight")
        edges_per_tile = max(1, min(GROUP_ROWS.of(spark), _VALUES_PER_TILE // width))
        hot_targets = (
            find_hot_groups(links, ["target"], edges_per_tile)
            if max_degree > edges_per_tile
            else None
        )
        adjacency = (
            _salt_hot_targets(links, hot_targets, edges_per_tile)
            .groupBy("target", "salt")
            .agg(sort_array(collect_list(struct("source", "weight"))).alias("links"))
            .select("target", "salt", "links.source", "links.weight")
        )
        scratch_table = ScratchTable(
            ensure_parallelism(adjacency), "links", links=total(size("source"))
        )
        n_edges = scratch_table.measured["links"]
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_edges // _MIN_EDGES_PER_TASK
        )
        n_tiles = max(1, parallelism, math.ceil(n_edges / edges_per_tile))
        self.width = width
        self._packed = scratch_table.rows.withColumns(
            {
                "salted": col("salt").isNotNull(),
                "tile": coalesce("salt", hash_bucket(n_tiles, "target")),
            }
        )
        self._has_hot_targets = hot_targets is not None
        self._target_type = links.schema["target"].dataType.simpleString()
        self._source_type = links.schema["source"].dataType.simpleString()
        self._parts = StructType.fromDDL(
            f"bucket int, source {self._source_type}, sums array<double>, weight double"
        )
        self._buckets = min(
            n_tiles, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._slab_bytes = min(_COALESCE_BYTES, 16 * _VALUES_PER_TILE // width)
        self._scratch = [scratch_table]

    def combine(
        self,
        sources: SourceVectors,
        accumulate: Accumulate,
        finish: Finish,
        columns: str,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate the source vectors of each target into the given ``columns``.

        Edges whose source has no vector are passed to ``accumulate`` with a zero weight and vector. ``beside`` holds
        target attributes, at most one row per target. They are passed to ``finish`` to avoid shuffling wide sums.
        """
        if beside is not None:
            beside = beside.withColumnRenamed(self._target_name, "target")
        result = self._sum_rows(
            sources, accumulate, finish, columns, salted=False, beside=beside
        )
        if self._has_hot_targets:
            partial_sums = self._sum_rows(
                sources, accumulate, as_vectors, "sums array<double>", salted=True
            )
            result = result.unionByName(
                _merge_partial_sums(partial_sums, finish, result.schema, beside)
            )
        return result.withColumnRenamed("target", self._target_name)

    def multiply(self, sources: SourceVectors) -> DataFrame:
        """Compute each target's ``features`` as the weighted sum of its source vectors."""
        return self.combine(
            sources, weighted_sums, as_vectors, "features array<double>"
        )

    def there_and_back(
        self,
        sources: SourceVectors,
        accumulate: Accumulate,
        solve: Callable[[np.ndarray], np.ndarray],
        reverse_agg: ReverseAggregation,
    ) -> DataFrame:
        """Compute target vectors from their sums with ``solve``, then aggregate them by source with ``reverse_agg``."""
        width = self.width
        n_buckets = self._buckets
        arrow_schema = to_arrow_schema(self._parts)

        def solve_tile(tile: pa.Table, vectors: pa.Table) -> _Solved:
            target_vectors = np.empty((tile.num_rows, width))
            for rows, sums in _tile_sums(tile, vectors, width, accumulate):
                target_vectors[rows] = solve(sums)
            return tile, target_vectors, target_vectors

        def preaggregate(
            tiles: Iterable[pa.Table], vectors: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return _sums_by_source(
                (solve_tile(tile, vectors) for tile in tiles),
                reverse_agg,
                n_buckets,
                arrow_schema,
            )

        partials = self._run(
            preaggregate, self._packed, sources, self._parts, salted=False
        )
        if self._has_hot_targets:
            partial_sums = self._sum_rows(
                sources, accumulate, as_vectors, "sums array<double>", salted=True
            )
            vector_schema = StructType.fromDDL(
                f"target {self._target_type}, features array<double>"
            )
            hot_vectors = _merge_partial_sums(
                partial_sums, lambda sums: as_vectors(solve(sums)), vector_schema
            )
            partials = partials.union(
                self._sent_back(
                    lookup(self._packed.where("salted"), hot_vectors, "target"),
                    reverse_agg,
                )
            )
        return self._received(partials, reverse_agg)

    def back_from(
        self, vector_fn: Callable[[Column], Column], reverse_agg: ReverseAggregation
    ) -> DataFrame:
        """Run only the reverse aggregation of :meth:`there_and_back`, deriving each target's vector from its key."""
        adjacency = self._packed.withColumn("features", vector_fn(col("target")))
        return self._received(self._sent_back(adjacency, reverse_agg), reverse_agg)

    def drop(self) -> None:
        """Drop the scratch tables. Call only after all products are materialized."""
        for table in self._scratch:
            table.drop()

    @cached_property
    def _routes(self) -> DataFrame:
        """Routing table that maps each source to the tiles that need its vector."""
        routes = self._packed.select(
            col("tile").alias("to_tile"), "salted", explode("source").alias("source")
        )
        self._scratch.append(ScratchTable(routes.distinct(), "routes"))
        return self._scratch[-1].rows

    def _sum_rows(
        self,
        sources: SourceVectors,
        accumulate: Accumulate,
        finish: Finish,
        columns: str,
        salted: bool,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromDDL(f"target {self._target_type}, {columns}")
        arrow_schema = to_arrow_schema(schema)
        width = self.width
        adjacency, attribute_cols = _with_target_attributes(self._packed, beside)

        def sum_tiles(
            tiles: Iterable[pa.Table], vectors: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for tile in tiles:
                target_columns = [
                    tile[name].combine_chunks() for name in ("target", *attribute_cols)
                ]
                for rows, sums in _tile_sums(tile, vectors, width, accumulate):
                    targets, *attributes = (
                        column.take(rows) for column in target_columns
                    )
                    yield pa.record_batch(
                        [targets, *finish(sums, *attributes)], schema=arrow_schema
                    )

        return self._run(sum_tiles, adjacency, sources, schema, salted)

    def _run(
        self,
        kernel: _TileKernel,
        adjacency: DataFrame,
        sources: SourceVectors,
        schema: StructType,
        salted: bool,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)
        chunk_bytes = self._slab_bytes

        def run_cogroup(tile: pa.Table, vectors: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                kernel([tile], vectors.sort_by("source")), arrow_schema
            )

        df = adjacency.where(col("salted") == salted).drop("salt", "salted")
        if broadcast := sources.broadcast:
            return df.mapInArrow(
                lambda batches: kernel(
                    coalesce_batches(batches, chunk_bytes), broadcast.value
                ),
                schema,
            )
        tile_vectors = lookup(
            self._routes.where(col("salted") == salted), sources.stored.rows, "source"
        )
        return (
            df.groupBy("tile")
            .cogroup(tile_vectors.groupBy("to_tile"))
            .applyInArrow(run_cogroup, schema)
        )

    def _sent_back(
        self, adjacency: DataFrame, reverse_agg: ReverseAggregation
    ) -> DataFrame:
        """Compute partial sums per source from adjacency lists that include their target's ``features``."""
        n_buckets = self._buckets
        arrow_schema = to_arrow_schema(self._parts)
        chunk_bytes = self._slab_bytes

        def extract_vectors(tile: pa.Table) -> _Solved:
            vectors = to_matrix(tile["features"])
            return tile, vectors, vectors[np.asarray(tile["is_first"])]

        def preaggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _sums_by_source(
                map(extract_vectors, coalesce_batches(batches, chunk_bytes)),
                reverse_agg,
                n_buckets,
                arrow_schema,
            )

        is_first = lit(True)
        if self._has_hot_targets:
            # A hot target has one row per salt, but must contribute to the global sums only once.
            first_salts = (
                self._packed.where("salted")
                .groupBy("target")
                .agg(F.min("salt").alias("first_salt"))
            )
            adjacency = lookup_totals(adjacency, first_salts, "target", "left")
            is_first = col("salt").eqNullSafe(col("first_salt"))
        df = adjacency.select(
            "source", "weight", "features", is_first.alias("is_first")
        )
        return df.mapInArrow(preaggregate, self._parts)

    def _received(
        self, partials: DataFrame, reverse_agg: ReverseAggregation
    ) -> DataFrame:
        schema = StructType.fromDDL(
            f"source {self._source_type}, {reverse_agg.columns}"
        )
        arrow_schema = to_arrow_schema(schema)

        def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, global_sums = None, 0.0
            for batch in batches:
                aggregated = batch.drop_columns("weight").filter(
                    batch["weight"].is_null()
                )
                if len(
                    global_rows := aggregated.filter(aggregated["source"].is_null())
                ):
                    global_sums = global_sums + to_matrix(global_rows["sums"]).sum(
                        axis=0
                    )
                if len(unaggregated := batch.drop_null()):
                    sources = np.asarray(unaggregated["source"])
                    weights = np.asarray(unaggregated["weight"])
                    edges = _Edges(
                        sources,
                        weights,
                        np.arange(len(unaggregated)),
                        to_matrix(unaggregated["sums"]),
                    )
                    totals = edges.added_to(totals, reverse_agg.accumulate)
                if len(source_rows := aggregated.drop_null().sort_by("source")):
                    ids, offsets = np.unique(
                        np.asarray(source_rows["source"]), return_index=True
                    )
                    totals = _merge_totals(
                        totals,
                        ids,
                        np.add.reduceat(to_matrix(source_rows["sums"]), offsets),
                    )
            for ids, sums in _batch_totals(totals):
                yield pa.record_batch(
                    [pa.array(ids), *reverse_agg.finish(sums + global_sums)],
                    schema=arrow_schema,
                )

        return (
            partials.groupBy("bucket")
            .applyInArrow(merge_bucket, schema)
            .withColumnRenamed("source", self._source_name)
        )


def weighted_sums(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the weighted vector sum per target: the :data:`Accumulate` function for a plain matrix product."""
    return np.einsum("mn,mnw->mw", weights, vectors)


def as_vectors(sums: np.ndarray) -> list[pa.Array]:
    """Return the sums unchanged as one array column: the identity :data:`Finish` function."""
    return [from_matrix(sums)]


def _salt_hot_targets(
    links: DataFrame, hot_targets: DataFrame | None, edges_per_tile: int
) -> DataFrame:
    """Add a ``salt`` to the edges of hot targets, with about ``edges_per_tile`` edges per value; null otherwise."""
    if hot_targets is None:
        return links.withColumn("salt", lit(None).cast("int"))
    n_salts = math.ceil(
        hot_targets.agg(F.sum("group_rows")).first()[0] / edges_per_tile
    )
    salt = when(col("group_rows").isNotNull(), hash_bucket(n_salts, "source"))
    return lookup(links, hot_targets, "target", "left").withColumn("salt", salt)


def _with_target_attributes(
    df: DataFrame, beside: DataFrame | None
) -> tuple[DataFrame, list[str]]:
    """Left join the target attributes in ``beside``, returning the result and the prefixed attribute column names."""
    if beside is None:
        return df, []
    renames = {name: f"further_{name}" for name in beside.columns if name != "target"}
    return df.join(beside.withColumnsRenamed(renames), "target", "left"), list(
        renames.values()
    )


def _merge_partial_sums(
    partial_sums: DataFrame,
    finish: Finish,
    schema: StructType,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Sum (target, sums) rows element-wise, which lets Spark use partial aggregation, then apply ``finish``."""
    arrow_schema = to_arrow_schema(schema)
    totals = (
        partial_sums.select("target", posexplode("sums").alias("index", "value"))
        .groupBy("target", "index")
        .agg(F.sum("value").alias("value"))
        .groupBy("target")
        .agg(sort_array(collect_list(struct("index", "value")))["value"].alias("sums"))
    )
    totals, attribute_cols = _with_target_attributes(totals, beside)

    def finish_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            output_columns = finish(
                to_matrix(batch["sums"]), *(batch[name] for name in attribute_cols)
            )
            yield pa.record_batch(
                [batch["target"], *output_columns], schema=arrow_schema
            )

    return totals.mapInArrow(finish_batches, schema)


def _tile_sums(
    tile: pa.Table, sources: pa.Table, width: int, accumulate: Accumulate
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate the source vectors of each row in the tile, returning batches of (row indices, sums)."""
    (lengths, source_ids), missing_index = to_ragged(tile["source"]), sources.num_rows
    vectors = np.zeros((missing_index + 1, width))
    vector_indices = np.full(len(source_ids), missing_index)
    if sources.num_rows:
        vectors[:missing_index] = to_matrix(sources["features"])
        index, found = find(np.asarray(sources["source"]), source_ids)
        vector_indices[found] = index[found]
    weights = np.where(
        vector_indices == missing_index, 0.0, to_ragged(tile["weight"])[1]
    )
    return _sum_adjacency_lists(lengths, weights, vector_indices, vectors, accumulate)


def _sum_adjacency_lists(
    lengths: np.ndarray,
    weights: np.ndarray,
    vector_indices: np.ndarray,
    vectors: np.ndarray,
    accumulate: Accumulate,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, sums), stacking equal-length lists so that NumPy can process thousands per call."""
    offsets = start_offsets(lengths)
    width = vectors.shape[1]

    def accumulate_rows(rows: np.ndarray) -> Iterator[np.ndarray]:
        for group in np.split(rows, np.flatnonzero(np.diff(lengths[rows])) + 1):
            n_edges = lengths[group[0]]
            batch_size = max(1, _VALUES_PER_BATCH // (n_edges * width))
            for start in range(0, len(group), batch_size):
                edge_indices = offsets[
                    group[start : start + batch_size], None
                ] + np.arange(n_edges)
                yield accumulate(
                    weights[edge_indices],
                    vectors.take(vector_indices[edge_indices], axis=0),
                )

    by_length = np.argsort(lengths, kind="stable")
    for start in range(0, len(by_length), _TARGETS_PER_BATCH):
        rows = by_length[start : start + _TARGETS_PER_BATCH]
        yield rows, np.vstack(list(accumulate_rows(rows)))


def _sums_by_source(
    tiles: Iterable[_Solved],
    reverse_agg: ReverseAggregation,
    n_buckets: int,
    arrow_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the tiles' target vectors by source, yielding batches of (bucket, source, sums, weight).

    A row with a non-null weight is an unaggregated edge, with its target vector in ``sums``. The global sums are
    replicated to every bucket with a null source.
    """

    def build_batch(
        ids: np.ndarray, values: np.ndarray, weights: pa.Array
    ) -> pa.RecordBatch:
        bucket = (hash_array(ids) % n_buckets).astype(np.int32)
        return pa.record_batch(
            [pa.array(bucket), pa.array(ids), from_matrix(values), weights],
            schema=arrow_schema,
        )

    def flush(
        totals: _Totals | None, unaggregated: _Edges | None
    ) -> Iterator[pa.RecordBatch]:
        for ids, sums in _batch_totals(totals):
            yield build_batch(ids, sums, pa.nulls(len(ids)))
        if unaggregated:
            for indices, vectors in _batch_totals(
                (
                    np.arange(len(unaggregated)),
                    unaggregated.vectors[unaggregated.targets],
                )
            ):
                yield build_batch(
                    unaggregated.sources[indices],
                    vectors,
                    pa.array(unaggregated.weights[indices]),
                )

    totals, unaggregated, global_sums = None, None, None
    for tile, vectors, first_row_vectors in tiles:
        edges = _Edges.of(tile, vectors).plus(unaggregated)
        mask = _should_preaggregate(edges, totals, reverse_agg.accumulate)
        totals, unaggregated = edges.where(mask).added_to(
            totals, reverse_agg.accumulate
        ), edges.where(~mask)
        if reverse_agg.common:
            global_sums = reverse_agg.common(first_row_vectors) + (
                0.0 if global_sums is None else global_sums
            )
        if len(unaggregated) * vectors.shape[1] >= _MAX_BUFFERED_UNAGGREGATED:
            yield from flush(None, unaggregated)
            unaggregated = None
        if totals and totals[1].size >= _MAX_BUFFERED_SUMS:
            yield from flush(totals, None)
            totals = None
    yield from flush(totals, unaggregated)
    if global_sums is not None:
        copies = from_matrix(np.tile(global_sums, (n_buckets, 1)))
        nulls = pa.nulls(n_buckets)
        yield pa.record_batch(
            [pa.array(range(n_buckets)), nulls, copies, nulls], schema=arrow_schema
        )


def _should_preaggregate(
    links: _Edges, totals: _Totals | None, accumulate: Accumulate
) -> np.ndarray:
    """Flag edges whose source is already in ``totals`` or has enough edges for aggregation to shrink the shuffle."""
    width = links.vectors.shape[1]
    n_sums = accumulate(np.zeros((1, 1)), np.zeros((1, 1, width))).shape[1]
    source_codes, ids = factorize(links.sources, use_na_sentinel=False)
    should_aggregate = np.bincount(source_codes) * (width + 1) >= n_sums
    if totals:
        should_aggregate |= find(totals[0], ids)[1]
    return should_aggregate[source_codes]


def _merge_totals(totals: _Totals | None, ids: np.ndarray, sums: np.ndarray) -> _Totals:
    if totals is None:
        return ids, sums
    index, found = find(totals[0], ids)
    totals[1][index[found]] += sums[found]
    if found.all():
        return totals
    insert_at = np.searchsorted(totals[0], ids[~found])
    return np.insert(totals[0], insert_at, ids[~found]), np.insert(
        totals[1], insert_at, sums[~found], axis=0
    )


def _batch_totals(totals: _Totals | None) -> Iterator[_Totals]:
    if totals is not None:
        ids, sums = totals
        batch_size = max(1, _SUMS_PER_BATCH // sums.shape[1])
        for start in range(0, len(ids), batch_size):
            yield ids[start : start + batch_size], sums[start : start + batch_size]
