"""Rank and evaluate each brand's *prospects*: the customers who did not buy it in the training period.

Nearly every customer is a prospect for every brand, so sorting one row per pair is too expensive. Instead, a few
sampled customers (the pivots) range-partition each brand's ranking into roughly equal slices, and tasks count the
prospects per slice while scoring. These counts are enough for most slices; individual prospects are emitted only
where row-level detail is needed. The choice of pivots affects only performance: all results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    size,
    try_divide,
)

from brandwise.functions.arrow import (
    from_ragged,
    find_id_positions,
    coalesce_batches,
    to_matrix,
    to_ragged,
)
from brandwise.functions.numbers import ceil_div, floor_div, total
from brandwise.model import FactorModel
from brandwise.operators.catalogue import Catalogue, dot_products
from brandwise.operators.ordering import sample_by_hash, add_row_numbers
from brandwise.operators.skew import lookup
from brandwise.session import BROADCAST_BYTES, GROUP_ROWS
from brandwise.sources.scratch import ScratchTable, materialize

_FEWEST_PIVOTS, _MOST_PIVOTS = 127, 16_383
_BYTES_PER_BUYER = 16
# Beyond this many passes, rescanning the customers moves more bytes than shuffling their scores for a few hundred brands.
_MAX_PASSES = 16


def audiences(
    model: FactorModel, purchases: DataFrame, size_divisor: int = 100
) -> DataFrame:
    """Return (brand_id, pos, cust_id, score) for the top ``1 / size_divisor`` of each brand's prospects, rounded up."""
    ranking = _ProspectRanking(model, purchases)
    audience_size = ceil_div(col("all_prospects"), size_divisor)
    candidates = ranking.prospects_in(
        ranking.slices.where(col("first_pos") < audience_size)
    )
    return candidates.where(col("pos") < audience_size).select(
        "brand_id", "pos", "cust_id", "score"
    )


def compute_lift_by_decile(model: FactorModel, purchases: DataFrame) -> DataFrame:
    """Compute the buyer count, ``lift`` over the brand's base rate and cumulative ``gain`` per brand and decile."""

    def get_decile(pos: Column) -> Column:
        return (floor_div(pos * 10, col("all_prospects")) + 1).cast("int")

    ranking = _ProspectRanking(model, purchases)
    first_decile = get_decile(col("first_pos"))
    last_decile = get_decile(col("first_pos") + col("prospects") - 1)
    single_decile_slices = ranking.slices.where(first_decile == last_decile).select(
        "brand_id", first_decile.alias("decile"), "prospects", "buyers"
    )
    boundary_prospects = ranking.prospects_in(
        ranking.slices.where(first_decile != last_decile)
    ).select("brand_id", get_decile(col("pos")), lit(1), col("is_buyer").cast("int"))
    deciles = (
        single_decile_slices.union(boundary_prospects)
        .groupBy("brand_id", "decile")
        .agg(F.sum("prospects").alias("prospects"), F.sum("buyers").alias("buyers"))
    )
    brand_window = Window.partitionBy("brand_id")
    total_buyers = F.sum("buyers").over(brand_window)
    return deciles.select(
        "*",
        try_divide(
            col("buyers") / col("prospects"),
            total_buyers / F.sum("prospects").over(brand_window),
        ).alias("lift"),
        try_divide(
            F.sum("buyers").over(brand_window.orderBy("decile")), total_buyers
        ).alias("gain"),
    )


def compute_auc_by_brand(model: FactorModel, purchases: DataFrame) -> DataFrame:
    """Return (brand_id, buyers, non_buyers, auc), computed over each brand's prospects.

    AUC is the fraction of (buyer, non-buyer) pairs in which the buyer scores higher (a win); ties count as half.
    Buyer scores are broadcast in tiles that fit the limit, and tasks emit only counts. Each tile requires a scan of
    the customers, so if there would be too many tiles, all scores are shuffled once by slice instead.
    """
    customers = _customers(model, purchases)
    catalogue = Catalogue(_items(model))
    buying_customers = customers.rows.where(size("bought") > 0)
    scores = catalogue.sweep(
        buying_customers,
        "cust_id",
        _score_buyers,
        "brand_id bigint, cust_id bigint, score double",
    )
    buyers = ScratchTable(scores, "buyer-scores")
    tile_size = max(1, BROADCAST_BYTES.of(purchases.sparkSession) // _BYTES_PER_BUYER)
    with buyers:
        if catalogue.is_tiled or buyers.count > _MAX_PASSES * tile_size:
            counts = _count_wins_by_slice(customers, catalogue)
        else:
            tiles = enumerate(_split_buyers_into_tiles(buyers, tile_size))
            counts = reduce(
                DataFrame.union,
                [
                    _count_wins_for_tile(customers, catalogue, tile, i == 0)
                    for i, tile in tiles
                ],
            )
    brand_counts = counts.groupBy("brand_id").agg(
        *[F.sum(name).alias(name) for name in ("buyers", "non_buyers", "wins")]
    )
    auc = try_divide("wins", col("buyers").cast("double") * col("non_buyers"))
    all_brands = model.brands.join(brand_counts, "brand_id", "left").fillna(
        0, ["buyers", "non_buyers"]
    )
    return all_brands.select("brand_id", "buyers", "non_buyers", auc.alias("auc"))


def _score_buyers(
    batches: Iterable[pa.RecordBatch], brands: pa.Table
) -> Iterator[pa.RecordBatch]:
    for scored in _score_prospects(batches, brands):
        ids = scored.cust_ids[scored.is_buyer]
        scores = scored.scores[scored.is_buyer]
        yield pa.record_batch(
            {
                "brand_id": np.full(len(ids), scored.brand_id),
                "cust_id": ids,
                "score": scores,
            }
        )


def _split_buyers_into_tiles(buyers: ScratchTable, tile_size: int) -> list[DataFrame]:
    """Split buyers into tiles of at most ``tile_size`` rows, ordered by brand so few brands span multiple tiles."""
    if buyers.count <= tile_size:
        return [buyers.rows]
    numbered = add_row_numbers(buyers.rows, ["brand_id", "cust_id"], "place")
    return [
        numbered.where(floor_div(col("place"), tile_size) == i)
        for i in range(math.ceil(buyers.count / tile_size))
    ]


def _count_wins_for_tile(
    customers: ScratchTable, catalogue: Catalogue, tile: DataFrame, is_first_tile: bool
) -> DataFrame:
    """Compute (brand_id, buyers, non_buyers, wins) by binary-searching the tile's buyer scores for each non-buyer.

    The pass for the first tile also counts every brand's prospects. Later passes score only their tile's brands.
    """

    def count_wins(
        batches: Iterable[pa.RecordBatch], brands: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        brands_to_score = (
            brands
            if is_first_tile
            else brands.filter(
                np.isin(np.asarray(brands["id"]), list(broadcast_scores.value))
            )
        )
        for scored in _score_prospects(batches, brands_to_score):
            buyer_scores, non_buyer_scores = (
                broadcast_scores.value.get(scored.brand_id, np.empty(0)),
                scored.scores[~scored.is_buyer],
            )
            wins = (
                sum(
                    (
                        len(buyer_scores)
                        - np.searchsorted(buyer_scores, non_buyer_scores, side)
                    ).sum()
                    for side in ("left", "right")
                )
                / 2
            )
            n_buyers, n_non_buyers = (
                (scored.is_buyer.sum(), len(non_buyer_scores))
                if is_first_tile
                else (0, 0)
            )
            counts = {
                "buyers": [n_buyers],
                "non_buyers": [n_non_buyers],
                "wins": [wins],
            }
            yield pa.record_batch({"brand_id": [scored.brand_id], **counts})

    collected = (
        tile.select("brand_id", "score")
        .toArrow()
        .sort_by([("brand_id", "ascending"), ("score", "ascending")])
    )
    brand_ids, offsets = np.unique(np.asarray(collected["brand_id"]), return_index=True)
    scores_by_brand = dict(
        zip(brand_ids.tolist(), np.split(np.asarray(collected["score"]), offsets[1:]))
    )
    broadcast_scores = tile.sparkSession.sparkContext.broadcast(scores_by_brand)
    schema = "brand_id bigint, buyers bigint, non_buyers bigint, wins double"
    win_counts = materialize(
        catalogue.sweep(customers.rows, "cust_id", count_wins, schema), "wins"
    )
    broadcast_scores.destroy()
    return win_counts


def _count_wins_by_slice(customers: ScratchTable, catalogue: Catalogue) -> DataFrame:
    """Compute (brand_id, buyers, non_buyers, wins) for each score slice."""
    runs = catalogue.sweep(
        customers.rows,
        "cust_id",
        partial(_pack_scores_by_slice, pivots=_pivots(customers, fewest=1)),
        "brand_id bigint, slice bigint, is_buyer boolean, n bigint, scores array<double>",
    )
    slices = runs.groupBy("brand_id", "slice").applyInArrow(
        _count_wins_within_slice,
        "brand_id bigint, slice bigint, buyers bigint, non_buyers bigint, wins double",
    )
    non_buyers_below = F.sum("non_buyers").over(
        Window.partitionBy("brand_id").orderBy("slice")
    ) - col("non_buyers")
    return slices.withColumn(
        "wins", col("wins") + col("buyers").cast("double") * non_buyers_below
    )


class _ProspectRanking:
    """Each brand's prospects ranked by descending score, with ties broken by lower cust_id.

    ``slices`` has the columns (brand_id, slice, prospects, buyers, first_pos, all_prospects).
    """

    def __init__(self, model: FactorModel, purchases: DataFrame) -> None:
        self._customers = _customers(model, purchases)
        self._items = _items(model)
        self._pivots = _pivots(self._customers, _FEWEST_PIVOTS)
        counts = Catalogue(self._items).sweep(
            self._customers.rows,
            "cust_id",
            partial(_count_prospects_by_slice, pivots=self._pivots),
            "brand_id bigint, slice bigint, prospects bigint, buyers bigint",
        )
        brand_window = Window.partitionBy("brand_id")
        slices = (
            counts.groupBy("brand_id", "slice")
            .agg(F.sum("prospects").alias("prospects"), F.sum("buyers").alias("buyers"))
            .withColumn(
                "first_pos",
                F.sum("prospects").over(brand_window.orderBy("slice"))
                - col("prospects"),
            )
            .withColumn("all_prospects", F.sum("prospects").over(brand_window))
        )
        self.slices = materialize(slices, "slices")

    def prospects_in(self, slices: DataFrame) -> DataFrame:
        """Return the prospects in the given slices, with cust_id, score, is_buyer and ``pos`` in the full ranking."""
        slices_by_brand = slices.groupBy(col("brand_id").alias("id")).agg(
            collect_list("slice").alias("wanted")
        )
        prospects = Catalogue(self._items.join(slices_by_brand, "id")).sweep(
            self._customers.rows,
            "cust_id",
            partial(_list_slice_prospects, pivots=self._pivots),
            "brand_id bigint, slice bigint, cust_id bigint, score double, is_buyer boolean",
        )
        slice_window = Window.partitionBy("brand_id", "slice").orderBy(
            desc("score"), "cust_id"
        )
        joined = lookup(prospects, slices, ["brand_id", "slice"])
        return joined.withColumn(
            "pos", col("first_pos") + row_number().over(slice_window) - 1
        )


def _customers(model: FactorModel, purchases: DataFrame) -> ScratchTable:
    customers = model.customers.join(purchases, "cust_id", "left")
    return ScratchTable(customers, "prospects", purchases=total(array_size("bought")))


def _items(model: FactorModel) -> DataFrame:
    return model.brands.select(col("brand_id").alias("id"), "features")


def _pivots(customers: ScratchTable, fewest: int) -> pa.Table:
    """Sample enough pivot customers by hash to keep each slice well below the hot-group threshold."""
    target_count = math.ceil(
        4 * customers.count / GROUP_ROWS.of(customers.rows.sparkSession)
    )
    sampled = sample_by_hash(
        customers, "cust_id", min(max(target_count, fewest), _MOST_PIVOTS)
    )
    return sampled.select("cust_id", "features").toArrow().sort_by("cust_id")


@dataclass
class _ScoredProspects:
    """One brand's scored prospects within a batch of customers."""

    index: int
    brand_id: int
    cust_ids: np.ndarray
    scores: np.ndarray
    is_buyer: np.ndarray
    pivot_ids: np.ndarray
    pivot_scores: np.ndarray

    def slices(self) -> np.ndarray:
        """Count the pivots ranked before each prospect. Ids break ties, so equal scores still spread across slices."""
        # Complex numbers sort by their real part first and their imaginary part second.
        boundaries = np.sort(-self.pivot_scores + 1j * np.arange(len(self.pivot_ids)))
        slice_ids = np.searchsorted(boundaries.real, -self.scores)
        tied = np.flatnonzero(
            boundaries.real[np.minimum(slice_ids, len(boundaries) - 1)] == -self.scores
        )
        id_ranks = np.searchsorted(self.pivot_ids, self.cust_ids[tied])
        slice_ids[tied] = np.searchsorted(
            boundaries, -self.scores[tied] + 1j * id_ranks
        )
        return slice_ids

    def batch(
        self, slice_ids: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "brand_id": np.full(len(slice_ids), self.brand_id),
                "slice": slice_ids,
                **columns,
            }
        )


def _score_prospects(
    batches: Iterable[pa.RecordBatch], brands: pa.Table, pivots: pa.Table | None = None
) -> Iterator[_ScoredProspects]:
    """Score each batch of customers, along with any pivots, one brand at a time."""
    for batch in coalesce_batches(batches):
        if not brands.num_rows:
            continue
        brand_ids, brand_vectors = np.asarray(brands["id"]), to_matrix(
            brands["features"]
        )
        cust_ids, pivot_ids = np.asarray(batch["cust_id"]), np.asarray(
            pivots["cust_id"] if pivots else []
        )
        customer_matrix = np.ascontiguousarray(
            np.vstack(
                [to_matrix(table["features"]) for table in (pivots, batch) if table]
            ).T
        )
        history_rows, buyer_rows = (
            _index_rows_by_brand(batch[name], brand_ids)
            for name in ("history", "bought")
        )
        for index, brand_id in enumerate(brand_ids):
            pivot_scores, scores = np.split(
                dot_products(brand_vectors[index, None], customer_matrix)[0],
                [len(pivot_ids)],
            )
            is_prospect, is_buyer = np.ones(len(cust_ids), bool), np.zeros(
                len(cust_ids), bool
            )
            is_prospect[history_rows[index]], is_buyer[buyer_rows[index]] = False, True
            prospect_arrays = (
                values[is_prospect] for values in (cust_ids, scores, is_buyer)
            )
            yield _ScoredProspects(
                index, brand_id, *prospect_arrays, pivot_ids, pivot_scores
            )


def _index_rows_by_brand(
    brand_lists: pa.ChunkedArray, brand_ids: np.ndarray
) -> list[np.ndarray]:
    """Build an inverted index from each brand to the indices of the rows whose list contains it."""
    row_indices, brand_indices = find_id_positions(brand_lists, brand_ids)
    sort_order = np.argsort(brand_indices, kind="stable")
    return np.split(
        row_indices[sort_order],
        np.searchsorted(brand_indices[sort_order], np.arange(1, len(brand_ids))),
    )


def _count_prospects_by_slice(
    batches: Iterable[pa.RecordBatch], brands: pa.Table, pivots: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield prospect and buyer counts per slice."""
    for scored in _score_prospects(batches, brands, pivots):
        slice_ids = scored.slices()
        prospect_counts = np.bincount(slice_ids)
        buyer_counts = np.bincount(
            slice_ids[scored.is_buyer], minlength=len(prospect_counts)
        )
        non_empty = np.flatnonzero(prospect_counts)
        yield scored.batch(
            non_empty,
            prospects=prospect_counts[non_empty],
            buyers=buyer_counts[non_empty],
        )


def _list_slice_prospects(
    batches: Iterable[pa.RecordBatch], brands: pa.Table, pivots: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the individual prospects in each brand's ``wanted`` slices."""
    for scored in _score_prospects(batches, brands, pivots):
        slice_ids = scored.slices()
        mask = np.isin(slice_ids, np.asarray(brands["wanted"][scored.index].values))
        yield scored.batch(
            slice_ids[mask],
            cust_id=scored.cust_ids[mask],
            score=scored.scores[mask],
            is_buyer=scored.is_buyer[mask],
        )


def _pack_scores_by_slice(
    batches: Iterable[pa.RecordBatch], brands: pa.Table, pivots: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Pack each slice's scores into arrays, with slices numbered by ascending score.

    Scores equal to a pivot's score get their own odd-numbered slice, for which only the count is emitted.
    A very common score will also be a pivot score, so it produces one row instead of a skewed task.
    """
    for scored in _score_prospects(batches, brands, pivots):
        boundaries = np.unique(scored.pivot_scores)
        for is_buyer in (True, False):
            scores = np.sort(scored.scores[scored.is_buyer == is_buyer])
            offsets = np.column_stack(
                [
                    np.searchsorted(scores, boundaries, side)
                    for side in ("left", "right")
                ]
            ).ravel()
            sizes = np.diff(offsets, prepend=0, append=len(scores))
            is_between_pivots = np.arange(len(sizes)) % 2 == 0
            non_empty = np.flatnonzero(sizes)
            packed = from_ragged(
                (sizes * is_between_pivots)[non_empty],
                scores[np.repeat(is_between_pivots, sizes)],
            )
            yield scored.batch(
                non_empty,
                is_buyer=np.full(len(non_empty), is_buyer),
                n=sizes[non_empty],
                scores=packed,
            )


def _count_wins_within_slice(runs: pa.Table) -> pa.Table:
    """Count the pairs in a slice where a buyer outscores a non-buyer. In an odd-numbered slice, all scores are tied."""
    is_buyer = np.asarray(runs["is_buyer"])
    sizes = np.asarray(runs["n"])
    n_buyers = sizes[is_buyer].sum()
    n_non_buyers = sizes[~is_buyer].sum()
    if runs["slice"][0].as_py() % 2:
        wins = n_buyers / 2 * n_non_buyers
    else:
        lengths, scores = to_ragged(runs["scores"])
        buyer_mask = np.repeat(is_buyer, lengths)
        non_buyer_scores = np.sort(scores[~buyer_mask], kind="stable")
        wins = (
            sum(
                np.searchsorted(non_buyer_scores, scores[buyer_mask], side).sum()
                for side in ("left", "right")
            )
            / 2
        )
    counts = {"buyers": [n_buyers], "non_buyers": [n_non_buyers], "wins": [wins]}
    return pa.table(
        {"brand_id": runs["brand_id"][:1], "slice": runs["slice"][:1], **counts}
    )
