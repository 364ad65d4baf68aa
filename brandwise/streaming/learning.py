"""Update a saved model's factors online from the live feeds, between full training runs.

Uses recursive least squares: the normal equations for each customer's and brand's live ratings are solved with the
other side's saved factors held fixed. Keys with many ratings store their equations and apply each batch's deltas.
For most customers the equations would be far larger than the ratings, so they are recomputed from the live matrix.
The equations are additive, so the factors do not depend on row order or batch boundaries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, size, when

from brandwise.config import ModelParams
from brandwise.functions.arrow import from_matrix, from_ragged, to_ragged
from brandwise.functions.numbers import log_rating
from brandwise.model import FactorModel
from brandwise.operators.encoding import attach_ids
from brandwise.operators.least_squares import (
    get_gram_matrix,
    minimisers,
    normal_equations,
)
from brandwise.operators.link_sums import EdgeTiles, SourceVectors
from brandwise.operators.skew import restricted
from brandwise.session import run_concurrently
from brandwise.sources.outputs import PendingVersion, Version
from brandwise.sources.scratch import ScratchTable
from brandwise.streaming.keyed_table import KeyedTable
from brandwise.streaming.runner import StreamJob

LIVE_MATRIX = KeyedTable("live_matrix", ("cust_id", "brand_id"))
ONLINE_CUSTOMER_FACTORS = KeyedTable("learnt_customers", ("cust_id",))
ONLINE_BRAND_FACTORS = KeyedTable("learnt_brands", ("brand_id",))

# Totals below this are floating-point error from fully refunded purchases.
_MIN_TXN_TOTAL = 1e-9


def update_factors_online(
    rows: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    base_model: FactorModel,
    params: ModelParams = ModelParams(),
    memory: float = 3.0,
) -> StreamJob:
    """Update the factors of the customers and brands in each micro-batch of valid records.

    Each vector is fitted to all its live purchases so far using the full training objective, and regularized toward
    the base model's scores with weight ``memory`` per pair, so the size of an update depends on the evidence for it.
    Mapped customers and brands without a vector get a new one; rows with an unmapped party or brand are skipped.
    """
    updaters = [
        _FactorUpdater(
            ONLINE_CUSTOMER_FACTORS,
            base_model.customers,
            base_model.brands.select("brand_id", "features"),
            params,
            memory,
        ),
        _FactorUpdater(
            ONLINE_BRAND_FACTORS,
            base_model.brands,
            base_model.customers.select("cust_id", "features"),
            params,
            memory,
        ),
    ]

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        with ScratchTable(
            batch_df.groupBy("party_id", "brand").agg(F.sum("txn").alias("txn")),
            "delivered",
        ) as batch_totals:
            updated_totals = LIVE_MATRIX.upsert(
                pending,
                _compute_updated_totals(
                    batch_totals, party_map, brand_map, pending.previous
                ),
            )
        run_concurrently(
            pending.spark,
            *[
                partial(updater.learn, _compute_rating_deltas(updated_totals), pending)
                for updater in updaters
            ],
        )

    return StreamJob(rows.select("party_id", "brand", "txn"), process_batch)


def build_live_model(
    base_model: FactorModel, online_version: Version | None
) -> FactorModel:
    """Return the base model merged with the factors updated or added by :func:`update_factors_online`."""
    if online_version is None:
        return base_model

    def merge_factors(base_factors: DataFrame, table: KeyedTable) -> DataFrame:
        online_factors = table.read(online_version).where(col("n_ratings") > 0)
        joined_df = online_factors.join(
            base_factors.withColumnRenamed("features", "saved"),
            list(table.keys),
            "full",
        )
        return joined_df.select(
            *table.keys, coalesce("features", "saved").alias("features")
        )

    return FactorModel(
        merge_factors(base_model.customers, ONLINE_CUSTOMER_FACTORS),
        merge_factors(base_model.brands, ONLINE_BRAND_FACTORS),
        base_model.rank,
    )


class _FactorUpdater:
    """Maintains (key, sums, features, n_ratings) for one side of the model. Keys with few ratings have empty sums."""

    def __init__(
        self,
        table: KeyedTable,
        base_factors: DataFrame,
        fixed_factors: DataFrame,
        params: ModelParams,
        memory: float,
    ) -> None:
        self._table = table
        self._own = base_factors
        self._params = params
        self._memory = memory
        self._fixed_key = fixed_factors.columns[0]
        self._fixed = SourceVectors(fixed_factors, params.rank)
        self._gram = get_gram_matrix(self._fixed, params.rank)

    def learn(self, rating_deltas: DataFrame, pending: PendingVersion) -> None:
        (key,) = self._table.keys
        changed_keys = rating_deltas.select(key)
        base_factors = restricted(self._own, changed_keys).select(key, "features")
        if pending.previous is None:
            return self._solve(
                rating_deltas,
                base_factors.withColumn("sums", lit(None).cast("array<double>")),
                pending,
            )
        stored_sums = self._table.read(pending.previous, only=changed_keys).select(
            key, "sums"
        )
        with ScratchTable(
            stored_sums.where(size("sums") > 0), "equations"
        ) as equations:
            totals = LIVE_MATRIX.read(
                pending, only=changed_keys.distinct().join(equations, key, "left_anti")
            )
            # A zero rating contributes nothing, but ensures that a key with only refunded purchases is solved again.
            recomputed_ratings = totals.select(
                *LIVE_MATRIX.keys,
                coalesce(_total_to_rating("txn"), lit(0.0)).alias("rating"),
            )
            ratings = restricted(rating_deltas, equations.select(key)).unionByName(
                recomputed_ratings
            )
            self._solve(ratings, base_factors.join(equations, key, "full"), pending)

    def _solve(
        self, ratings: DataFrame, prior_state: DataFrame, pending: PendingVersion
    ) -> None:
        """Add the ratings to ``prior_state`` (key, base features, previous sums), then solve and upsert the factors."""
        (key,), params, gram, memory = (
            self._table.keys,
            self._params,
            self._gram,
            self._memory,
        )

        def solve_factors(
            delta_sums: np.ndarray, base_features: pa.Array, previous_sums: pa.Array
        ) -> list[pa.Array]:
            sums = delta_sums + _fill_null_vectors(previous_sums, delta_sums.shape[1])
            weighted_gram = (
                np.where(np.asarray(base_features.is_valid()), memory, 1.0)[
                    :, None, None
                ]
                * gram
            )
            prior_rhs = memory * _fill_null_vectors(base_features, params.rank) @ gram
            features = minimisers(
                sums, weighted_gram, params.reg_lambda, prior_rhs
            ).astype(np.float32)
            n_ratings = sums[:, 0].astype(np.int64)
            width = sums.shape[1]
            store_mask = n_ratings >= width
            return [
                from_ragged(store_mask * width, sums[store_mask].ravel()),
                from_matrix(features),
                pa.array(n_ratings),
            ]

        with ScratchTable(
            ratings.select(key, self._fixed_key, "rating"), "ratings"
        ) as edges:
            tiles = EdgeTiles(edges, params.rank)
        accumulate = partial(normal_equations, alpha=params.alpha)
        output_schema = "sums array<double>, features array<float>, n_ratings bigint"
        self._table.upsert(
            pending,
            tiles.combine(
                self._fixed,
                accumulate,
                solve_factors,
                output_schema,
                beside=prior_state,
            ),
        )
        tiles.drop()


def _fill_null_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    lengths, values = to_ragged(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[lengths > 0] = values.reshape(-1, width)
    return matrix


def _total_to_rating(total_col: str) -> Column:
    """Convert a pair's transaction total to a rating, or null if it has no net purchases."""
    return when(col(total_col) > _MIN_TXN_TOTAL, log_rating(col(total_col)))


def _compute_rating_deltas(totals: DataFrame) -> DataFrame:
    """Return (cust_id, brand_id, rating) rows with each changed pair's new rating and its negated previous rating."""
    new_rating = _total_to_rating("txn")
    previous_rating = _total_to_rating("earlier")
    return totals.select(
        *LIVE_MATRIX.keys, explode(array(new_rating, -previous_rating)).alias("rating")
    ).dropna()


def _compute_updated_totals(
    batch_totals: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    previous: Version | None,
) -> DataFrame:
    """Return (cust_id, brand_id, earlier, txn): the previous and updated totals for each pair in the batch."""
    id_maps = restricted(party_map, batch_totals.select("party_id")), restricted(
        brand_map, batch_totals.select("brand")
    )
    pairs = attach_ids(batch_totals, *id_maps).select(
        *LIVE_MATRIX.keys, lit(0.0).alias("earlier"), "txn"
    )
    if previous is None:
        return pairs
    stored_totals = LIVE_MATRIX.read(previous, only=pairs.select(*LIVE_MATRIX.keys))
    grouped = pairs.unionByName(
        stored_totals.withColumn("earlier", col("txn"))
    ).groupBy(*LIVE_MATRIX.keys)
    return grouped.agg(F.sum("earlier").alias("earlier"), F.sum("txn").alias("txn"))
