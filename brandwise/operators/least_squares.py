"""Solve one side of the implicit-feedback ALS objective exactly, holding the other side's factors fixed.

A purchased pair has preference 1 and confidence ``1 + alpha * rating``; every other pair has preference 0 and
confidence 1; a vector with n ratings is penalised by ``reg_lambda * n`` times its squared L2 norm. Unobserved
pairs contribute only through a single Gram matrix, so the cost scales with the number of ratings.

Training, fold-in, warm starts and online updates all use this step. Spark ML's ALS does not expose it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, greatest, lit

from brandwise.config import ModelParams
from brandwise.functions.arrow import (
    from_matrix,
    coalesce_batches,
    to_matrix,
    to_ragged,
)
from brandwise.functions.numbers import log_rating
from brandwise.model import FactorModel
from brandwise.operators.filters import is_train, positive_interactions
from brandwise.operators.link_sums import EdgeTiles, SourceVectors, ReverseAggregation
from brandwise.operators.scoring import score_pairs
from brandwise.operators.skew import lookup
from brandwise.sources.scratch import materialize

_SOLUTION_SCHEMA = "n_ratings bigint, features array<double>"


class SideSolver:
    """Computes the optimal vector for each ``solved_key`` from positive ratings, given the ``fixed_key`` vectors."""

    def __init__(
        self,
        ratings: DataFrame,
        solved_key: str,
        fixed_key: str,
        params: ModelParams,
        max_ratings: float = np.inf,
    ) -> None:
        self._fixed = fixed_key
        self._params = params
        self._and_back = False
        self._tiles = EdgeTiles(
            ratings.select(solved_key, fixed_key, "rating"), params.rank, max_ratings
        )

    def solve(self, fixed_factors: DataFrame | SourceVectors) -> DataFrame:
        """Return (key, n_ratings, features). Every vector in ``fixed_factors`` contributes, whether rated or not.

        A rating whose fixed key has no vector is ignored: it adds to neither the count nor the regularisation term.
        """
        params = self._params
        if isinstance(fixed_factors, DataFrame):
            fixed_factors = SourceVectors(
                fixed_factors.select(self._fixed, "features"), params.rank
            )
        solve_fn = partial(
            minimisers,
            base=get_gram_matrix(fixed_factors, params.rank),
            reg_lambda=params.reg_lambda,
        )
        accumulate = partial(normal_equations, alpha=params.alpha)
        if self._and_back:
            return self._tiles.there_and_back(
                fixed_factors, accumulate, solve_fn, _build_reverse_solver(params)
            )
        return self._tiles.combine(
            fixed_factors,
            accumulate,
            lambda sums: _to_solution_columns(sums, solve_fn(sums)),
            _SOLUTION_SCHEMA,
        )

    def and_back(self) -> SideSolver:
        """Return a solver that runs a full ALS iteration on the same packed ratings, yielding new fixed-side factors.

        The solved side's factors stay local to each task; only the normal equations for the fixed keys are shuffled.
        """
        full_iteration_solver = copy(self)
        full_iteration_solver._and_back = True
        return full_iteration_solver

    def solve_back_from(self, key_to_vector: Callable[[Column], Column]) -> DataFrame:
        """Return (key, n_ratings, features) for the fixed keys, given a function from each solved key to its vector."""
        return self._tiles.back_from(key_to_vector, _build_reverse_solver(self._params))

    def drop(self) -> None:
        """Free the solver's scratch space. Call only after all its results have been materialized."""
        self._tiles.drop()


def _build_reverse_solver(params: ModelParams) -> ReverseAggregation:
    """Build the aggregation that solves for the fixed side, with the Gram matrix included in its sums.

    The matrices are symmetric, so only their upper triangles are shuffled.
    """
    rank, matrix_offset = params.rank, params.rank + 1
    indices = matrix_offset + np.arange(rank * rank).reshape(rank, rank)
    pack_indices, unpack_indices = np.unique(
        np.r_[:matrix_offset, np.minimum(indices, indices.T).ravel()],
        return_inverse=True,
    )

    def accumulate(ratings: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return normal_equations(ratings, vectors, params.alpha).take(
            pack_indices, axis=1
        )

    def compute_packed_gram(vectors: np.ndarray) -> np.ndarray:
        return np.r_[np.zeros(matrix_offset), (vectors.T @ vectors).ravel()][
            pack_indices
        ]

    def unpack_and_solve(sums: np.ndarray) -> list[pa.Array]:
        return _to_solution_columns(
            sums,
            minimisers(
                sums[:, unpack_indices], np.zeros((rank, rank)), params.reg_lambda
            ),
        )

    return ReverseAggregation(
        accumulate, unpack_and_solve, _SOLUTION_SCHEMA, compute_packed_gram
    )


def _to_solution_columns(sums: np.ndarray, vectors: np.ndarray) -> list[pa.Array]:
    return [pa.array(sums[:, 0].astype(np.int64)), from_matrix(vectors)]


def normal_equations(
    ratings: np.ndarray, vectors: np.ndarray, alpha: float
) -> np.ndarray:
    """Return each key's normal equation terms as one row: rating count, right-hand side and flattened matrix.

    A negated rating cancels the contribution of the corresponding positive rating.
    """
    signs = np.sign(ratings)
    extra_confidence = alpha * ratings
    lhs = (vectors * extra_confidence[:, :, None]).transpose(0, 2, 1) @ vectors
    rhs = np.einsum("mn,mnk->mk", signs + extra_confidence, vectors)
    return np.column_stack([signs.sum(axis=1), rhs, lhs.reshape(len(ratings), -1)])


def minimisers(
    sums: np.ndarray,
    base: np.ndarray,
    reg_lambda: float,
    pull: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Solve summed :func:`normal_equations`, adding ``base`` to each matrix and ``pull`` to each right-hand side."""
    rank = base.shape[-1]
    counts = sums[:, 0]
    rhs = sums[:, 1 : rank + 1]
    lhs = sums[:, rank + 1 :].reshape(-1, rank, rank)
    penalty = reg_lambda * np.maximum(counts, 1)[:, None, None] * np.eye(rank)
    return np.linalg.solve(base + lhs + penalty, (rhs + pull)[:, :, None])[:, :, 0]


def get_gram_matrix(vectors: SourceVectors, rank: int) -> np.ndarray:
    """Return the :func:`gram_matrix`, avoiding a Spark job when the vectors are already in memory for broadcast."""
    if vectors.stored:
        return gram_matrix(vectors.stored.rows, rank)
    matrix = to_ragged(vectors.held["features"])[1].astype(np.float64).reshape(-1, rank)
    return matrix.T @ matrix


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer product of each vector with itself. Only the rank * rank entries are collected to the driver."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            matrix = to_matrix(batch["features"])
            yield pa.record_batch(
                {"cell": np.arange(rank * rank), "value": (matrix.T @ matrix).ravel()}
            )

    partial_sums = vectors.select("features").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    sums = dict(partial_sums.groupBy("cell").sum("value").collect())
    return np.array([sums.get(cell, 0.0) for cell in range(rank * rank)]).reshape(
        rank, rank
    )


def fold_in(
    feed_df: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    model: FactorModel,
    params: ModelParams,
) -> DataFrame:
    """Compute (party_id, n_brands, features) for parties missing from the model, using their usable training rows."""
    sums = (
        feed_df.where(is_train())
        .groupBy("party_id", "brand")
        .agg(F.sum("txn").alias("txn"))
        .where(col("txn") > 0)
    )
    modelled_brands = brand_map.join(model.brands, "brand_id", "left_semi")
    modelled_parties = party_map.join(model.customers, "cust_id", "left_semi")
    interactions = lookup(
        lookup(sums, modelled_brands, "brand"), modelled_parties, "party_id", "left"
    )
    ratings = interactions.where(col("cust_id").isNull()).select(
        "party_id", "brand_id", log_rating(col("txn")).alias("rating")
    )
    solver = SideSolver(
        materialize(ratings, "newcomers"), "party_id", "brand_id", params
    )
    return solver.solve(model.brands).withColumnRenamed("n_ratings", "n_brands")


def loss_by_customer(
    matrix: DataFrame, model: FactorModel, alpha: float = 1.0
) -> DataFrame:
    """Return (cust_id, bought, bought_loss, loss): each customer's weighted squared error over all brands.

    With no purchases the loss is ``x' G x``, where G is the brand Gram matrix; each purchase adds a correction term.
    """
    gram = gram_matrix(model.brands, model.rank)

    @arrow_udf("double")
    def sum_squared_scores(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        return pa.array(np.einsum("ik,ik->i", vectors @ gram, vectors))

    score = col("score")
    purchases = score_pairs(positive_interactions(matrix), model)
    by_customer = purchases.groupBy("cust_id").agg(
        count(score).alias("bought"),
        F.sum((1 + alpha * log_rating(col("txn"))) * (1 - score) ** 2).alias(
            "bought_loss"
        ),
        F.sum(score**2).alias("bought_squares"),
    )
    customers = model.customers.select(
        "cust_id", sum_squared_scores("features").alias("all_squares")
    )
    unobserved_loss = greatest(col("all_squares") - col("bought_squares"), lit(0.0))
    return (
        customers.join(by_customer, "cust_id", "left")
        .fillna(0)
        .select(
            "cust_id",
            "bought",
            "bought_loss",
            (col("bought_loss") + unobserved_loss).alias("loss"),
        )
    )
