"""Training for the implicit-feedback matrix factorization model."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sequence,
    signum,
    transform,
    when,
    xxhash64,
)

from brandwise.config import ModelParams
from brandwise.functions.numbers import log_rating
from brandwise.functions.vectors import zero_vector
from brandwise.model import FactorModel
from brandwise.operators.encoding import BRAND, CUSTOMER, ID_COLUMNS, union_by_side
from brandwise.operators.filters import is_train
from brandwise.operators.least_squares import SideSolver
from brandwise.operators.link_sums import SourceVectors
from brandwise.session import run_concurrently
from brandwise.sources.scratch import ScratchTable, materialize

# Functions that convert a transaction count to a rating.
RATING_SCALES: dict[str, Callable[[Column], Column]] = {
    "log": log_rating,
    "raw": lambda txn: txn,
    "binary": signum,
}

# Above this ratio, the regularization penalty is lost to double-precision rounding.
_MAX_WEIGHT_TO_PENALTY_RATIO = 1e15


def build_training_ratings(matrix: DataFrame, scale: str = "log") -> DataFrame:
    """Return (cust_id, brand_id, rating) for training rows with a non-negative transaction count."""
    train_rows = matrix.where(is_train() & (col("txn") >= 0))
    return train_rows.select(
        "cust_id", "brand_id", RATING_SCALES[scale](col("txn")).alias("rating")
    )


def unrated_rows(matrix: DataFrame) -> DataFrame:
    """Return the training rows that :func:`build_training_ratings` excludes because refunds exceed purchases."""
    return matrix.where(is_train() & (col("txn") < 0))


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return (side, id, n_ratings, n_positive, heaviest) for each customer and brand that gets a fitted vector."""
    ratings_by_side = union_by_side(
        ratings.select("cust_id", "rating"), ratings.select("brand_id", "rating")
    )
    return ratings_by_side.groupBy("side", "id").agg(
        count("*").alias("n_ratings"),
        count_if(col("rating") > 0).alias("n_positive"),
        F.max("rating").alias("heaviest"),
    )


class TrainingSet:
    """Ratings with precomputed statistics that can be reused across model fits.

    Training behaves the same at any data size: vectors are initialized from hashes of the ids and the seed, and
    :class:`SideSolver` distributes a hot customer or brand key across tasks. Spark ML's ALS would process such a key
    in a single task, and its initial vectors depend on how the data is partitioned into blocks.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self._members = _compute_rating_stats(ratings)
        self.rating_counts = self._members.rows.select("side", "id", "n_ratings")
        # A zero rating has the same weight as a missing rating.
        self._ratings = ratings.where(col("rating") > 0)

    def fit(self, params: ModelParams) -> FactorModel:
        """Fit a vector for each rated customer and brand. Ids with only zero ratings get the (optimal) zero vector.

        Ratings are not clipped or rescaled. Raises ``ValueError`` if one is too large for a double-precision fit.
        """
        max_rating = self._members.measured["heaviest"] or 0.0
        if params.alpha * max_rating > _MAX_WEIGHT_TO_PENALTY_RATIO * params.reg_lambda:
            raise ValueError(
                f"a rating of {max_rating:g} is too heavy to fit; use the log scale or a lower alpha"
            )
        zero_features = zero_vector(params.rank).alias("features")
        inactive = self._members.rows.where(col("n_positive") == 0)
        vectors = {
            side: inactive.where(col("side") == side).select("id", zero_features)
            for side in ID_COLUMNS
        }
        if max_rating:
            for side, fitted_vectors in self._from_hashed_start(params).items():
                vectors[side] = vectors[side].union(fitted_vectors)
        return FactorModel(
            *(vectors[side].toDF(key, "features") for side, key in ID_COLUMNS.items()),
            params.rank,
        )

    def _from_hashed_start(self, params: ModelParams) -> dict[str, DataFrame]:
        stats = self._members.measured
        id_type = self._members.rows.schema["id"].dataType

        def init_vector(cust_id: Column) -> Column:
            indices = sequence(lit(0), lit(params.rank - 1))
            hashes = transform(
                indices, lambda i: xxhash64(cust_id.cast(id_type), i, lit(params.seed))
            )
            # Scale the uniformly distributed hashes so that each vector has approximately unit norm.
            return transform(hashes, lambda x: x / 2.0**63 * math.sqrt(3 / params.rank))

        solver = build_customer_solver(
            self._ratings, params, stats["largest_basket"] or 0
        )
        initial = SourceVectors(
            solver.solve_back_from(init_vector).drop("n_ratings"),
            params.rank,
            stats[BRAND],
        )
        brands = _run_sweeps(
            solver, initial, params.iterations - 1, params.rank, stats[BRAND]
        )
        float_features = col("features").cast("array<float>")
        customers = materialize(
            solver.solve(brands).select("cust_id", float_features), "vectors"
        )
        solver.drop()
        return {
            CUSTOMER: customers,
            BRAND: brands.rows().select("brand_id", float_features),
        }


def fit_warm_start(
    ratings: DataFrame, brands: DataFrame, params: ModelParams
) -> FactorModel:
    """Fit a model to positive ratings with ``params.iterations`` ALS sweeps, starting from the given brand vectors."""
    stats = _compute_rating_stats(ratings).measured
    solver = build_customer_solver(ratings, params, stats["largest_basket"] or 0)
    initial = SourceVectors(
        init_brand_vectors(ratings, brands, params.rank), params.rank, stats[BRAND]
    )
    previous_brands = _run_sweeps(
        solver, initial, params.iterations - 1, params.rank, stats[BRAND]
    )
    vector_dfs = solver.solve(previous_brands), solver.and_back().solve(previous_brands)
    write_tasks = [
        partial(materialize, df.drop("n_ratings"), "vectors") for df in vector_dfs
    ]
    fitted_vectors = run_concurrently(ratings.sparkSession, *write_tasks)
    previous_brands.release()
    solver.drop()
    return FactorModel(*fitted_vectors, params.rank)


def init_brand_vectors(ratings: DataFrame, brands: DataFrame, rank: int) -> DataFrame:
    """Return (brand_id, features) for rated brands only, using the zero vector for any missing from ``brands``."""
    rated_brands = (
        ratings.select("brand_id").distinct().join(brands, "brand_id", "left")
    )
    return rated_brands.withColumn("features", coalesce("features", zero_vector(rank)))


def build_customer_solver(
    ratings: DataFrame, params: ModelParams, max_rating_count: float = math.inf
) -> SideSolver:
    """Build a solver over positive ratings grouped by customer.

    Both halves of an ALS sweep use this grouping, which avoids shuffling customer vectors.
    """
    return SideSolver(ratings, "cust_id", "brand_id", params, max_rating_count)


def _compute_rating_stats(ratings: DataFrame) -> ScratchTable:
    """Materialize :func:`rating_counts` with metrics: positively rated ids per side, max rating and max basket size."""
    active_counts = {
        side: count_if((col("side") == side) & (col("n_positive") > 0))
        for side in ID_COLUMNS
    }
    basket_size = when(col("side") == CUSTOMER, col("n_positive"))
    max_metrics = {"heaviest": F.max("heaviest"), "largest_basket": F.max(basket_size)}
    return ScratchTable(
        rating_counts(ratings), "members", **active_counts, **max_metrics
    )


def _run_sweeps(
    solver: SideSolver, brands: SourceVectors, n_sweeps: int, rank: int, n_brands: int
) -> SourceVectors:
    """Return the brand vectors after ``n_sweeps`` ALS sweeps, releasing the previous vectors after each sweep."""
    for _ in range(n_sweeps):
        previous = brands
        brands = SourceVectors(
            solver.and_back().solve(brands).drop("n_ratings"), rank, n_brands
        )
        previous.release()
    return brands
