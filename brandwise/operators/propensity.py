"""Propensity models for the probability that a customer buys a brand in the validation period.

Both models are cross-fitted: customers are hashed into folds, and each fold is scored by a model trained on the
others. Features use only training rows, so a customer's validation purchases never leak into their own scores.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    lit,
    log1p,
    rint,
    when,
)

from brandwise.functions.numbers import (
    hash_bucket,
    clip_to_bounds,
    constant_array,
    total,
)
from brandwise.model import FactorModel
from brandwise.operators.filters import is_train, is_valid
from brandwise.operators.ordering import add_group_positions
from brandwise.operators.scoring import score_pairs
from brandwise.operators.skew import lookup_totals, ensure_parallelism
from brandwise.session import run_concurrently, create_local_dataframe
from brandwise.sources.scratch import ScratchTable, materialize

INTERCEPT = "intercept"
# Features are binary or log-scaled, so a grid cell spans a factor of about 1.6 in any count.
_CELL_WIDTH = 0.5


@dataclass(frozen=True)
class CrossFitResult:
    """Out-of-fold predictions and each fold's logistic regression weights, keyed by feature name."""

    predictions: DataFrame
    weights: list[dict[str, float]]

    def weight_table(self) -> DataFrame:
        """Return the model weights as (fold, feature, weight) rows."""
        rows = [
            (fold, *feature_weight)
            for fold, weights in enumerate(self.weights)
            for feature_weight in weights.items()
        ]
        return create_local_dataframe(
            self.predictions.sparkSession,
            rows,
            "fold int, feature string, weight double",
        )


def predict_repeat_propensity(matrix: DataFrame, n_folds: int = 3) -> CrossFitResult:
    """Predict repeat purchases as (cust_id, brand_id, came_back, probability) for every training row."""
    pairs = _with_activity_features(
        ensure_parallelism(_get_pair_outcomes(matrix).where(col("txn").isNotNull())),
        matrix,
    )
    features = {
        "log_txn": _log_count("txn"),
        "log_txn_squared": _log_count("txn") ** 2,
        "only_refunds": col("txn") <= 0,
        "log_customer_brands": _log_count("customer_rows"),
        "log_customer_txn": _log_count("customer_txn"),
        "log_brand_customers": _log_count("brand_rows"),
        "log_brand_txn_per_customer": _log_count("brand_txn")
        - _log_count("brand_rows"),
    }
    result = cross_fit(pairs, ["cust_id", "brand_id"], features, n_folds)
    return CrossFitResult(
        result.predictions.withColumnRenamed("bought", "came_back"), result.weights
    )


def rerank(
    rankings: DataFrame, matrix: DataFrame, model: FactorModel, n_folds: int = 3
) -> CrossFitResult:
    """Rerank the published lists, predicting (cust_id, brand_id, old_pos, bought, score, new_pos) for every entry."""
    entries = rankings.withColumnRenamed("pos", "old_pos").join(
        _get_pair_outcomes(matrix), ["cust_id", "brand_id"], "left"
    )
    entries = score_pairs(
        _with_activity_features(
            ensure_parallelism(entries.fillna(False, ["bought"])), matrix
        ),
        model,
    )
    features = {
        "log_old_pos": _log_count("old_pos"),
        "model_score": asinh(coalesce("score", lit(0.0))),
        "unscored": col("score").isNull(),
        "bought_before": col("txn").isNotNull(),
        "log_txn": _log_count("txn"),
        "log_customer_brands": _log_count("customer_rows"),
        "log_brand_customers": _log_count("brand_rows"),
    }
    result = cross_fit(entries, ["cust_id", "brand_id", "old_pos"], features, n_folds)
    scored = result.predictions.withColumnRenamed("probability", "score")
    reranked = add_group_positions(
        scored, ["cust_id"], [desc("score"), "old_pos"], "new_pos"
    )
    return CrossFitResult(
        reranked.withColumn("new_pos", col("new_pos").cast("int")), result.weights
    )


def cross_fit(
    df: DataFrame, keys: Sequence[str], features: Mapping[str, Column], n_folds: int
) -> CrossFitResult:
    """Predict the ``probability`` of ``bought`` for each key, using a model trained without that customer's rows."""
    feature_columns = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    examples = df.select(
        *keys, "bought", hash_bucket(n_folds, "cust_id").alias("fold"), *feature_columns
    )
    examples = materialize(examples, "examples")
    outcomes = collect_set(array("fold", "label"))
    cells = ScratchTable(
        _aggregate_grid_cells(examples, list(features)), "cells", outcomes=outcomes
    )
    weights = run_concurrently(
        df.sparkSession,
        *[partial(_fit_fold, cells, fold, list(features)) for fold in range(n_folds)],
    )

    def get_weight(name: str) -> Column:
        return constant_array(
            (fold_weights[name] for fold_weights in weights), "double"
        )[col("fold")]

    log_odds = sum(
        (get_weight(name) * col(name) for name in features), get_weight(INTERCEPT)
    )
    return CrossFitResult(
        examples.select(
            *keys, "bought", (1 / (1 + exp(-log_odds))).alias("probability")
        ),
        weights,
    )


def _aggregate_grid_cells(examples: DataFrame, features: list[str]) -> DataFrame:
    """Bin the examples into grid cells and compute each cell's feature means and row count, per fold and label.

    Every row contributes, but the solver iterates only over the cells, whose number grows slowly with the data.
    """
    feature_bins = [rint(col(name) / _CELL_WIDTH) for name in features]
    cells = examples.groupBy(
        "fold", col("bought").cast("double").alias("label"), *feature_bins
    )
    means = cells.agg(
        count("*").alias("rows"), *[avg(name).alias(name) for name in features]
    )
    return means.select("fold", "label", "rows", *features)


def _fit_fold(
    cells: ScratchTable, held_out: int, features: list[str]
) -> dict[str, float]:
    """Fit weights on all folds except ``held_out``. Falls back to the base rate with fewer than two classes."""
    train = cells.rows.where(col("fold") != held_out)
    if (
        len({label for fold, label in cells.measured["outcomes"] if fold != held_out})
        < 2
    ):
        n_positive, n_rows = train.agg(
            total(col("label") * col("rows")), total("rows")
        ).first()
        return {
            INTERCEPT: math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)),
            **dict.fromkeys(features, 0.0),
        }
    regression = LogisticRegression(
        weightCol="rows", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        train.withColumn("features", array_to_vector(array(*features)))
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }


def _get_pair_outcomes(matrix: DataFrame) -> DataFrame:
    """Return each customer-brand pair's training ``txn`` (null if none) and whether it was ``bought`` in validation."""
    return matrix.groupBy("cust_id", "brand_id").agg(
        F.max(when(is_train(), col("txn"))).alias("txn"),
        bool_or(is_valid()).alias("bought"),
    )


def _with_activity_features(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    train = matrix.where(is_train())
    for entity, key in (("customer", "cust_id"), ("brand", "brand_id")):
        totals = train.groupBy(key).agg(
            count("*").alias(f"{entity}_rows"), F.sum("txn").alias(f"{entity}_txn")
        )
        pairs = lookup_totals(pairs, totals, key, "left")
    return pairs


def _log_count(column_name: str) -> Column:
    """Return ``log1p`` of a count, clipped to stay finite for null, negative or overflowing values."""
    return log1p(clip_to_bounds(column_name, 0.0, 1e300))
