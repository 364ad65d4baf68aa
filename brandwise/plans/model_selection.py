"""Model selection by mean normalized rank on validation purchases."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from brandwise.config import ModelParams
from brandwise.model import FactorModel
from brandwise.operators.measures import model_ranks
from brandwise.operators.placements import (
    locate_in_model_ranking,
    get_selected_purchases,
)
from brandwise.operators.skew import broadcast_if_small
from brandwise.operators.training import (
    RATING_SCALES,
    TrainingSet,
    build_training_ratings,
)
from brandwise.session import run_concurrently, create_local_dataframe
from brandwise.sources.model_store import load_model, save_model
from brandwise.sources.outputs import Output, Version, Workspace
from brandwise.sources.scratch import materialize


@dataclass(frozen=True)
class Trial:
    """A model, its mean normalized rank and the number of customers evaluated."""

    model: FactorModel
    customers: int
    model_rank: float | None

    @classmethod
    def of(cls, model: FactorModel, purchases: DataFrame, selected: DataFrame) -> Trial:
        """Evaluate the model's ranking of the selected brands against validation purchases."""
        ranks = model_ranks(
            locate_in_model_ranking(purchases, model.for_brands(selected)),
            selected.count(),
        )
        return cls(model, *ranks.agg(count("model_rank"), avg("model_rank")).first())


class ModelRegistry:
    """Versioned model store with a separate pointer to the production model."""

    def __init__(self, workspace: Workspace) -> None:
        self._models = workspace.output("candidate_models")
        self._in_service = workspace.output("in_service")

    def add(self, model: FactorModel, **notes: object) -> Version:
        """Save a model without promoting it."""
        return save_model(model, self._models, **notes)

    def promote(self, version: Version) -> None:
        """Atomically promote a saved model to production."""
        with self._in_service.publish(model_version=version.number):
            pass

    def in_service(self) -> Version:
        """Return the most recently promoted model version."""
        return self._models.version(self._in_service.current().notes["model_version"])


def build_parameter_grid(
    ranks: Sequence[int], lambdas: Sequence[float], alphas: Sequence[float]
) -> list[ModelParams]:
    """Return every combination of the given values, using defaults for the other parameters."""
    return [
        ModelParams(rank=rank, reg_lambda=reg, alpha=alpha)
        for rank, reg, alpha in product(ranks, lambdas, alphas)
    ]


def tune(
    matrix: DataFrame, selected: DataFrame, grid: Sequence[ModelParams], output: Output
) -> DataFrame:
    """Run a grid search, save the best model with its parameters and return one row per trial."""
    training_set = TrainingSet(build_training_ratings(matrix))
    purchases = materialize(get_selected_purchases(matrix, selected), "purchases")

    def run_trial(params: ModelParams) -> Trial:
        return Trial.of(training_set.fit(params), purchases, selected)

    trials = run_concurrently(
        output.spark, *[partial(run_trial, params) for params in grid]
    )
    best_idx = _find_best_trial_index(trials)
    save_model(
        trials[best_idx].model,
        output,
        params=asdict(grid[best_idx]),
        model_rank=trials[best_idx].model_rank,
    )
    return create_local_dataframe(
        output.spark,
        [
            (
                i + 1,
                p.rank,
                float(p.reg_lambda),
                float(p.alpha),
                trial.customers,
                trial.model_rank,
                i == best_idx,
            )
            for i, (p, trial) in enumerate(zip(grid, trials))
        ],
        "trial int, n_factors int, reg_lambda double, alpha double, customers bigint, model_rank double, "
        "is_best boolean",
    )


def compare_rating_scales(
    matrix: DataFrame, selected: DataFrame, params: ModelParams = ModelParams()
) -> DataFrame:
    """Fit one model per rating scale on the positive counts and return (scaling, customers, model_rank)."""
    purchases = materialize(get_selected_purchases(matrix, selected), "purchases")

    def evaluate_scale(scale: str) -> tuple:
        model = TrainingSet(
            build_training_ratings(matrix.where(col("txn") > 0), scale)
        ).fit(params)
        trial = Trial.of(model, purchases, selected)
        return scale, trial.customers, trial.model_rank

    rows = run_concurrently(
        matrix.sparkSession,
        *[partial(evaluate_scale, scale) for scale in RATING_SCALES],
    )
    return create_local_dataframe(
        matrix.sparkSession, rows, "scaling string, customers bigint, model_rank double"
    )


def retrain_and_promote(
    matrix: DataFrame,
    selected: DataFrame,
    registry: ModelRegistry,
    params: ModelParams = ModelParams(),
) -> DataFrame:
    """Train and register a new model, and promote it only if it strictly outperforms the production model.

    Both models are evaluated only on the customers and selected brands they share. Promotion is the last step,
    so an earlier interruption leaves the production model unchanged.
    """
    champion = load_model(registry.in_service())
    challenger_version = registry.add(
        TrainingSet(build_training_ratings(matrix)).fit(params), params=asdict(params)
    )
    challenger = load_model(challenger_version)
    shared_brands = broadcast_if_small(
        champion.for_brands(selected)
        .for_brands(challenger.brands)
        .brands.select("brand_id")
    )
    purchases = materialize(get_selected_purchases(matrix, shared_brands), "purchases")
    trials = run_concurrently(
        matrix.sparkSession,
        partial(
            Trial.of,
            champion.for_customers(challenger.customers),
            purchases,
            shared_brands,
        ),
        partial(
            Trial.of,
            challenger.for_customers(champion.customers),
            purchases,
            shared_brands,
        ),
    )
    best_idx = _find_best_trial_index(trials)
    if best_idx == 1:
        registry.promote(challenger_version)
    return create_local_dataframe(
        matrix.sparkSession,
        [
            (name, trial.customers, trial.model_rank, i == best_idx)
            for i, (name, trial) in enumerate(zip(("saved", "retrained"), trials))
        ],
        "candidate string, customers bigint, model_rank double, in_service boolean",
    )


def _find_best_trial_index(trials: Sequence[Trial]) -> int:
    """Return the index of the first trial with the lowest mean rank.

    Ranks are rounded so that floating-point noise from distributed summation order cannot break a tie.
    """
    ranks = [
        math.inf if trial.model_rank is None else round(trial.model_rank, 12)
        for trial in trials
    ]
    return ranks.index(min(ranks))
