"""Training pipeline: fit and save the factor model, warm-start from a saved model, and publish rankings."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from brandwise.config import AllowListFile, ModelParams
from brandwise.model import FactorModel
from brandwise.operators.filters import select_brands
from brandwise.operators.link_sums import SourceVectors
from brandwise.operators.scoring import rank_brands
from brandwise.operators.training import (
    TrainingSet,
    build_customer_solver,
    init_brand_vectors,
    build_training_ratings,
    unrated_rows,
)
from brandwise.plans.preparation import MatrixPaths
from brandwise.session import run_concurrently
from brandwise.sources.allow_list import read_allow_list
from brandwise.sources.model_store import load_model, save_model
from brandwise.sources.outputs import Output, Version, Workspace
from brandwise.sources.scratch import materialize
from brandwise.sources.tables import read_table

MODEL, RANKED_LISTS = "model", "ranked_lists"


def train_and_rank(
    paths: MatrixPaths,
    allow_list: AllowListFile,
    workspace: Workspace,
    params: ModelParams = ModelParams(),
) -> DataFrame:
    """Fit and save a model, then use the saved model to publish each customer's ranking of the selected brands."""
    matrix, selected = read_matrix_and_selection(workspace.spark, paths, allow_list)
    model = load_model(train(matrix, workspace, params, ids=paths.ids))
    return publish_ranked_lists(
        model, selected, workspace.output(RANKED_LISTS), with_scores=True, ids=paths.ids
    )


def read_matrix_and_selection(
    spark: SparkSession, paths: MatrixPaths, allow_list: AllowListFile
) -> tuple[DataFrame, DataFrame]:
    """Read a stored matrix and look up the ids of the allow-listed brands in its brand map."""
    brand_map = read_table(spark, "brand_map", paths.brand_map)
    return read_table(spark, "interactions", paths.matrix), select_brands(
        brand_map, read_allow_list(spark, allow_list)
    )


def train(
    matrix: DataFrame,
    workspace: Workspace,
    params: ModelParams = ModelParams(),
    **notes: Any,
) -> Version:
    """Fit a model to the log-scaled training counts and save it with its parameters, replacing any previous model."""
    return train_and_count(matrix, workspace, params, **notes)[0]


def train_and_count(
    matrix: DataFrame,
    workspace: Workspace,
    params: ModelParams = ModelParams(),
    **notes: Any,
) -> tuple[Version, DataFrame]:
    """Train as in :func:`train` and also return the rating count per vector as (side, id, n_ratings)."""
    training_set, n_quarantined = run_concurrently(
        workspace.spark,
        lambda: TrainingSet(build_training_ratings(matrix)),
        lambda: quarantine_negative_counts(matrix, workspace.output("unrated")),
    )
    notes |= {"params": asdict(params), "unrated_rows": n_quarantined}
    return (
        save_model(training_set.fit(params), workspace.output(MODEL), **notes),
        training_set.rating_counts,
    )


def quarantine_negative_counts(matrix: DataFrame, output: Output) -> int:
    """Publish the training ``rows`` with negative counts, which cannot be log-scaled, and return the row count."""
    with output.publish() as draft:
        draft.write("rows", unrated_rows(matrix), unrated_rows=count("*"))
    return draft.notes["unrated_rows"]


def publish_ranked_lists(
    model: FactorModel,
    selected: DataFrame,
    output: Output,
    with_scores: bool = False,
    **notes: Any,
) -> DataFrame:
    """Publish ``lists`` (cust_id, brands): per customer, all selected brands with a vector, by descending score."""
    ranked_lists = rank_brands(
        model.customers, model.for_brands(selected).brands, with_scores=with_scores
    )
    with output.publish(**notes) as draft:
        return draft.write("lists", ranked_lists)


def refresh(
    matrix: DataFrame,
    brands: DataFrame,
    workspace: Workspace,
    params: ModelParams,
    run_name: str,
) -> Version:
    """Warm-start from the given brand vectors, train for ``params.iterations`` iterations and save the model.

    Training from scratch yields an arbitrary rotation of the vector space; a warm start keeps old and new vectors
    comparable. Brands without a vector are initialised to zero. Each iteration is checkpointed, so rerunning with
    the same ``run_name`` after an interruption resumes from the last completed iteration.
    """
    checkpoints = workspace.output(f"refresh/{run_name}")
    checkpoint = checkpoints.latest()
    if checkpoint and checkpoint.notes["params"] != asdict(params):
        raise ValueError(
            f"refresh {run_name!r} was begun with other parameters: {checkpoint.notes['params']}"
        )
    completed_iterations = checkpoint.notes["sweep"] if checkpoint else 0
    if completed_iterations < params.iterations:
        ratings = build_training_ratings(matrix.where(col("txn") > 0))
        solver = build_customer_solver(ratings, params)
        brands = (
            checkpoint.read("brands")
            if checkpoint
            else materialize(init_brand_vectors(ratings, brands, params.rank), "start")
        )
        for iteration in range(completed_iterations + 1, params.iterations + 1):
            previous_vectors = SourceVectors(
                brands.select("brand_id", "features"), params.rank
            )
            with checkpoints.publish(
                sweep=iteration, rank=params.rank, params=asdict(params)
            ) as checkpoint:
                checkpoint.write(
                    "customers", solver.solve(previous_vectors).drop("n_ratings")
                )
                brands = checkpoint.write(
                    "brands",
                    solver.and_back().solve(previous_vectors).drop("n_ratings"),
                )
            previous_vectors.release()
    return save_model(
        load_model(checkpoint),
        workspace.output(MODEL),
        params=asdict(params),
        refresh=run_name,
    )
