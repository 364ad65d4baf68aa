"""End-to-end recommender pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandwise.config import Settings
from brandwise.plans.evaluation import evaluate
from brandwise.plans.preparation import CUSTOMER_FILTERED, MatrixPaths, prepare
from brandwise.plans.training import train
from brandwise.sources.outputs import Workspace


def run_recommender(
    spark: SparkSession, settings: Settings, resume: bool = False
) -> DataFrame:
    """Prepare, train, rank and evaluate, then return the scorecard. ``resume`` reuses completed preparation stages."""
    workspace = Workspace(spark, settings.workspace)
    stages = prepare(
        settings.feeds, settings.allow_list, workspace, settings.preparation, resume
    )
    paths = MatrixPaths.prepared_in(workspace)
    model_version = train(
        stages[CUSTOMER_FILTERED].read("matrix"),
        workspace,
        settings.model,
        ids=paths.ids,
    )
    return evaluate(
        model_version.root.path,
        paths,
        settings.allow_list,
        workspace,
        settings.evaluation,
    )
