"""Rank brands with a saved model and evaluate the rankings against validation purchases."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from brandwise.config import AllowListFile, EvaluationRules
from brandwise.model import FactorModel
from brandwise.operators import measures, placements
from brandwise.plans.preparation import MatrixPaths
from brandwise.plans.training import (
    RANKED_LISTS,
    publish_ranked_lists,
    read_matrix_and_selection,
)
from brandwise.session import run_concurrently
from brandwise.sources.model_store import load_model
from brandwise.sources.outputs import Output, Version, Workspace

RANK_MEASURES = "rank_measures"
SCORECARD = "scorecard"


def evaluate(
    model_path: str,
    paths: MatrixPaths,
    allow_list: AllowListFile,
    workspace: Workspace,
    rules: EvaluationRules = EvaluationRules(),
) -> DataFrame:
    """Load a model, matrix and allow-list from their paths and run :func:`evaluate_model`."""
    model_version = Output(workspace.spark, model_path).current()
    if paths.ids and model_version.notes.get("ids") not in (None, paths.ids):
        raise ValueError(
            f"the model in {model_path} was fitted under other id maps than {paths.matrix}; train again"
        )
    matrix, selected = read_matrix_and_selection(workspace.spark, paths, allow_list)
    return evaluate_model(
        load_model(model_version), matrix, selected, workspace, rules, ids=paths.ids
    )


def evaluate_model(
    model: FactorModel,
    matrix: DataFrame,
    selected: DataFrame,
    workspace: Workspace,
    rules: EvaluationRules = EvaluationRules(),
    **notes: Any,
) -> DataFrame:
    """Publish and return the scorecard: mean normalized rank, purchase-history benchmark and all hit rates."""
    metrics_version = rank_and_benchmark(
        model, matrix, selected, workspace, rules, **notes
    )
    hit_rates = measures.hit_rates(
        measures.hit_flags(metrics_version.read("placements")), rules
    )
    return publish_report(
        SCORECARD,
        measures.scorecard(metrics_version.read("ranks"), hit_rates),
        workspace,
    )


def publish_report(name: str, metrics: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish a small table of metrics per cutoff, and copy its rows to the version notes so that they are logged."""
    with workspace.output(name).publish() as draft:
        report = draft.write(name, metrics)
        draft.notes[name] = [row.asDict() for row in sorted(report.collect())]
    return report


def rank_and_benchmark(
    model: FactorModel,
    matrix: DataFrame,
    selected: DataFrame,
    workspace: Workspace,
    rules: EvaluationRules = EvaluationRules(),
    **notes: Any,
) -> Version:
    """Publish the model's ranked lists, then read them back and benchmark them against each customer's history.

    The returned version contains ``purchase_lists`` (one row per entry), the ``placements`` of validation purchases
    in both list types, and the model and benchmark ``ranks`` per customer. Its notes record the mean of each rank.
    """
    n_selected = selected.count()
    with workspace.output(RANK_MEASURES).publish(
        selected_brands=n_selected, **notes
    ) as draft:

        def write_purchase_lists() -> DataFrame:
            ranked = placements.rank_purchases(
                placements.filter_purchase_list_rows(matrix, selected),
                rules.favourites_first,
            )
            return draft.write("purchase_lists", ranked, ["split"])

        purchase_lists, ranked_lists = run_concurrently(
            workspace.spark,
            write_purchase_lists,
            partial(
                publish_ranked_lists,
                model,
                selected,
                workspace.output(RANKED_LISTS),
                **notes,
            ),
        )
        positions = draft.write(
            "placements",
            placements.locate_in_lists_and_history(
                purchase_lists, ranked_lists, selected
            ),
        )
        ranks = measures.both_ranks(positions, n_selected)
        draft.write(
            "ranks",
            ranks,
            model_rank=avg("model_rank"),
            benchmark_rank=avg("benchmark_rank"),
        )
    return draft
