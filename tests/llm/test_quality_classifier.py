"""Tests for the co-trained quality classifier against held-out labels. Inline texts are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from brandwise.llm import queries
from brandwise.llm.logistic import Logistic, sigmoid
from brandwise.llm.quality_classifier import (
    CoTrainingParams,
    co_train_quality,
    metadata_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import create_df

DOCS = "doc_id bigint, text string, lang string, source string"
LABELS = "doc_id bigint, label int"


def test_logistic_regression_converges():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(500, 6))
    labels = (rng.random(500) < sigmoid(2 * features[:, 0] - 1)).astype(int)
    model = Logistic.fit(features, labels, ridge=0.5)
    residuals = sigmoid(model.log_odds(features)) - labels
    assert (
        np.abs([*(features.T @ residuals + 0.5 * model.weights), residuals.sum()]).max()
        < 0.5
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_tables):
    quality_labels = stored(large_tables, "labels", "quality")
    rows = queries.quality_scores(spark, large_tables).collect()
    assert len(rows) == len(stored(large_tables, "documents", "lang"))
    held_out = [row for row in rows if row.held_out and row.doc_id in quality_labels]
    y_true, scores = np.array(
        [(quality_labels[row.doc_id], row.score) for row in held_out]
    ).T
    assert (
        np.mean((scores >= 0.5) == y_true) > 0.96
        and np.mean(scores[y_true == 1] >= 0.5) > 0.98
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_co_training_propagates_labels_between_views(spark):
    """Labelled data covers two alphabets and two sources; two more alphabets appear unlabelled in the same sources."""
    rng = random.Random(4)
    groups = [("abc", "press"), ("def", "spam"), ("ghi", "press"), ("jkl", "spam")]
    docs = create_df(
        spark,
        [
            (n, random_text(rng, 60, groups[n % 4][0]), None, groups[n % 4][1])
            for n in range(800)
        ],
        DOCS,
    )
    labels = create_df(spark, [(n, 1 - n % 2) for n in range(800) if n % 4 < 2], LABELS)

    def compute_margin(params: CoTrainingParams) -> float:
        scored_df = co_train_quality(docs, labels, {"source": col("source")}, params)
        group_means = dict(
            scored_df.groupBy(col("doc_id") % 4).avg("content_score").collect()
        )
        return group_means[2] - group_means[3]

    params = CoTrainingParams(exchanges=1, confidence=0.9)
    assert (
        compute_margin(replace(params, exchanges=0)) < 0.5
        and compute_margin(params) > 0.9
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 0), (None, 1), (2, None), (99, 1)]]
)
def test_edge_case_rows_get_neutral_scores_without_valid_labels(spark, labels):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_clashing_columns(
        create_df(spark, [*rows, rows[3], (None, "no id", "en", "web")], DOCS)
    )
    scored_df = co_train_quality(
        docs, create_df(spark, labels, LABELS), metadata_features()
    )
    assert sorted(map(tuple, scored_df.collect())) == [
        (n, 0.5, 0.5, 0.5, True) for n in range(len(rows))
    ]
