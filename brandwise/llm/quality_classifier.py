"""A semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses only bag-of-tokens features. The other uses only page metadata: source, size and layout.
In each round, both score every unlabelled document, and each adds a sample of its high-confidence predictions to
the other's training set as pseudo-labels. Held-out labels are used to calibrate both classifiers and to fit the
blend weights for the final score.

The texts are read once. Training rounds use a materialized feature table of about one kilobyte per document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    regexp_count,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from brandwise.functions.arrow import to_ragged
from brandwise.functions.numbers import hash_bucket
from brandwise.llm.frames import (
    WORD_PATTERN,
    label_sample,
    deduplicate_by_id,
    materialize,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)
from brandwise.llm.logistic import Logistic, sigmoid
from brandwise.llm.workers import Tokens, make_batch_udf, make_text_udf
from brandwise.operators.ordering import sample_by_hash
from brandwise.session import create_local_dataframe

CONTENT, METADATA = VIEWS = ("content", "metadata")

_TOKEN_PATTERN = regex.compile(r"\w+|[^\w\s]+")
_ROWS_PER_BATCH = 2048
_LABELS_PER_CALIBRATION_LABEL = 4


@dataclass(frozen=True)
class CoTrainingParams:
    """Co-training hyperparameters.

    The classifiers are fitted on a bounded sample: up to ``most_labelled`` labelled documents, plus up to
    ``pseudo_labels`` more in each of ``exchanges`` rounds. Pseudo-labels are sampled by hash from all documents for
    which one view predicts either class with a calibrated probability of at least ``confidence``, unless the other
    view predicts the opposite class at the same threshold.
    """

    most_labelled: int = 8000
    exchanges: int = 3
    pseudo_labels: int = 2000
    confidence: float = 0.95
    buckets: int = 1024
    threshold: float = 0.5
    seed: int = 0


def metadata_features() -> dict[str, Column]:
    """Return categorical features: the required ``source`` and ``lang`` columns, and binned size and layout metrics."""
    char_count = length(text_or_empty())
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    lines = split(text_or_empty(), "\n")

    def to_log_bin(value: Column, bins_per_doubling: int) -> Column:
        return floor(bins_per_doubling * log2(1 + value))

    return {
        "source": col("source"),
        "lang": col("lang"),
        "characters": to_log_bin(char_count, 2),
        "line_length": to_log_bin(char_count / size(lines), 2),
        "word_length": to_log_bin(try_divide(char_count, word_count), 6),
        "line_variety": floor(8 * size(array_distinct(lines)) / size(lines)),
    }


def co_train_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Mapping[str, Column],
    params: CoTrainingParams = CoTrainingParams(),
) -> DataFrame:
    """Co-train the classifiers and predict the probability that each document is high quality.

    ``labels`` has (doc_id, label), with 1 for good and 0 for bad. ``metadata_cols`` holds the categorical features of
    the metadata view, such as :func:`metadata_features`. Returns (doc_id, content_score, metadata_score, score, kept),
    where ``kept`` is true if the score is at or above the threshold.

    Null text is treated as empty, a null feature is its own category, and null or conflicting labels are ignored.
    Text is never truncated. Without labels, every score is 0.5. Rows with a null id are dropped and the rest are
    deduplicated by id. Identical rows get identical scores, other columns are ignored, and empty input gives an
    empty result.
    """
    content_udf = make_text_udf(
        lambda texts: [_hash_token_features(texts, params.buckets)], "profile binary"
    )
    categories = [
        hash_bucket(params.buckets, lit(name), value)
        for name, value in metadata_cols.items()
    ]
    views = [
        content_udf(text_bytes())["profile"].alias(CONTENT),
        array(*categories).cast("array<int>").alias(METADATA),
    ]
    features = materialize(
        deduplicate_by_id(docs).select(col("doc_id").cast("bigint"), *views), "views"
    ).rows

    sample = label_sample(labels, features, params.most_labelled, params.seed)
    labelled = sample.joined_to(features, "doc_id").toArrow()
    training, calibration = _split_for_calibration(labelled)
    examples = dict.fromkeys(VIEWS, training)
    model = _CoTrainingModel.fit(examples, calibration, params.buckets)
    used_ids = labelled["doc_id"].to_pylist()
    for round_idx in range(params.exchanges):
        pseudo_labelled = _select_confident_examples(
            features, used_ids, model, params, round_idx
        )
        if not pseudo_labelled.num_rows:
            break
        for view in VIEWS:
            new_examples = pseudo_labelled.filter(
                pc.not_equal(pseudo_labelled["teacher"], view)
            ).select(training.column_names)
            examples[view] = pa.concat_tables(
                [examples[view], new_examples.cast(training.schema)]
            )
        used_ids += pseudo_labelled["doc_id"].to_pylist()
        model = _CoTrainingModel.fit(examples, calibration, params.buckets)
    return model.score(features).withColumn("kept", col("score") >= params.threshold)


class _CoTrainingModel(NamedTuple):
    """One classifier and calibrator (Platt, 1999) per view, plus a model that blends the calibrated log odds."""

    classifiers: dict[str, Logistic]
    calibrations: dict[str, Logistic]
    blend: Logistic | None

    @classmethod
    def fit(
        cls, examples: Mapping[str, pa.Table], calibration: pa.Table, num_buckets: int
    ) -> _CoTrainingModel:
        model = cls({}, {}, None)
        labels = np.asarray(calibration["label"])
        for view, rows in examples.items():
            classifier = Logistic.fit(
                _to_normalized_vectors(view, rows[view], num_buckets),
                np.asarray(rows["label"]),
                ridge=0.03,
            )
            holdout_log_odds = classifier.log_odds(
                _to_normalized_vectors(view, calibration[view], num_buckets)
            )
            model.classifiers[view] = classifier
            model.calibrations[view] = _calibrate(holdout_log_odds[:, None], labels)
        return model._replace(
            blend=_calibrate(
                model.calibrated(*(calibration[view] for view in VIEWS)), labels
            )
        )

    def calibrated(self, *columns: pa.Array) -> np.ndarray:
        """Return the calibrated log odds, with one column per view."""
        log_odds = []
        for view, column in zip(VIEWS, columns):
            classifier = self.classifiers[view]
            raw_log_odds = classifier.log_odds(
                _to_normalized_vectors(view, column, len(classifier.weights))
            )
            log_odds.append(self.calibrations[view].log_odds(raw_log_odds[:, None]))
        return np.column_stack(log_odds)

    def score(self, features: DataFrame) -> DataFrame:
        def score_batch(content, metadata):
            chunks = (
                slice(start, start + _ROWS_PER_BATCH)
                for start in range(0, len(content), _ROWS_PER_BATCH)
            )
            log_odds = np.vstack(
                [self.calibrated(content[chunk], metadata[chunk]) for chunk in chunks]
            )
            return *sigmoid(log_odds.T), sigmoid(self.blend.log_odds(log_odds))

        score_cols = ["content_score", "metadata_score", "score"]
        scores = make_batch_udf(
            score_batch, ", ".join(f"{name} double" for name in score_cols)
        )(*VIEWS)
        return with_struct_fields(features, scores, score_cols).drop(*VIEWS)


def _calibrate(log_odds: np.ndarray, labels: np.ndarray) -> Logistic:
    """Fit a logistic calibrator, falling back to averaging the log odds if either class is missing."""
    if len(np.unique(labels)) < 2:
        return Logistic(np.full(log_odds.shape[1], 1 / log_odds.shape[1]), 0.0)
    return Logistic.fit(log_odds, labels, ridge=0.3)


def _split_for_calibration(labelled: pa.Table) -> tuple[pa.Table, pa.Table]:
    ordered = labelled.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    is_holdout = np.arange(1, ordered.num_rows + 1) % _LABELS_PER_CALIBRATION_LABEL == 0
    return ordered.filter(~is_holdout), ordered.filter(is_holdout)


def _select_confident_examples(
    features: DataFrame,
    used_ids: list[int],
    model: _CoTrainingModel,
    params: CoTrainingParams,
    round_idx: int,
) -> pa.Table:
    """Sample confident predictions, returning their features, ``label`` and predicting view (``teacher``)."""
    used_ids_df = broadcast(
        create_local_dataframe(features.sparkSession, zip(used_ids), "doc_id bigint")
    )
    scored = model.score(features.join(used_ids_df, "doc_id", "left_anti"))

    def get_pseudo_label(view: str) -> Column:
        score = col(f"{view}_score")
        return when(score >= params.confidence, 1).when(
            score <= 1 - params.confidence, 0
        )

    non_conflicting = scored.where(
        coalesce(get_pseudo_label(CONTENT) == get_pseudo_label(METADATA), lit(True))
    )
    view_labels = array(
        *(
            struct(lit(view).alias("teacher"), get_pseudo_label(view).alias("label"))
            for view in VIEWS
        )
    )
    pseudo_labels = non_conflicting.select("doc_id", inline(view_labels)).dropna()
    candidates = materialize(
        pseudo_labels.withColumn("offer", xxhash64("doc_id", "teacher")),
        "pseudo-labels",
    )
    with candidates:
        sampled = sample_by_hash(
            candidates, "offer", params.pseudo_labels, params.seed + round_idx
        )
        examples = features.join(broadcast(sampled), "doc_id").toArrow()
    return examples.sort_by([("doc_id", "ascending"), ("teacher", "ascending")])


def _hash_token_features(texts: list[bytes], num_buckets: int) -> list[bytes]:
    """Hash each text's tokens into buckets, quantizing sqrt(count / the text's max count) to one byte per bucket."""
    tokens = Tokens.find(texts, _TOKEN_PATTERN, fold_case=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, tokens.vocabulary.cast(pa.binary()).to_pylist()),
        np.int64,
    )
    vectors = []
    for bucket_ids in np.split(
        (hashes % num_buckets)[tokens.codes],
        np.searchsorted(tokens.text_of, np.arange(1, len(texts))),
    ):
        counts = np.bincount(bucket_ids, minlength=num_buckets)
        vectors.append(
            np.ceil(63 * np.sqrt(counts / max(counts.max(), 1)))
            .astype(np.uint8)
            .tobytes()
        )
    return vectors


def _to_normalized_vectors(view: str, column: pa.Array, num_buckets: int) -> np.ndarray:
    """Decode one view's stored features into L2-normalized row vectors. Rows without features are all zeros."""
    if view == CONTENT:
        vectors = (
            np.frombuffer(b"".join(column.to_pylist()), np.uint8)
            .reshape(-1, num_buckets)
            .astype(np.float32)
        )
    else:
        lengths, categories = to_ragged(column)
        vectors = np.zeros((len(column), num_buckets), np.float32)
        vectors[np.repeat(np.arange(len(column)), lengths), categories] = 1
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
