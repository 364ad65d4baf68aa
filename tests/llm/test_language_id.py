"""Tests for language identification against a per-word reference and held-out documents. Inline texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from brandwise.llm import queries
from brandwise.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_text,
    stored,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import final_plan, create_df

LABELLED = "lang string, text string"


def extract_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_log_likelihoods(train_data: dict[str, str], text: str) -> np.ndarray:
    frequencies = defaultdict(list)
    for order in (0, 4, 3, 2, 1):
        for train_text in train_data.values():
            counts = Counter(
                feature
                for word in train_text.split()
                for feature in extract_ngrams(word, order)
            )
            frequencies[order].append(
                {feature: count / counts.total() for feature, count in counts.items()}
            )
    log_likelihoods = np.zeros(len(train_data))
    for word in text.split():
        for order, tables in frequencies.items():
            if known_ngrams := [
                ngram
                for ngram in extract_ngrams(word, order)
                if any(ngram in table for table in tables)
            ]:
                unseen_prob = min(min(table.values()) for table in tables) / 2
                log_likelihoods += [
                    np.mean(
                        [
                            math.log(table.get(ngram, unseen_prob))
                            for ngram in known_ngrams
                        ]
                    )
                    for table in tables
                ]
                break
    return log_likelihoods


def test_scores_known_words_directly_and_backs_off_to_ngrams(spark):
    rng = random.Random(8)
    train_data = {
        "x": random_text(rng, 90, "abcd"),
        "y": random_text(rng, 80, "cdeé"),
        "z": random_text(rng, 70, "aé商"),
    }
    texts = [random_text(rng, 2, "abcdeé商q") for _ in range(150)]
    model = fit_language_model(create_df(spark, train_data.items(), LABELLED))
    predictions_df = identify_languages(create_texts_df(spark, texts), model)
    for row in predictions_df.collect():
        likelihoods = np.exp(reference_log_likelihoods(train_data, row.text))
        assert likelihoods[list(train_data).index(row.lang_pred)] == pytest.approx(
            likelihoods.max(), rel=1e-5
        )
        assert row.score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=1e-5
        )
    assert "Exchange" not in final_plan(predictions_df)


def test_handles_edge_case_texts_ties_and_extra_columns(spark):
    train_data = [
        ("en", "the the cat"),
        ("de", "der hund"),
        (None, "le chat"),
        ("fr", None),
        ("en", "12 !"),
    ]
    model = fit_language_model(
        with_clashing_columns(create_df(spark, train_data, LABELLED))
    )
    expected = [
        *((text, "und") for text in (None, "", "12 ?! \U0001f35c\ufe0f")),
        *[("DER, Hund!", "de")] * 2,
        ("商店", "en"),
        ("the " * 1000 + "der " * 200_000, "de"),
        ("hund" * 30_000, "de"),
    ]
    predictions_df = identify_languages(
        with_clashing_columns(create_texts_df(spark, [row[0] for row in expected])),
        model,
    )
    rows = sorted(
        predictions_df.select("doc_id", "text", "lang_pred", "score").collect()
    )
    assert [row[1:3] for row in rows] == expected
    assert [rows[i].score for i in (0, 1, 2, 5)] == [0, 0, 0, 0.5]
    assert_passed_through(predictions_df, replaced=["score"])


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_df(spark, [], LABELLED))
    assert identify_languages(create_texts_df(spark, ["hello"]), model).first()[2:] == (
        "und",
        0,
    )


def test_model_keeps_most_frequent_features_up_to_limit(spark):
    text = " ".join(
        letter * 3 for n, letter in enumerate("abcdefgh", 1) for _ in range(n)
    )
    features = fit_language_model(
        create_df(spark, [("x", text)], LABELLED), longest_ngram=1, most_features=6
    ).features
    assert sorted(features["feature"].to_pylist()) == [
        "f",
        "fff",
        "g",
        "ggg",
        "h",
        "hhh",
    ]


@pytest.mark.parametrize("most_features", [0, 150, 1500])
def test_broadcast_limit_does_not_affect_predictions(
    spark, either_limits, most_features
):
    rng = random.Random(8)
    language_specs = {"x": ("abc", 900), "y": ("bcé", 800), "z": ("aé商", 700)}
    train_data = {
        lang: " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(n_words)
        )
        for lang, (alphabet, n_words) in language_specs.items()
    }
    texts = [random_text(rng, 2, "abcé商q") for _ in range(60)] + rng.sample(
        " ".join(train_data.values()).split(), 60
    )
    texts += [
        *texts[55:65],
        *(f"{text} {text}" for text in texts[55:65]),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(create_texts_df(spark, texts))
    train_df = create_df(spark, train_data.items(), LABELLED)
    baseline_df = identify_languages(docs, fit_language_model(train_df))
    limited_df = identify_languages(
        docs, fit_language_model(train_df, most_features=most_features)
    )
    expected, actual = (
        sorted(df.select("doc_id", "lang_pred", "score").collect())
        for df in (baseline_df, limited_df)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected], rel=1e-6
    )
    assert limited_df.columns == baseline_df.columns
    assert_passed_through(limited_df, replaced=["score"])


def test_held_out_predictions_are_accurate(spark, medium_tables):
    true_langs = stored(medium_tables, "documents", "lang")
    rows = queries.languages(spark, medium_tables).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
