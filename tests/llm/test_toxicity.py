"""Test fuzzy matching against edit distances, and scores against labels. Inline texts and insults are synthetic."""

import random
from collections import Counter
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandwise.llm import fuzzy_lexicon, queries
from brandwise.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, allowed_edits
from brandwise.llm.toxicity import ToxicityParams, fit_toxicity_model, score_toxicity
from brandwise.session import BROADCAST_BYTES, overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_text,
    stored,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import final_plan, create_df

LABELS = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two insults, a benign word one edit from the first, and a toxic text with many near-duplicates."""
    rng = random.Random(3)
    toxic = [
        f"{random_text(rng, 20)} {insult} {random_text(rng, 20)}"
        for insult in ["grumbo", "zoggwomble"] * 30
    ]
    near_duplicates = [f"grumbo in the quaint harbour town {n}" for n in range(40)]
    clean = [
        f"{random_text(rng, 20)} {word} {random_text(rng, 20)}"
        for word in ["gumbo", "town", "in the"] * 150
    ]
    labels = [
        (n, int(n < len(toxic + near_duplicates)))
        for n in range(len(toxic + near_duplicates + clean))
    ]
    return fit_toxicity_model(
        create_texts_df(spark, toxic + near_duplicates + clean),
        create_df(spark, labels, LABELS),
    )


def scored(spark, model, texts) -> list:
    return sorted(score_toxicity(create_texts_df(spark, texts), model).collect())


@cache
def edit_distance(word: str, term: str) -> int:
    """Return the edit distance, counting deletions, insertions, substitutions and adjacent transpositions."""
    if not word or not term:
        return len(word + term)
    operations = [(1, 0, 1), (0, 1, 1), (1, 1, word[0] != term[0])]
    if word[:2] == term[:2][::-1]:
        operations.append((2, 2, 1))
    return min(cost + edit_distance(word[i:], term[j:]) for i, j, cost in operations)


@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=8),
    st.lists(st.text("abéz", max_size=11)),
)
def test_finds_nearest_term_within_allowed_edit_distance(terms, words):
    def find_nearest(word):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        return min(
            (pair for pair in distances if pair[0] <= allowed_edits(terms[pair[1]])),
            default=(0, NO_TERM),
        )

    words += [
        edited
        for term in terms
        for edited in (term, term[1:], term[2:], f"z{term}z", f"{term[:2]}z{term[3:]}")
    ]
    words += [
        word[:i] + word[i : i + 2][::-1] + word[i + 2 :]
        for word in words
        for i in range(len(word) - 1)
    ]
    term_ids, edits = FuzzyLexicon(terms).nearest(words)
    assert list(zip(edits.tolist(), term_ids.tolist())) == list(
        map(find_nearest, words)
    )


def test_matches_short_terms_with_transpositions_masking_and_leetspeak():
    # These misspellings are synthetic.
    terms = ["idiot", "stupid", "moron", "fool", "sot", "f00l"]
    expected = {
        "idoit": 0,
        "1d10t": 0,
        "1d01t": 0,
        "stpuid": 1,
        "m0r0n": 2,
        "f**l": 3,
        "s0t": 4,
        "f00l": 5,
    }
    expected |= dict.fromkeys(["m3r3n", "507", "d**r", "diito"], NO_TERM)
    term_ids, edits = FuzzyLexicon(terms).nearest(list(expected))
    assert term_ids.tolist() == list(expected.values())
    assert edits.tolist()[:8] == [1] * 7 + [0]


def test_flags_transposed_and_obfuscated_insults(spark, model):
    # These misspellings are synthetic.
    rows = scored(spark, model, ["what a grmubo", "what a 9rumb0", "what a gr**bo"])
    assert [(row.predicted, row.terms) for row in rows] == [(1, ["grumbo"])] * 3


def test_resetting_transition_cache_preserves_matches(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "_MOST_STATES", 3)
    monkeypatch.setattr(fuzzy_lexicon, "_WORDS_AT_ONCE", 2)
    assert (
        FuzzyLexicon(["grumbo"]).nearest(["grumb0", "x", "rumbo"] * 3)[0].tolist()
        == [0, NO_TERM, 0] * 3
    )


def test_lexicon_includes_insults_and_excludes_rare_words_from_near_duplicates(model):
    assert sorted(model.terms[:2]) == ["grumbo", "zoggwomble"] and not {
        "quaint",
        "harbour",
    } & set(model.terms)


def test_fit_keeps_all_supported_terms_or_raises_over_broadcast_limit(spark):
    rng = random.Random(6)
    insults = ["".join(rng.choices("bcdfghjkmpq", k=7)) for _ in range(1100)]
    toxic = [" ".join(rng.sample(insults, len(insults))) for _ in range(4)]
    docs = create_texts_df(spark, [random_text(rng, 5000), *toxic])
    labels = create_df(spark, [(n, int(n > 0)) for n in range(5)], LABELS)
    fitted_model = fit_toxicity_model(docs, labels)
    assert set(fitted_model.terms) == set(insults)
    assert all(row.evidence > 0 for row in scored(spark, fitted_model, insults))
    with overridden(spark, {BROADCAST_BYTES.key: 20_000}), pytest.raises(
        ValueError, match=BROADCAST_BYTES.key
    ):
        fit_toxicity_model(docs, labels)


def test_flags_misspellings_at_any_position_but_not_benign_words(spark, model):
    toxic = [
        "what a GRUMBO!!",
        "such a z0ggw*mble",
        "zogwomble",
        "la " * 200_000 + "zoggwomble " * 40,
    ]
    rows = scored(spark, model, [*toxic, "a bowl of gumbo", "the quaint harbour"])
    assert [row.predicted for row in rows] == [1, 1, 1, 1, 0, 0]
    assert [row.terms for row in rows[:2]] == [["grumbo"], ["zoggwomble"]]


def test_quoted_insults_have_lower_weight_than_direct_abuse(spark, model):
    expected_weights = {
        "that grumbo": 1,
        "you utter grumbo": 2,
        'the note read "you utter grumbo" in red': 0.1,
        "sie schrieb „so ein grumbo“": 0.1,
        "the word grumbo is rude": 0.1,
        "I said you grumbo": 2,
        '"fine" grumbo "fine"': 1,
        'a stray " grumbo\nand one more "': 1,
        "they said so and so on, grumbo": 1,
        "so they said": 0,
        "grumbo": 1,
    }
    evidence = [row.evidence for row in scored(spark, model, expected_weights)]
    assert [value / evidence[0] for value in evidence] == pytest.approx(
        list(expected_weights.values())
    )


def test_handles_edge_case_rows_and_extra_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "grumbo"), *[(50, "grumbo")] * 2]
    result = score_toxicity(
        with_clashing_columns(create_df(spark, rows, "doc_id bigint, text string")),
        model,
    )
    assert [(row.predicted, 0 < row.score < 1) for row in result.collect()] == [
        (t == "grumbo", True) for _, t in rows
    ]
    assert_passed_through(result, replaced=["score"])
    assert "Exchange" not in final_plan(result)


def test_seed_terms_work_without_usable_labels(spark):
    docs = with_clashing_columns(create_texts_df(spark, EDGE_CASE_TEXTS))
    labels = create_df(
        spark, [(3, 1), (3, 0), (None, 1), (4, None), (0, 1), (5, 0)], LABELS
    )
    seeded_model = fit_toxicity_model(
        docs, labels, ToxicityParams(seed_terms=["Grumbo"])
    )
    assert [
        row.predicted
        for row in scored(spark, seeded_model, ["you grumb0", "hello", None])
    ] == [1, 0, 0]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    labels = stored(large_tables, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_tables).collect()
    outcomes = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        outcomes[1, 1] > 0.9 * (outcomes[1, 1] + outcomes[1, 0])
        and outcomes[0, 1] < 0.005 * outcomes[0, 0]
    )
