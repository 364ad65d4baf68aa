"""Tests for source mixing against hand-computed budgets and a full sort of each leaf. All texts are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from brandwise.llm import corpus, queries
from brandwise.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from tests.llm.support import assert_passed_through, with_clashing_columns, words_of
from tests.support import assert_rows, final_plan, create_df, collect_rows

DOCS = "doc_id bigint, text string, lang string, source string"
LEVELS = [
    MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}),
    MixtureLevel("source", {"big": 2}),
]


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        (80, {"big": 30, "small": 15, "other": 15, "german": 20}),
        # "small" is 55 tokens short. The shortfall is split 2:1 between its siblings; German is unaffected.
        (400, {"big": 187, "small": 20, "other": 93, "german": 100}),
        # English as a whole is 130 tokens short; only then is the shortfall reallocated to German.
        (1000, {"big": 400, "small": 20, "other": 200, "german": 380}),
        (9000, {"big": 400, "small": 20, "other": 200, "german": 1000}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    leaves = [
        ("en", "big", 200),
        ("en", "small", 10),
        ("en", "other", 100),
        ("de", "german", 500),
        ("xx", "none", 9),
    ]
    docs = create_df(
        spark,
        [
            (n, "w " * size, lang, source)
            for n, (lang, source, size) in enumerate(leaves)
        ],
        DOCS,
    )
    budgets = mix_sources(
        docs, MixtureConfig(LEVELS, tokens=tokens, max_epochs=2)
    ).budgets
    assert {row.path[1]: row.budget for row in budgets.collect()} == expected


def test_each_leaf_fills_budget_in_epoch_and_seeded_hash_order(spark, either_limits):
    rng = random.Random(9)
    leaf_paths = [
        (rng.choice(["en", "de", None]), rng.choice([*["big"] * 8, "small", None]))
        for _ in range(900)
    ]
    docs = create_df(
        spark,
        [(n, "w " * rng.randrange(30), *leaf) for n, leaf in enumerate(leaf_paths)],
        DOCS,
    )
    config = MixtureConfig(LEVELS, share=1.2, max_epochs=4, seed=7)
    mixture = mix_sources(docs.repartition(5), config)

    epoch_hashes = array(
        *(xxhash64("doc_id", lit(epoch), lit(7)) for epoch in range(4))
    )
    rows = [row for row in docs.withColumn("draws", epoch_hashes).collect() if row.text]
    expected = []
    for leaf in mixture.budgets.collect():
        leaf_rows, remaining_budget = [
            row for row in rows if [row.lang, row.source] == leaf.path
        ], leaf.budget
        for epoch, _, row in sorted(
            (epoch, row.draws[epoch], row) for epoch in range(4) for row in leaf_rows
        ):
            if remaining_budget > 0:
                expected.append((row.doc_id, epoch))
                remaining_budget -= len(words_of(row.text))
    assert_rows(mixture.documents.select("doc_id", "epoch"), expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (None, "x y", None, None),
        (3, "w " * 100_000, "en", "a"),
    ]
    docs = with_clashing_columns(
        create_df(spark, [*rows, *[(4, "z", "de", "a")] * 2], DOCS)
    )
    config = MixtureConfig(LEVELS, share=5.0)
    sampled_df = mix_sources(docs, config).documents
    assert_rows(
        sampled_df.select("doc_id", "epoch"), [(None, 0), (3, 0), (4, 0), (4, 0)]
    )
    assert_passed_through(sampled_df, replaced=["epoch"])
    assert not collect_rows(mix_sources(docs, replace(config, tokens=0)).documents)


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="an epoch"):
        MixtureConfig(LEVELS, max_epochs=0)


def test_sample_corpus_matches_target_mix_without_python_udfs_or_text_shuffle(
    spark, large_tables
):
    sampled_df = queries.source_mixture(spark, large_tables)
    word_counts = Counter()
    for row in sampled_df.collect():
        word_counts[row.domain, row.lang] += len(words_of(row.text))
    for (domain, lang), count in word_counts.items():
        target_share = corpus.DOMAIN_WEIGHTS[domain] * corpus.LANGUAGE_WEIGHTS[lang]
        assert count / word_counts.total() == pytest.approx(target_share, rel=0.1)
    assert not re.search(
        r"Python|Arrow|Exchange \w*partitioning", final_plan(sampled_df)
    )
