"""Test text statistics and log ratios against Python references, and verdicts against labels. Inline texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from brandwise.llm import queries
from brandwise.llm.quality_rules import (
    STATISTICS,
    QualityRules,
    apply_quality_rules,
    fit_log_ratios,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_text,
    stored,
    create_texts_df,
    with_clashing_columns,
    words_of,
    write_corpus,
)
from tests.support import assert_rows, final_plan, create_df


def reference_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(2)
    unique_words = [f"w{n}" for n in range(150_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a a",
            "a b c a b",
            "x\r\nx\nx\n \n \n\nx\r\n",
            "#*$%&|<> a<b",
            "ab c d a bc d",
        ),
        *(" ".join(unique_words[:length]) for length in (49, 50, 150_000)),
        *(" ".join(unique_words[:75] + unique_words[:repeats]) for repeats in (25, 26)),
        *("".join(rng.choices("ab \n", k=rng.randrange(400))) for _ in range(40)),
    ]
    docs = create_texts_df(spark, texts)
    result = apply_quality_rules(docs, fit_log_ratios(docs, docs.doc_id % 2 == 0))
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(result.select("doc_id", *STATISTICS, "base_failed"), expected)


def test_score_is_mean_smoothed_ngram_log_ratio(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        return [*tokens, *zip([None, *tokens], tokens)]

    good = ["the cat sat, the dog ran", "the dog sat"]
    bad = ["BUY!! the!! dog!!", None]
    trusted, raw = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (good, good + bad)
    )
    ratios = {
        key: math.log((trusted[key] + 1) / (n * trusted.total() / raw.total() + 1))
        for key, n in raw.items()
    }
    docs = create_texts_df(spark, good + bad)
    fitted_ratios = fit_log_ratios(docs, docs.doc_id < len(good), smoothing=1)
    rows = sorted(
        apply_quality_rules(
            docs, fitted_ratios, QualityRules(min_words=0, min_log_ratio=0)
        ).collect()
    )
    expected = [
        sum(map(ratios.get, extract_ngrams(text))) / max(len(extract_ngrams(text)), 1)
        for text in good + bad
    ]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [row.kept for row in rows] == [True, True, False, True]


def test_fit_deduplicates_by_text_and_trusts_text_if_any_duplicate_is_trusted(
    spark, either_limits
):
    rng = random.Random(4)
    schema = "doc_id int, text string, good boolean"
    first, second, third = (random_text(rng, 60) for _ in range(3))
    unique_rows = [(1, first, True), (2, second, None), (3, third, False)]
    duplicated_rows = [
        *unique_rows,
        (0, first, None),
        (4, first, True),
        *[(2, second, None)] * 5,
        (None, third, None),
    ]
    unique_df, duplicated_df = (
        create_df(spark, rows, schema) for rows in (unique_rows, duplicated_rows)
    )
    assert fit_log_ratios(duplicated_df, duplicated_df.good) == fit_log_ratios(
        unique_df, unique_df.good
    )


@pytest.mark.parametrize("near_share", [0.5, 1])
def test_keeps_clean_text_when_its_duplicates_are_a_third_of_rows(
    spark, medium_tables, tmp_path, near_share
):
    texts = stored(medium_tables, "documents", "text")
    quality = stored(medium_tables, "labels", "quality")
    before = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_tables).collect()
    }
    original_id = min(
        n
        for n, row in before.items()
        if row.kept and n not in quality and 100 < row.n_words < 400
    )
    rng, duplicates = random.Random(5), {}
    for doc_id in range(max(texts) + 1, max(texts) + 1 + len(texts) // 2):
        words = texts[original_id].split(" ")
        # The replacement words are synthetic.
        for index in rng.sample(range(len(words)), 2 * (rng.random() < near_share)):
            words[index] = random_text(rng, 1)
        duplicates[doc_id] = " ".join(words)
    documents = [
        (n, text, None, None, None) for n, text in (texts | duplicates).items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[(n, label, None) for n, label in quality.items()],
    )
    after = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    assert {n for n, row in after.items() if row.kept} == {
        n for n, row in before.items() if row.kept
    } | set(duplicates)
    assert after[original_id].log_ratio == pytest.approx(
        before[original_id].log_ratio, abs=0.02
    )


def test_only_base_rules_apply_without_trusted_text(spark):
    text = random_text(random.Random(1), 80)
    rows = [(1, text), (1, text), (None, text), (2, None)]
    docs = with_clashing_columns(create_df(spark, rows, "doc_id int, text string"))
    result = apply_quality_rules(docs, fit_log_ratios(docs, docs.doc_id > 9))
    assert_rows(
        result.select("doc_id", "kept"),
        [(1, True), (1, True), (None, True), (2, False)],
    )
    assert_passed_through(result, replaced=["kept"])


def test_filter_plan_has_no_python_udf_shuffle_or_repeated_tokenization(
    spark, small_tables
):
    plan = final_plan(
        apply_quality_rules(
            spark.read.parquet(f"{small_tables}/documents.parquet"), [0]
        ).where("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert not any(
        "regexp_extract_all" in line for line in plan.splitlines() if "Filter" in line
    )


def test_verdicts_match_labels_for_documents_passing_base_rules(spark, medium_tables):
    quality = stored(medium_tables, "labels", "quality")
    rows = queries.quality_verdicts(spark, medium_tables).collect()
    outcomes = Counter(
        (quality[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in quality and not row.base_failed
    )
    assert outcomes.keys() == {(0, False), (1, True)}
    unlabelled = [
        row.kept for row in rows if row.doc_id not in quality and not row.base_failed
    ]
    assert sum(unlabelled) / len(unlabelled) == pytest.approx(
        outcomes[1, True] / outcomes.total(), abs=0.05
    )
