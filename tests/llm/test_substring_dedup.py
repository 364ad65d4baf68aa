"""Test substring deduplication against a brute-force sliding-window reference. All texts are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandwise.llm import passage_routing, substring_dedup
from brandwise.llm.substring_dedup import remove_repeated_spans
from brandwise.llm.suffix_automaton import SuffixAutomaton
from brandwise.session import BROADCAST_BYTES, BROADCAST_ROWS, GROUP_ROWS, overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_text,
    create_texts_df,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows, create_df

SHORT_TEXTS = st.text("ab", max_size=12)


def reference_substring_dedup(texts: list, window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_indices = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
        seen.update(ngrams)
    return deduplicated


def make_overlapping_texts(window: int) -> list:
    """Generate duplicates, overlapping excerpts, periodic text, and boilerplate in varying contexts."""
    rng = random.Random(window)
    boilerplate = random_text(rng, window + 5)
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 5000)]
    for _ in range(90):
        source_words = words_of(rng.choice(texts))
        start = rng.randrange(len(source_words) + 1)
        parts = [
            random_text(rng, rng.randrange(2 * window), "ab"),
            "\n\t".join(
                source_words[
                    start : start
                    + rng.choice([window - 1, window, window + 1, 4 * window])
                ]
            ),
            rng.choice(
                [
                    boilerplate,
                    "",
                    "la " * rng.randrange(3 * window),
                    "la di da " * window,
                ]
            ),
        ]
        texts.append(" ".join(rng.sample(parts, 3)))
    return [*texts, *texts[::7]]


@given(st.lists(SHORT_TEXTS, max_size=5), SHORT_TEXTS, st.integers(0, 5))
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, text, doc_id
):
    automaton = SuffixAutomaton.of(enumerate(passages))
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n
            or any(text[end - n : end] in passage for passage in passages[:doc_id])
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text, doc_id)) == expected


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(50, 64 << 20), (50, 1 << 20), (6, 0), (1, 1 << 20)]
)
def test_span_removal_matches_reference_across_broadcast_limits(
    spark, window, broadcast_bytes
):
    texts = make_overlapping_texts(window)
    limits = {
        BROADCAST_BYTES.key: broadcast_bytes,
        BROADCAST_ROWS.key: 20,
        GROUP_ROWS.key: 500,
    }
    with overridden(spark, limits):
        cleaned = remove_repeated_spans(
            create_texts_df(spark, texts), window, shard_words=400, most_surroundings=3
        )
        rows = sorted(cleaned.collect())
    assert [words_of(row.text) for row in rows] == reference_substring_dedup(
        texts, window
    )
    for row, text in zip(rows, texts):
        assert row.n_removed == len(words_of(text)) - len(words_of(row.text))
        assert row.n_removed == sum(
            span.stop - span.start for span in row.removed_spans
        )
        assert row.n_removed or row.text == text


def test_shared_boilerplate_is_indexed_once_and_read_in_bounded_batches(
    spark, monkeypatch
):
    def spy_route_passages(*args):
        tables = passage_routing.route_passages(*args)
        for table in tables:
            references = table.rows.where(f"role = {passage_routing.REFERENCE}")
            indexed_word_counts.extend(
                n_words
                for _, n_words in references.groupBy("home").sum("words").collect()
            )
        return tables

    rng, indexed_word_counts = random.Random(1), []
    boilerplate = random_text(rng, 60)
    texts = [
        f"{random_text(rng, 40)} from{n} {boilerplate} to{n} {random_text(rng, 40)}"
        for n in range(1500)
    ]
    monkeypatch.setattr(substring_dedup, "route_passages", spy_route_passages)
    cleaned = remove_repeated_spans(create_texts_df(spark, texts))
    assert_rows(cleaned.groupBy("n_removed").count(), [(0, 1), (60, 1499)])
    assert max(indexed_word_counts) < 0.05 * 1500 * 60


def test_handles_whitespace_edge_case_ids_and_extra_columns(spark):
    rows = [
        (-5, "a b c"),
        (2**62, "x\n\ny a\tb  c\nz  !"),
        *[(7, "q a b c\n")] * 2,
        (None, "x y a"),
        (9, None),
    ]
    cleaned = remove_repeated_spans(
        with_clashing_columns(create_df(spark, rows, "doc_id bigint, text string")), 3
    )
    expected = [(-5, "a b c", 0), (2**62, "x\n\ny z  !", 3), (7, "q", 3), (9, None, 0)]
    assert_rows(cleaned.select("doc_id", "text", "n_removed"), expected)
    assert_passed_through(cleaned, replaced=["n_removed"])
