"""Tests that each pipeline stage takes effect and passes its full output to the next. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLES,
    assert_passed_through,
    random_text,
    with_clashing_columns,
    words_of,
    write_corpus,
)
from tests.support import assert_rows, create_df, collect_rows

SPAM, REPETITIVE, COPY, QUOTER, EXCERPT = range(200, 205)


def make_synthetic_corpus() -> dict[str, list[tuple]]:
    rng = random.Random(12)
    texts = [random_text(rng, 20_000 if n == 7 else 150) for n in range(200)]
    texts += [
        " ".join(f"{word}!!" for word in random_text(rng, 300).upper().split()),
        "again and " * 60,
        texts[1].replace(" ", "\n"),
        f"{random_text(rng, 60)} | {' '.join(texts[2].split()[:70])}",
        " ".join(texts[3].split()[20:90]),
        *EDGE_CASE_TEXTS,
    ]
    lang_sources = [("en", "src0"), ("en", "src0"), ("de", "src10"), (None, None)]
    return {
        "documents": [
            (n, text, *lang_sources[n % 4], text and len(text) or None)
            for n, text in enumerate(texts)
        ],
        "labels": [*((n, 1, None) for n in range(0, 200, 2)), (SPAM, None, None)],
    }


def test_pipeline_end_to_end(spark, tmp_path):
    tables = make_synthetic_corpus()
    data_dir = write_corpus(tmp_path, **tables)
    rows = tables["documents"]
    docs = with_clashing_columns(
        create_df(spark, [*rows, rows[5], (None, *rows[6][1:])], TABLES["documents"])
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        results.append(spark.read.parquet(f"{data_dir}/{name}"))
    for result in results[1:-1]:
        assert result.dtypes == docs.dtypes
        assert_passed_through(result)
    filtered, near_deduped, span_deduped, mixed, packed = (
        result.collect() for result in results[1:]
    )

    assert {row.doc_id for row in filtered} == {
        *range(200),
        COPY,
        QUOTER,
        EXCERPT,
        None,
    }
    assert sorted(row.doc_id for row in near_deduped) == [*range(200), QUOTER, EXCERPT]
    trimmed_text = rows[QUOTER][1].partition("|")[0] + "|"
    assert sorted(row[:5] for row in span_deduped) == [
        *rows[:200],
        (QUOTER, trimmed_text, *rows[QUOTER][2:4], len(trimmed_text)),
    ]
    assert set(mixed) < set(span_deduped) and len(set(mixed)) == len(mixed)
    assert sum(len(words_of(row.text)) for row in mixed) >= 0.8 * sum(
        len(words_of(row.text)) for row in span_deduped
    )
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == collect_rows(
        results[-1]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [9, 9]),
        ("simhash_near_dedup", [0, 3, 4, 5, 6, 9]),
        ("substring_dedup", [0, 1, 2, 3, 4, 5, 6, 9]),
        ("source_mixing", [9, 9]),
        ("packing", [0, 1, 2, 3, 4, 5, 6, 9, 9, None]),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, expected):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate(
            EDGE_CASE_TEXTS[: 3 if name == "source_mixing" else None]
        )
    ]
    rows += [(9, random_text(random.Random(1), 30_000), None, None, None)] * 2 + [
        (None,) * 5
    ]
    docs = with_clashing_columns(create_df(spark, rows, TABLES["documents"]))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path))
    assert_rows(
        (result.where("start = 0") if name == "packing" else result).select("doc_id"),
        zip(expected),
    )
