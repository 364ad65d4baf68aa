"""Tests that sequence packing preserves every document's token IDs. Inline texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brandwise.llm import queries
from brandwise.llm.corpus import tokenizer_file
from brandwise.llm.packing import (
    PackingPlan,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from brandwise.llm.token_ids import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    stored,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows

PLAN = PackingPlan(tiers=(8, 32, 128), ranks=2, pool_bytes=20_000)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u0301'sΣİÉßµª1a.!",
    "<|endoftext|>",
    "'ll",
    "\U0001f35c",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, TextEncoder]:
    tokenizer_json = (
        Path(tokenizer_file()).with_name(request.param).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json, 1)


def encode_texts(texts) -> list[np.ndarray]:
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def collect_contiguous_segments(rows, key_col: str, offset_col: str) -> dict[int, list]:
    """Group segments by document or sequence, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == sum(
            segment.length for segment in groups[row[key_col]]
        )
        groups[row[key_col]].append(row)
    return groups


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoders, texts):
    tokenizer, encoder = encoders
    actual = [
        np.frombuffer(ids, encoder.type_code).tolist()
        for ids in encoder.documents([t.encode() for t in texts])
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@given(st.lists(st.integers(1, 128), max_size=60))
def test_at_most_one_window_needs_padding(lengths):
    windows = fill_windows(lengths, PLAN.tiers)
    segments = [
        segment for tier in windows.values() for window in tier for segment in window
    ]
    tokens = sorted(
        (segment.chunk, segment.skipped + i)
        for segment in segments
        for i in range(segment.length)
    )
    assert tokens == [
        (chunk, i) for chunk, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [
        (size, size - sum(segment.length for segment in window))
        for size, tier in windows.items()
        for window in tier
    ]
    assert [size for size, gap in gaps if gap] in ([], [128]) and all(
        gap >= 0 for _, gap in gaps
    )


def test_fills_gaps_from_shorter_tiers_before_splitting_chunks():
    windows = fill_windows([100, 25, 3, 20, 12, 8], PLAN.tiers)
    lengths = {
        size: [[segment.length for segment in window] for window in tier]
        for size, tier in windows.items()
    }
    assert lengths == {128: [[100, 25, 3]], 32: [[20, 12]], 8: [[8]]}


def test_attention_cost_is_balanced_across_ranks():
    rng = random.Random(1)
    windows = fill_windows([rng.randint(1, 128) for _ in range(3000)], [128])[128]
    total_max_cost = total_mean_cost = 0
    for step in balance_steps(rng.sample(windows, len(windows)), ranks=4, per_rank=2):
        rank_costs = Counter()
        for rank, window in step:
            rank_costs[rank] += sum(segment.length**2 for segment in window)
        total_max_cost = total_max_cost + max(rank_costs.values())
        total_mean_cost = total_mean_cost + rank_costs.total() / 4
    assert total_max_cost < 1.01 * total_mean_cost


def test_packing_round_trips_regardless_of_input_partitioning(spark):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.choice([1, 2, 10, 50, 400])) for _ in range(200)),
    ]
    docs = with_clashing_columns(create_texts_df(spark, texts))
    segments_df = pack_documents(docs, tokenizer_file(), PLAN)
    rows = segments_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(segments_df).collect()
    }
    segments_by_doc = collect_contiguous_segments(rows, "doc_id", "start")
    for doc_id, ids in enumerate(encode_texts(texts)):
        actual = [
            sequences[s.sequence_id].token_ids[4 * s.offset : 4 * (s.offset + s.length)]
            for s in segments_by_doc[doc_id]
        ]
        assert b"".join(actual) == ids.tobytes() and {
            segment.doc_tokens for segment in segments_by_doc[doc_id]
        } == {len(ids)}
    for sequence_id, segments in collect_contiguous_segments(
        rows, "sequence_id", "offset"
    ).items():
        sequence = sequences[sequence_id]
        assert (
            sequence.lengths == [segment.length for segment in segments]
            and len(sequence.token_ids) == 4 * sequence.context
        )
    assert len({(row.step_id, row.context) for row in rows}) == len(
        {row.step_id for row in rows}
    )
    assert collect_rows(
        pack_documents(docs.repartition(3), tokenizer_file(), PLAN)
    ) == collect_rows(segments_df)


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = create_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id int, text string"
    )
    segments_df = pack_documents(docs, tokenizer_file(), PLAN).select(
        "doc_id", "length", "context"
    )
    assert Counter(map(tuple, segments_df.collect())) == {
        (1, 2, 128): 2,
        (None, 1, 128): 1,
    }


def test_heavily_duplicated_row_does_not_skew_pools(spark):
    rng = random.Random(9)
    rows = [
        *[(1, random_text(rng, 30))] * 1500,
        *[(None, None)] * 17,
        *((n, random_text(rng, 30)) for n in range(2, 300)),
    ]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    segments_df = pack_documents(docs, tokenizer_file(), PLAN)
    tokens_by_doc = Counter()
    tokens_by_pool = Counter()
    expected = Counter()
    for segment in segments_df.collect():
        tokens_by_doc[segment.doc_id] += segment.length
        tokens_by_pool[segment.sequence_id >> 32] += segment.length
    for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows)):
        expected[doc_id] += len(ids)
    assert tokens_by_doc == expected
    assert len(tokens_by_pool) > 10 and max(
        tokens_by_pool.values()
    ) < 1.5 * tokens_by_pool.total() / len(tokens_by_pool)
    assert collect_rows(
        pack_documents(docs.repartition(3), tokenizer_file(), PLAN)
    ) == collect_rows(segments_df)


def test_sample_corpus_packs_with_minimal_padding(spark, medium_tables):
    texts = stored(medium_tables, "documents", "text")
    rows = queries.packed_pieces(spark, medium_tables).collect()
    token_ids = dict(zip(texts, encode_texts(texts.values())))
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert (
        collect_contiguous_segments(rows, "doc_id", "start").keys() == token_ids.keys()
    )
    total_tokens = sum(map(len, token_ids.values()))
    context_lengths = {row.sequence_id: row.context for row in rows}
    assert (
        sum(row.length for row in rows)
        == total_tokens
        > 0.997 * sum(context_lengths.values())
    )
    assert len(set(context_lengths.values())) > 1
