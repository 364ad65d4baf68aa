"""Exact substring deduplication across documents, using suffix automata built over reference shards.

Passages that may recur in later documents (references) are partitioned into small shards, each indexed by a suffix
automaton. Candidate duplicates (readers) are streamed through their shard's automaton to compute matching statistics;
maximal matches that reach the length threshold are removed. :mod:`passage_routing` determines each passage's shard.

The automata of the most-read shards are broadcast, up to the broadcast limit, so their readers are never shuffled.
The remaining shards are shuffled with their readers and replicated once per bounded batch of readers.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    length,
    struct,
    when,
)

from brandwise.functions.numbers import hash_bucket, ceil_div, explode_buckets, total
from brandwise.llm.frames import (
    LookupTable,
    deduplicate_by_id,
    unique_column_name,
    materialize,
    text_bytes,
    with_struct_fields,
)
from brandwise.llm.passage_routing import CROWDED, READER, REFERENCE, route_passages
from brandwise.llm.suffix_automaton import SuffixAutomaton
from brandwise.llm.workers import WorkerLocal, make_batch_udf
from brandwise.session import BROADCAST_BYTES, GROUP_ROWS

_SPANS = "doc_id bigint, start int, stop int"
_SPAN_LIST = "array<struct<start:int,stop:int>>"
# Worker memory per indexed word, excluding its characters: at most two states and three transitions.
_AUTOMATON_BYTES_PER_WORD = 700
_MOST_BROADCAST_SHARDS = 256


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 16_384,
    most_surroundings: int = 64,
) -> DataFrame:
    """Remove every span of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are matched exactly, ignoring the whitespace between them, against the original rather than the cleaned text.
    Repeats within a single document are kept. The result has the columns of ``docs``, with ``text`` cleaned, plus
    ``removed_spans`` (disjoint ``[start, stop)`` ranges of word positions) and ``n_removed``.

    Text without duplicates is unchanged, even if null, empty or very long; fully duplicated text becomes empty. Rows
    with a null id are dropped, the rest are deduplicated by id, and empty input produces empty output. ``shard_words``
    (the target shard size) and ``most_surroundings`` (see :mod:`passage_routing`) affect speed and memory only.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = deduplicate_by_id(docs)
    routed_tables = route_passages(docs, min_words, most_surroundings)
    passages = reduce(DataFrame.union, [table.rows for table in routed_tables]).where(
        col("role") != CROWDED
    )
    spans = _find_matching_spans(_assign_shards(passages, shard_words), min_words)
    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias(spans_col)
    )
    span_lookup = LookupTable(
        spans_by_doc, "spans", row_bytes=48 + 32 * F.size(spans_col)
    )
    for table in routed_tables:
        table.drop()
    return _remove_spans(span_lookup.joined_to_texts(docs, how="left"), spans_col)


def _assign_shards(passages: DataFrame, shard_words: int) -> DataFrame:
    (indexed_words,) = (
        passages.where(col("role") == REFERENCE).agg(total("words")).first()
    )
    return passages.withColumn(
        "shard", hash_bucket(indexed_words // shard_words + 1, "home")
    ).drop("home")


def _find_matching_spans(passages: DataFrame, min_words: int) -> DataFrame:
    """Return (doc_id, start, stop) for the maximal matches of each reader passage against its shard."""
    is_reader = col("role") == READER
    automaton_bytes = col("words").cast("bigint") * _AUTOMATON_BYTES_PER_WORD + length(
        "text"
    )
    shard_sizes = passages.groupBy("shard").agg(
        total(when(is_reader, col("words"))).alias("read_words"),
        total(when(~is_reader, automaton_bytes)).alias("automaton_bytes"),
    )
    shard_sizes = materialize(shard_sizes, "shard-sizes").rows
    is_broadcast = col("shard").isin(_select_broadcast_shards(shard_sizes))
    broadcast_matches = _match_broadcast_shards(passages.where(is_broadcast), min_words)
    return broadcast_matches.union(
        _match_shuffled_shards(passages.where(~is_broadcast), shard_sizes, min_words)
    )


def _select_broadcast_shards(shard_sizes: DataFrame) -> list[int]:
    hot_shards = shard_sizes.orderBy(desc("read_words"), "shard").take(
        _MOST_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(shard.automaton_bytes for shard in hot_shards)
    broadcast_limit = BROADCAST_BYTES.of(shard_sizes.sparkSession)
    return [
        row.shard
        for row, size in zip(hot_shards, cumulative_bytes)
        if size <= broadcast_limit
    ]


def _match_broadcast_shards(passages: DataFrame, min_words: int) -> DataFrame:
    def build_and_serialize(references):
        return pa.table(
            {
                "shard": references["shard"][:1],
                "automaton": [pickle.dumps(tuple(_build_automaton(references)))],
            }
        )

    def deserialize_automata(rows):
        return {
            shard: SuffixAutomaton(*pickle.loads(automaton))
            for shard, automaton in rows
        }

    def match_batches(batches):
        return (
            _match_passages(batch, automata.get().__getitem__, min_words)
            for batch in batches
        )

    references = passages.where(col("role") == REFERENCE)
    serialized = (
        references.groupBy("shard")
        .applyInArrow(build_and_serialize, "shard int, automaton binary")
        .collect()
    )
    automata = WorkerLocal(
        passages.sparkSession, deserialize_automata, [tuple(row) for row in serialized]
    )
    return passages.where(col("role") == READER).mapInArrow(match_batches, _SPANS)


def _match_shuffled_shards(
    passages: DataFrame, shard_sizes: DataFrame, min_words: int
) -> DataFrame:
    def build_and_match(group):
        automaton = _build_automaton(group.filter(pc.equal(group["role"], REFERENCE)))
        readers = group.filter(pc.equal(group["role"], READER))
        return pa.Table.from_batches(
            [_match_passages(readers, lambda _: automaton, min_words)]
        )

    n_batches = ceil_div(col("read_words"), GROUP_ROWS.of(passages.sparkSession))
    hot_shards = LookupTable(
        shard_sizes.select("shard", n_batches.alias("batches")).where(
            col("batches") > 1
        ),
        "busy-shards",
    )
    with_batch_counts = hot_shards.joined_to(passages, "shard", "left").fillna(
        1, ["batches"]
    )
    references = with_batch_counts.where(col("role") == REFERENCE).withColumn(
        "batch", explode_buckets(col("batches"))
    )
    readers = with_batch_counts.where(col("role") == READER).withColumn(
        "batch", hash_bucket(col("batches"), "doc_id", "offset")
    )
    return (
        references.union(readers)
        .groupBy("shard", "batch")
        .applyInArrow(build_and_match, _SPANS)
    )


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    sorted_passages = sorted(
        zip(references["doc_id"].to_pylist(), references["text"].to_pylist())
    )
    return SuffixAutomaton.of(
        (doc_id, text.split()) for doc_id, text in sorted_passages
    )


def _match_passages(
    readers: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> pa.RecordBatch:
    """Find each reader's maximal matches. Near-duplicates produce overlapping spans, so merge them within the task."""
    spans = []
    for row in readers.to_pylist():
        prev_stop = -1
        for start, stop in get_automaton(row["shard"]).maximal_spans(
            row["text"].split(), row["doc_id"], min_words
        ):
            if start > prev_stop:
                spans.append({"doc_id": row["doc_id"], "start": row["offset"] + start})
            spans[-1]["stop"], prev_stop = row["offset"] + stop, stop
    return pa.RecordBatch.from_pylist(
        spans,
        pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}),
    )


def _remove_spans(docs: DataFrame, spans: str) -> DataFrame:
    """Remove the word ranges in the ``spans`` column from each text. Only texts with spans are sent to Python."""

    def clean_batch(texts, span_lists):
        return zip(
            *map(_remove_spans_from_text, texts.to_pylist(), span_lists.to_pylist())
        )

    clean_udf = make_batch_udf(
        clean_batch, f"kept binary, removed_spans {_SPAN_LIST}, n_removed bigint"
    )
    cleaned_col = unique_column_name(docs, "kept")
    result = clean_udf(when(col(spans).isNotNull(), text_bytes()), spans)
    cleaned = with_struct_fields(
        docs, result, [cleaned_col, "removed_spans", "n_removed"]
    )
    return cleaned.withColumn(
        "text", coalesce(col(cleaned_col).cast("string"), "text")
    ).drop(spans, cleaned_col)


def _remove_spans_from_text(
    text: bytes | None, spans: list[dict[str, int]] | None
) -> tuple[bytes | None, list[tuple[int, int]], int]:
    if not spans:
        return None, [], 0
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    is_removed = np.zeros(len(word_starts) - 1, bool)
    for span in spans:
        is_removed[span["start"] : span["stop"]] = True
    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_offsets = [0, *word_starts[boundaries], len(text)]
    cleaned_text = b"".join(
        text[start:stop] for start, stop in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    merged_spans = list(zip(boundaries[::2].tolist(), boundaries[1::2].tolist()))
    return (
        cleaned_text.rstrip() if is_removed[-1] else cleaned_text,
        merged_spans,
        int(is_removed.sum()),
    )
