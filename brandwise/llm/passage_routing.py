"""Route candidate duplicate passages to the same shard, to avoid streaming every document through every shard.

Each window of words has an *anchor*: the minimum hash of its shorter n-grams (its minimizer; Roberts et al., 2004).
Identical windows have the same anchor and adjacent windows usually share one, so a corpus has far fewer anchors
than words. An anchor that occurs in multiple documents gets a *home*, a shard key derived from its first occurrence.
All text around the anchor is routed by that key, so a duplicated passage reaches a single shard intact.
Anchors only generate candidates; the suffix automata verify the matches.

Boilerplate produces hot (``CROWDED``) anchors, which occur in arbitrarily many distinct contexts. Their text is
routed in a second pass that uses whole windows as anchors, so the reference text per shard key does not grow with
the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    lag,
    lit,
    min_by,
    size,
    struct,
    xxhash64,
)

from brandwise.functions.numbers import floor_div
from brandwise.llm.frames import LookupTable, materialize, text_bytes
from brandwise.llm.workers import arrow_schema, batch_texts
from brandwise.operators.skew import lookup
from brandwise.sources.scratch import ScratchTable

# Passage roles: added to the index, matched against the index, or rerouted in the second pass.
REFERENCE, READER, CROWDED = range(3)

_SEGMENTS_SCHEMA = (
    "doc_id bigint, offset int, start int, words int, anchor bigint, content bigint"
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, offset int, words int, role int, home bigint, text binary"
)

# Long documents get one shard key per block of this many words.
_HOME_WORDS = 1024
# Odd multipliers of two independent polynomial hashes.
_ANCHOR_BASE = 0x9E3779B97F4A7C15
_CONTENT_BASE = 0xD6E8FEB86659FD93


def route_passages(
    docs: DataFrame, window: int, max_contexts: int
) -> list[ScratchTable]:
    """Return (doc_id, offset, words, role, home, text) tables of passages that may be duplicated across documents.

    If a window also occurs in a document with a smaller id, then some ``home`` has both a READER passage containing
    the window and a REFERENCE passage with a smaller id that also contains it.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), lit(0).alias("offset"), text_bytes().alias("text")
    )
    first_pass = _route_passages(texts, window, max(1, window * 2 // 5), max_contexts)
    if not first_pass.measured["crowded"]:
        return [first_pass]
    hot_passages = first_pass.rows.where(col("role") == CROWDED).select(*texts.columns)
    return [first_pass, _route_passages(hot_passages, window, window, None)]


def _route_passages(
    texts: DataFrame, window: int, anchor_words: int, max_contexts: int | None
) -> ScratchTable:
    with _find_shared_segments(texts, window, anchor_words) as segments:
        with_roles = _assign_roles(segments, max_contexts)
        spans = (
            _merge_overlapping_segments(with_roles)
            .groupBy("doc_id", "offset")
            .agg(collect_list("cut").alias("cuts"))
        )
        span_lookup = LookupTable(spans, "cuts", row_bytes=64 + 48 * size("cuts"))
    schema = arrow_schema(_PASSAGES_SCHEMA)
    with_spans = span_lookup.joined_to_texts(texts, ["doc_id", "offset"])
    passages = with_spans.mapInArrow(
        lambda batches: _extract_passages(batches, schema), _PASSAGES_SCHEMA
    )
    routed = materialize(passages, "passages", crowded=count_if(col("role") == CROWDED))
    span_lookup.drop()
    return routed


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_words: int
) -> ScratchTable:
    """Return segments whose anchor occurs in multiple documents, with its shard key and first and last document id."""
    segmented = texts.mapInArrow(
        lambda batches: _segment_batches(batches, window, anchor_words),
        _SEGMENTS_SCHEMA,
    )
    with materialize(segmented, "segments") as segments:
        anchors = segments.groupBy("anchor").agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            min_by(col("offset") + col("start"), "doc_id").alias("place"),
        )
        shard_key = xxhash64("first_doc", floor_div(col("place"), _HOME_WORDS))
        shared_anchors = anchors.where(col("first_doc") < col("last_doc"))
        with materialize(
            shared_anchors.withColumn("home", shard_key).drop("place"), "homes"
        ) as routing_table:
            return materialize(
                lookup(segments, routing_table, "anchor"), "shared-segments"
            )


def _assign_roles(segments: DataFrame, max_contexts: int | None) -> DataFrame:
    """Mark segments after the anchor's first document as READER, and only the first of any duplicates as REFERENCE."""
    location = struct("doc_id", "offset", "start", "words")
    indexable = segments.where(col("doc_id") < col("last_doc"))
    references = (
        indexable.groupBy("anchor", "home", "content")
        .agg(F.min(location).alias("place"))
        .drop("content")
    )
    readers = segments.where(col("doc_id") > col("first_doc")).select(
        "anchor", "home", location.alias("place")
    )
    with_roles = references.withColumn("role", lit(REFERENCE)).union(
        readers.withColumn("role", lit(READER))
    )
    if max_contexts is not None:
        context_counts = indexable.groupBy("anchor").agg(
            count_distinct("content").alias("surroundings")
        )
        hot_anchors = LookupTable(
            context_counts.where(col("surroundings") > max_contexts).select("anchor"),
            "crowded",
        )
        to_reroute = hot_anchors.joined_to(segments, "anchor", "left_semi").select(
            "anchor", lit(0), location, lit(CROWDED)
        )
        with_roles = hot_anchors.joined_to(with_roles, "anchor", "left_anti").union(
            to_reroute
        )
    return with_roles.select("place.*", "role", "home")


def _merge_overlapping_segments(segments: DataFrame) -> DataFrame:
    """Merge overlapping segments with the same role and shard key, returning one (doc_id, offset, cut) per span."""
    keys = ["doc_id", "offset", "role", "home"]
    window_spec = Window.partitionBy(*keys).orderBy("start")
    segments = segments.repartition("doc_id", "offset").withColumn(
        "stop", col("start") + col("words")
    )
    flagged = segments.withColumn(
        "opens", col("start") >= lag("stop", default=0).over(window_spec)
    )
    grouped = flagged.withColumn("chain", count_if("opens").over(window_spec)).groupBy(
        *keys, "chain"
    )
    merged = grouped.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.select(
        "doc_id", "offset", struct("start", "stop", "role", "home").alias("cut")
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = []
        for row in batch.to_pylist():
            words = row["text"].split()
            for start, stop, role, shard_key in map(dict.values, row["cuts"]):
                text = b" ".join(words[start:stop])
                passages.append(
                    (
                        row["doc_id"],
                        row["offset"] + start,
                        stop - start,
                        role,
                        shard_key,
                        text,
                    )
                )
        if passages:
            yield pa.record_batch(list(zip(*passages)), schema)


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in batch_texts(batch["text"]):
            text_idx, *columns = _segment_by_anchor(texts, window, anchor_words)
            doc_keys = batch.select(["doc_id", "offset"]).take(row_offset + text_idx)
            names = [*doc_keys.schema.names, "start", "words", "anchor", "content"]
            yield pa.record_batch([*doc_keys.columns, *columns], names)
            row_offset += len(texts)


def _segment_by_anchor(
    texts: list[bytes], window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, start, word count, anchor, content hash) for each run of windows with the same anchor."""
    hashes_by_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    sizes = np.array([len(hashes) for hashes in hashes_by_text])
    # Pad so that a window starts at every word; windows that overrun their text are masked out.
    hashes = np.concatenate([*hashes_by_text, np.zeros(window - 1, np.uint64)])
    text_idx = np.repeat(np.arange(len(texts)), sizes)
    global_idx = np.arange(len(text_idx))
    position = global_idx - (np.cumsum(sizes) - sizes)[text_idx]
    is_valid = position + window <= sizes[text_idx]

    ngrams_per_window = window - anchor_words + 1
    ngram_starts = np.arange(len(hashes) - anchor_words + 1)
    anchors = _sliding_minimum(
        _hash_spans(hashes, ngram_starts, anchor_words, _ANCHOR_BASE), ngrams_per_window
    )

    is_run_start = (position == 0) | (anchors != np.roll(anchors, 1))
    run_offset = global_idx - np.maximum.accumulate(
        np.where(is_run_start, global_idx, 0)
    )
    # Periodic text keeps the same anchor indefinitely, so cap its segments at the maximum length for ordinary text.
    is_segment_start = is_valid & (run_offset % ngrams_per_window == 0)
    starts = np.flatnonzero(is_segment_start)
    lengths = (
        np.bincount(np.cumsum(is_segment_start)[is_valid] - 1, minlength=len(starts))
        + window
        - 1
    )
    content_hashes = _hash_spans(hashes, starts, lengths, _CONTENT_BASE)
    return (
        text_idx[starts],
        position[starts].astype(np.int32),
        lengths.astype(np.int32),
        anchors[starts],
        content_hashes,
    )


def _hash_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int
) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, for each span of word hashes."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
