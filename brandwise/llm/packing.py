"""Hierarchical multi-length packing of documents into training sequences (based on Yao et al., 2025).

Each document is assigned to the smallest context-length tier that fits it. Tiers are packed best-fit from longest
to shortest, and the remaining space in a window is filled from the shorter tiers. If no whole document fits, the
shortest one is split to fill the window exactly. Windows with the same tier and similar attention cost are then
grouped into data-parallel training steps and load-balanced across the ranks of each step.

Tokens are shuffled once, into pools of bounded size that are packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    rpad,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from brandwise.functions.numbers import hash_bucket, explode_buckets, total
from brandwise.llm.frames import LookupTable, text_bytes
from brandwise.llm.token_ids import TextEncoder
from brandwise.llm.workers import WorkerLocal, arrow_schema, batch_texts

_CHUNKS_SCHEMA = "row_hash bigint, doc_id bigint, start bigint, doc_tokens bigint, length int, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary, "
    "sequence_id bigint, offset bigint, context int, step_id bigint, rank int"
)
# Up to this many duplicate rows share a pool; larger groups are salted to avoid skew.
_MAX_DUPLICATES_PER_POOL = 16


@dataclass(frozen=True)
class PackingPlan:
    """Packing configuration: context lengths, data-parallel ranks per step, and bytes of text per pool.

    In each step, a rank gets one window of the longest tier, or the same token budget in windows of one shorter tier.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    end_id: int = 1
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or min(self.tiers[0], self.ranks) < 1
        ):
            raise ValueError(
                "tiers must be positive and ascending, and a step needs a rank"
            )


class Piece(NamedTuple):
    """A slice of a document chunk: ``length`` tokens starting at offset ``skipped``."""

    length: int
    chunk: int
    skipped: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    plan: PackingPlan = PackingPlan(),
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a training sequence.

    ``tokenizer_file`` is a local ``tokenizers`` file; executors do not need a copy. Each document is encoded as its
    token ids plus ``plan.end_id``, ``doc_tokens`` in total, and each token belongs to exactly one piece. A piece holds
    ``length`` ids from position ``start``, stored in ``token_ids`` as little-endian uint32. It is placed at ``offset``
    in sequence ``sequence_id``, which has length ``context`` and is read by ``rank`` in step ``step_id``.

    Each pool has at most one partial sequence, always in the longest tier, and at most one partial step per tier.
    Null or empty text encodes to just the end id, and very long text spans multiple pools. Every row is packed: null
    ids pass through, and duplicate rows are kept and spread across pools if they are frequent.
    ``salt_cols`` lists columns, such as a mixture's ``epoch``, that spread even a few duplicates of a document across
    pools; other columns are ignored. Ties are broken by id and content, and the result is independent of input
    partitioning. Empty input gives an empty result.
    """
    row_hash = xxhash64("doc_id", "text", *salt_cols).alias("row_hash")
    texts = docs.select(
        row_hash, col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    # Add a per-row overhead so that pools of very short texts stay bounded too.
    row_bytes = F.length("text").cast("bigint") + 64
    hash_stats = texts.groupBy("row_hash").agg(
        F.sum(row_bytes).alias("size"), count("*").alias("repeats")
    )
    is_hot_key = col("repeats") > _MAX_DUPLICATES_PER_POOL
    total_bytes, has_hot_keys = hash_stats.agg(
        total("size"), bool_or(is_hot_key)
    ).first()
    if has_hot_keys:
        texts = _salt_duplicate_rows(
            texts,
            LookupTable(
                hash_stats.where(is_hot_key).select("row_hash"), "frequent-rows"
            ),
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = WorkerLocal(docs.sparkSession, TextEncoder, tokenizer_json, plan.end_id)
    chunk_schema = arrow_schema(_CHUNKS_SCHEMA)
    piece_schema = arrow_schema(_PIECES_SCHEMA)

    def encode(batches):
        for batch in batches:
            yield pa.record_batch(
                list(zip(*_tokenize_and_chunk(batch, encoder.get(), plan.tiers[-1]))),
                chunk_schema,
            )

    def pack(chunks):
        return pa.table(list(zip(*_pack_pool(chunks, plan))), piece_schema)

    pool = hash_bucket(total_bytes // plan.pool_bytes + 1, "row_hash", "start")
    return (
        texts.mapInArrow(encode, _CHUNKS_SCHEMA)
        .withColumn("pool", pool)
        .groupBy("pool")
        .applyInArrow(pack, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into training sequences, right-padded with token id 0.

    Returns (sequence_id, context, step_id, rank, lengths, token_ids). ``lengths`` lists the piece lengths in order,
    so that a trainer can mask cross-document attention.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "context", "step_id", "rank").agg(
        sorted_pieces
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * col("context"), lit(b"\0"))
    return sequences.withColumns(
        {"lengths": col("pieces.length"), "token_ids": padded}
    ).drop("pieces")


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack chunks of the given lengths into windows, keyed by tier. No chunk may exceed the longest tier."""
    pending: list[list[Piece]] = [[] for _ in tiers]
    for piece in sorted(
        Piece(length, chunk, 0) for chunk, length in enumerate(lengths)
    ):
        pending[bisect_left(tiers, piece.length)].append(piece)
    windows: dict[int, list[list[Piece]]] = {context: [] for context in tiers}
    for tier, context in reversed(list(enumerate(tiers))):
        while pending[tier]:
            window, remaining = [], context
            while remaining and any(pending):
                window.append(
                    _pop_best_fit(pending, remaining)
                    or _split_shortest(pending, tiers, remaining)
                )
                remaining -= window[-1].length
            windows[tiers[-1] if remaining else context].append(window)
    return windows


def balance_steps(
    windows: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group windows by attention cost into steps of (rank, window) pairs, assigning ranks in zigzag order."""
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    zigzag_ranks = [*range(ranks), *reversed(range(ranks))] * per_rank
    return (
        list(zip(zigzag_ranks, step)) for step in batched(by_cost, ranks * per_rank)
    )


def _salt_duplicate_rows(texts: DataFrame, hot_keys: LookupTable) -> DataFrame:
    """Give each duplicate of a hot key a distinct ``row_hash``, leaving other rows unchanged.

    Identical rows have no column to derive a salt from. Instead, n duplicates are aggregated into one row with a
    count, which is exploded into about sqrt(n) buckets. Each bucket regenerates and numbers its share of the rows.
    """
    counts = (
        hot_keys.joined_to(texts, "row_hash", "left_semi")
        .groupBy(*texts.columns)
        .count()
    )
    num_buckets = ceil(sqrt("count"))
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    bucketed = counts.withColumn("lot", explode_buckets(num_buckets)).repartition(
        parallelism, "row_hash", "lot"
    )
    duplicates = bucketed.withColumn(
        "repeat",
        explode(sequence(col("lot").cast("bigint"), col("count") - 1, num_buckets)),
    )
    salted = duplicates.withColumn("row_hash", xxhash64("row_hash", "repeat")).select(
        *texts.columns
    )
    return hot_keys.joined_to(texts, "row_hash", "left_anti").unionByName(salted)


def _pop_best_fit(pending: list[list[Piece]], remaining: int) -> Piece | None:
    for pieces in reversed(pending):
        if num_fitting := bisect_right(pieces, remaining, key=attrgetter("length")):
            return pieces.pop(num_fitting - 1)
    return None


def _split_shortest(
    pending: list[list[Piece]], tiers: Sequence[int], remaining: int
) -> Piece:
    shortest = next(pieces for pieces in pending if pieces).pop(0)
    tail = Piece(
        shortest.length - remaining, shortest.chunk, shortest.skipped + remaining
    )
    insort(pending[bisect_left(tiers, tail.length)], tail)
    return shortest._replace(length=remaining)


def _tokenize_and_chunk(
    batch: pa.RecordBatch, encoder: TextEncoder, max_length: int
) -> Iterator[tuple]:
    """Tokenize each document and split it into chunks of ``max_length`` tokens plus a remainder."""
    encoded = chain.from_iterable(
        map(encoder.documents, batch_texts(batch["text"], run_bytes=8 << 20))
    )
    for row_hash, doc_id, id_bytes in zip(
        batch["row_hash"].to_pylist(), batch["doc_id"].to_pylist(), encoded
    ):
        ids = np.frombuffer(id_bytes, encoder.type_code)
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield row_hash, doc_id, start, len(ids), len(chunk), chunk.tobytes()


def _pack_pool(pool: pa.Table, plan: PackingPlan) -> Iterator[tuple]:
    chunks = pool.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    ).to_pylist()
    sequence_id = step_id = chunks[0]["pool"] << 32
    for context, windows in fill_windows(
        [chunk["length"] for chunk in chunks], plan.tiers
    ).items():
        for step in balance_steps(windows, plan.ranks, plan.tiers[-1] // context):
            for rank, window in step:
                offset = 0
                for piece in window:
                    yield *_get_piece_fields(
                        piece, chunks[piece.chunk]
                    ), sequence_id, offset, context, step_id, rank
                    offset += piece.length
                sequence_id += 1
            step_id += 1


def _get_piece_fields(piece: Piece, chunk: dict) -> tuple:
    ids = np.frombuffer(chunk["ids"], f"u{len(chunk['ids']) // chunk['length']}")
    token_ids = (
        ids[piece.skipped : piece.skipped + piece.length].astype("<u4").tobytes()
    )
    return (
        chunk["doc_id"],
        chunk["start"] + piece.skipped,
        piece.length,
        chunk["doc_tokens"],
        token_ids,
    )
