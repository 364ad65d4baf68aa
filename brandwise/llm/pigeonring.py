"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``k`` consecutive segments has at most ``k * d / m`` differing bits.
Short chains, whose threshold is below one, must match exactly and form the bucket key. Within a bucket, the longer
chains prune candidate pairs before the full Hamming distance is computed.

Fingerprints in an oversized bucket share its key, so they can only differ in the remaining bits. A new ring over
those bits splits the bucket further without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_set, lit, posexplode

from brandwise.functions.numbers import hash_bucket, constant_array
from brandwise.llm.frames import LookupTable, materialize

_ROWS_PER_TASK = 250_000


class Chain(NamedTuple):
    """Filters for one starting segment: an exact-match bitmask, and (bitmask, max distance) for each longer chain."""

    equal: int
    budgets: list[tuple[int, int]]


def build_ring_chains(
    equal_mask: int, max_distance: int, num_segments: int
) -> list[Chain]:
    """Build one chain per starting segment of a ring over the bits not set in ``equal_mask``."""
    free_bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    size = min(num_segments, len(free_bits))
    ring = [
        sum(free_bits[len(free_bits) * i // size : len(free_bits) * (i + 1) // size])
        for i in range(size)
    ]
    chains = []
    for start in range(size):
        prefixes = list(accumulate(ring[start:] + ring[:start]))
        # Keep only the longest chain per threshold, since it implies the shorter ones.
        longest_masks = {
            length * max_distance // size: mask
            for length, mask in enumerate(prefixes, 1)
        }
        budgets = [
            (mask, budget)
            for budget, mask in longest_masks.items()
            if 0 < budget < max_distance
        ]
        chains.append(Chain(equal_mask | longest_masks[0], budgets))
    return chains


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, num_segments: int, max_bucket_size: int
) -> DataFrame:
    """Return (node, neighbour) edges that link distinct ``fingerprint`` values into connected components.

    The components are the same as for all pairs within ``max_distance``. Each task reduces its matching pairs to
    star graphs before emitting them, so a dense cluster costs one edge per member per bucket.
    """
    if not 0 <= max_distance < num_segments <= 64:
        raise ValueError(
            "a ring needs more segments than bits may differ, and has at most 64"
        )
    levels = _bucket_levels(
        fingerprints,
        max_distance,
        num_segments,
        max(max_bucket_size, 1 << max_distance),
    )
    return reduce(
        DataFrame.union, [_find_bucket_edges(*level, max_distance) for level in levels]
    )


def _bucket_levels(
    fingerprints: DataFrame, max_distance: int, num_segments: int, max_bucket_size: int
) -> Iterator[tuple[DataFrame, int, dict[int, Chain]]]:
    """Bucket the fingerprints, splitting oversized buckets level by level.

    Each level yields the (chain, key, fingerprint) rows of buckets within the size limit, an upper bound on their
    row count, and the level's chains.
    """
    members = fingerprints.select(lit(0).alias("parent"), "fingerprint")
    count = fingerprints.count()
    parents = [0]
    while True:
        rings = [
            build_ring_chains(parent % (1 << 64), max_distance, num_segments)
            for parent in parents
        ]
        masks = constant_array(
            [[_to_signed_int64(chain.equal) for chain in ring] for ring in rings],
            "array<bigint>",
        )
        ring = (
            array_position(constant_array(parents, "bigint"), col("parent")) - 1
        ).cast("int")
        bucketed = members.select(
            ring.alias("ring"),
            "fingerprint",
            posexplode(masks[ring]).alias("start", "equal"),
        )
        key = col("fingerprint").bitwiseAND(col("equal"))
        bucketed = bucketed.withColumns(
            {"chain": col("ring") * num_segments + col("start"), "key": key}
        )
        bucket_sizes = bucketed.groupBy("chain", "key").count()
        oversized = LookupTable(
            bucket_sizes.where(col("count") > max_bucket_size).drop("count"),
            "oversized-buckets",
        )
        within_limit = (
            oversized.joined_to(bucketed, ["chain", "key"], "left_anti")
            if oversized.count
            else bucketed
        )
        chains = {
            n * num_segments + start: chain
            for n, ring in enumerate(rings)
            for start, chain in enumerate(ring)
        }
        yield within_limit.select(
            "chain", "key", "fingerprint"
        ), count * num_segments, chains
        if not oversized.count:
            return
        to_split = oversized.joined_to(bucketed, ["chain", "key"]).select(
            col("equal").alias("parent"), "fingerprint"
        )
        next_level = materialize(
            to_split.distinct(), "split-buckets", parents=collect_set("parent")
        )
        members, count, parents = (
            next_level.rows,
            next_level.count,
            sorted(next_level.measured["parents"]),
        )


def _find_bucket_edges(
    members: DataFrame, max_rows: int, chains: dict[int, Chain], max_distance: int
) -> DataFrame:
    def build_edges(rows):
        chain_ids, keys, values = (
            np.asarray(rows[name]) for name in ("chain", "key", "fingerprint")
        )
        nodes, node_idx = np.unique(values, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_order = np.lexsort((keys, chain_ids))
        for row_idx in np.split(
            bucket_order, np.flatnonzero(np.diff(chain_ids[bucket_order])) + 1
        ):
            chain = chains[chain_ids[row_idx[0]]]
            for left, right in _find_close_pairs(
                keys[row_idx], values[row_idx].view(np.uint64), chain, max_distance
            ):
                roots = _merge_components(
                    roots, node_idx[row_idx[left]], node_idx[row_idx[right]]
                )
        is_non_root = roots != np.arange(len(nodes))
        return pa.table(
            {"node": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}
        )

    num_tasks = max(
        max_rows // _ROWS_PER_TASK + 1,
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    with_task = members.withColumn("task", hash_bucket(num_tasks, "chain", "key"))
    return with_task.groupBy("task").applyInArrow(
        build_edges, "node bigint, neighbour bigint"
    )


def _find_close_pairs(
    keys: np.ndarray, values: np.ndarray, chain: Chain, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching index pairs within each bucket, by increasing row offset. The input must be sorted by key."""
    active = np.arange(len(keys))
    bucket_end = np.searchsorted(keys, keys, side="right")
    offset = 1
    while len(active := active[active + offset < bucket_end[active]]):
        left = active
        diff_bits = values[active] ^ values[active + offset]
        for mask, budget in chain.budgets:
            is_candidate = np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        yield left, left + offset
        offset += 1


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair (union-find). ``roots`` maps each node to its component's smallest member."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
