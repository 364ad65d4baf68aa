"""Test SimHash fingerprints and near-duplicate groups against brute-force references. All texts are synthetic."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from brandwise.llm.pigeonring import build_ring_chains, find_spanning_edges
from brandwise.llm.simhash import (
    SimHashParams,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_text,
    create_texts_df,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows, create_df, collect_rows


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(bits)


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B c",
        "a b c d",
        "ÄB ab AB ab",
        "la " * 70_000 + "di da",
    ]
    assert [
        SimHashParams().fingerprint((text or "").encode()) for text in texts
    ] == list(map(plain_fingerprint, texts))


@given(st.sets(st.integers(0, 63), max_size=5), st.integers(0, 3), st.integers(1, 9))
def test_every_pair_within_distance_passes_at_least_one_chain(
    diff_positions, slack, extra_segments
):
    diff_bits = sum(1 << bit for bit in diff_positions)
    distance = len(diff_positions) + slack
    assert any(
        not diff_bits & chain.equal
        and all(
            (diff_bits & mask).bit_count() <= limit for mask, limit in chain.budgets
        )
        for chain in build_ring_chains(0, distance, distance + extra_segments)
    )


def test_chain_prunes_pair_in_same_bucket():
    chain = build_ring_chains(0, 2, 5)[0]
    diff_bits = 0b11 << 30
    assert not diff_bits & chain.equal and any(
        (diff_bits & mask).bit_count() > limit for mask, limit in chain.budgets
    )


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_size"),
    [(2, 5, 1024), (2, 5, 30), (3, 8, 200), (0, 1, 4)],
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, segments, bucket_size
):
    rng, values = random.Random(3), set(range(256))
    for _ in range(12):
        variants = [rng.getrandbits(64)]
        for _ in range(40):
            variants.append(
                rng.choice(variants)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
        values.update(map(signed, variants))
    edges = collect_rows(
        find_spanning_edges(
            create_df(spark, zip(values), "fingerprint bigint"),
            distance,
            segments,
            bucket_size,
        )
    )
    assert connected_components(values, edges) == connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_dense_group_does_not_emit_all_pairs(spark):
    edges = find_spanning_edges(spark.range(512).toDF("fingerprint"), 2, 5, 1024)
    assert edges.count() <= 5 * 512 < len(find_pairs_within_distance(range(512), 2))


def test_groups_duplicates_and_transitive_near_duplicates(spark, either_limits):
    rng, texts = random.Random(5), [*EDGE_CASE_TEXTS]
    for _ in range(4):
        words = random_text(rng, 600).split()
        for _ in range(25):
            words[rng.randrange(600)] = "edited"
            texts.append(" ".join(words))
    texts += [texts[-1].upper()] * 60
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    groups = connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    assert max(map(len, groups.values())) > 3
    expected = [
        (doc_id, fp, min(map(fingerprints.index, groups[fp])))
        for doc_id, fp in enumerate(fingerprints)
    ]
    assert_rows(find_near_duplicate_groups(create_texts_df(spark, texts)), expected)


def test_keeps_one_row_per_group_with_edge_case_ids_and_extra_columns(spark):
    rows = [
        (4, "a b c"),
        (4, "a b c"),
        (2**40, "A  b\nc"),
        (None, "d e f"),
        (-1, None),
        (3, ""),
        (5, "d e f"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(create_df(spark, rows, "doc_id bigint, text string"))
    )
    assert_rows(
        deduplicated.select("doc_id", "text"), [(4, "a b c"), (-1, None), (5, "d e f")]
    )
    assert_passed_through(deduplicated)
