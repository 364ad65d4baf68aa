"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and pigeonring filtering."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from brandwise.llm.frames import LookupTable, deduplicate_by_id, materialize, text_bytes
from brandwise.llm.pigeonring import find_spanning_edges
from brandwise.llm.workers import make_text_udf
from brandwise.operators.components import label_components
from brandwise.operators.skew import lookup, lookup_totals

# Limit the batch size so that the 16-bit per-bit counts cannot overflow.
_HASHES_PER_BATCH = 0xFFFF


@dataclass(frozen=True)
class SimHashParams:
    """Fingerprinting and matching parameters. ``segments`` and ``bucket_size`` affect speed and memory only."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 5
    bucket_size: int = 1024

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in over half of the shingle hashes as a signed integer, or 0 if the text has no words.

        Only A-Z are lower-cased. Repeated shingles count each time, and a text shorter than a shingle counts as one.
        """
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, method: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labelling each near-duplicate component with its smallest id.

    Null and empty texts have fingerprint 0, which matches like any other. Texts are never truncated. Rows with a null
    id are dropped, and the rest are deduplicated by id. Fingerprints are deduplicated before comparison, so a large
    group of exact duplicates costs no more than one document. Other columns are ignored, and empty input produces
    empty output.
    """
    return _group_by_fingerprint(deduplicate_by_id(docs), method)


def drop_near_duplicates(
    docs: DataFrame, method: SimHashParams = SimHashParams()
) -> DataFrame:
    """Keep only the document with the smallest id in each group from :func:`find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _group_by_fingerprint(docs, method)
        .where(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    return LookupTable(duplicate_ids, "near-duplicates").joined_to_texts(
        docs, how="left_anti"
    )


def _group_by_fingerprint(docs: DataFrame, method: SimHashParams) -> DataFrame:
    fingerprint_udf = make_text_udf(
        lambda texts: [list(map(method.fingerprint, texts))], "fingerprint bigint"
    )
    fingerprint = fingerprint_udf(text_bytes())["fingerprint"].alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select("doc_id", fingerprint), "fingerprints"
    ).rows
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")),
        "distinct",
    ).rows

    with materialize(
        find_spanning_edges(
            distinct, method.max_distance, method.segments, method.bucket_size
        ),
        "links",
    ) as edges:
        labels = label_components(edges).toDF("fingerprint", "label")
    labelled = materialize(lookup(distinct, labels, "fingerprint"), "linked").rows
    component_ids = labelled.groupBy("label").agg(
        F.min("first_doc").alias("component_id")
    )
    components = lookup_totals(labelled, component_ids, "label").select(
        "fingerprint", "component_id"
    )

    fingerprint_groups = lookup(distinct, components, "fingerprint", "left")
    doc_groups = lookup_totals(doc_fingerprints, fingerprint_groups, "fingerprint")
    return doc_groups.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "first_doc").alias("component_id"),
    )
