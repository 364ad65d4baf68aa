"""Letting one text stand for each group of exact and near copies, in built-in expressions alone.

Exact copies share a hash. Near copies share a band of MinHashes (Broder, 1997) of their runs of four words: all but
certainly if nine tenths of their runs are common to both, and hardly ever if a fifth are. No pairs are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    every,
    explode,
    get,
    lit,
    posexplode_outer,
    shiftleft,
    some,
    when,
    xxhash64,
)

from brandwise.llm.frames import LookupTable, matches, materialize, text_or_empty

_SHINGLE_SIZE = 4
_MINHASH_BITS = 5
_BANDS = 8


def deduplicate_texts(docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """(text, copies, *kinds): the rows of the texts that stand for their groups, and how many rows each text has.

    ``kinds`` are boolean columns, with null taken as false. If any row of a group is of a kind, one of the group's
    texts is, in all its rows. Ids are not read, and a null text is an empty one.
    """
    flags = [coalesce(kind, lit(False)).alias(kind) for kind in kinds]
    rows = docs.select(
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *flags,
    )
    with materialize(_compute_minhash_sketches(rows, kinds), "sketches") as sketches:
        bands = sketches.withColumn("band", explode("bands")).drop("bands")
        firsts = [
            F.min(when(col(kind), col("text_hash"))).alias(f"first_{kind}")
            for kind in kinds
        ]
        groups = bands.groupBy("band").agg(F.sum("copies").alias("size"), *firsts)
        shared = LookupTable(groups.where(col("size") > 1), "shared-bands")
        leads = [
            every(col("text_hash").eqNullSafe(col(f"first_{k}"))).alias(f"leads_{k}")
            for k in kinds
        ]
        copied = LookupTable(
            shared.joined_to(bands, "band").groupBy("text_hash", "copies").agg(*leads),
            "copied-texts",
        )
        shared.drop()
    marked = copied.joined_to_texts(rows, ["text_hash"], "left").select(
        "text",
        coalesce("copies", lit(1)).alias("copies"),
        *(coalesce(f"leads_{kind}", kind).alias(kind) for kind in kinds),
    )
    return marked.where(array_contains(array(*kinds), True))


def _compute_minhash_sketches(rows: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """(text_hash, copies, *kinds, bands) of each distinct text. The runs that end in its first words are shorter."""
    words = rows.select("text_hash", *kinds, matches(col("text")).alias("words"))
    words = words.select("*", posexplode_outer("words").alias("place", "word"))
    run = xxhash64(
        "word", *(get("words", col("place") - back) for back in range(1, _SHINGLE_SIZE))
    )
    runs = words.select(
        "text_hash", *kinds, coalesce("place", lit(0)).alias("place"), run.alias("run")
    )
    # Each way of flipping the leading bits puts the runs in another order, at far less cost than another hash.
    flips = [
        shiftleft(lit(bits).cast("bigint"), 64 - _MINHASH_BITS)
        for bits in range(1 << _MINHASH_BITS)
    ]
    least = [F.min(col("run").bitwiseXOR(flip)) for flip in flips]
    return runs.groupBy("text_hash").agg(
        count_if(col("place") == 0).alias("copies"),
        *(some(kind).alias(kind) for kind in kinds),
        array(*(xxhash64(*least[band::_BANDS]) for band in range(_BANDS))).alias(
            "bands"
        ),
    )
