"""Quality rules in built-in expressions alone: plain text statistics, and a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into buckets, and two multinomials over the buckets are counted: one on trusted text,
one on the raw corpus (as in Xie et al., 2023). A document's score is the log of their likelihood ratio, per n-gram.
It is near or above zero for text like the trusted, and far below for text made of what only the raw corpus has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    ln,
    posexplode_outer,
    regexp_count,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from brandwise.functions.numbers import constant_array
from brandwise.llm.copies import deduplicate_texts
from brandwise.llm.frames import (
    WORD_PATTERN,
    let,
    matches,
    text_or_empty,
    with_struct_fields,
)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Runs of punctuation are tokens of their own, and case is kept: both tell markup and spam from prose.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Log ratios are whole numbers of this unit, so that their sums are exact.
_NATS_PER_UNIT = 1e-4
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class QualityRules:
    """A document is kept if it has enough words, not too many of them repeated, and a high enough score."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.3


def fit_log_ratios(
    docs: DataFrame,
    is_trusted: Column,
    is_raw: Column | bool = True,
    bucket_bits: int = 14,
    smoothing: float = 5.0,
) -> list[int]:
    """For each bucket, ``ln(trusted probability / raw probability)`` in units of 0.0001, reading all texts twice.

    A group of exact and near copies counts as one text in either multinomial, and as trusted if any of them is.
    Otherwise a clean text would score the lower, the more often it was copied.

    Trusted texts from outside the corpus are given as further rows that are not ``is_raw``. The trusted counts get
    ``smoothing`` more in every bucket, and the raw multinomial is mixed with the same share of the uniform one. So
    ratios go to zero where trusted text is scarce, and are all zero if either kind is missing. Each task sends at most
    one row per bucket and number of copies.
    """
    buckets = 1 << bucket_bits
    kinds = [is_trusted.alias("is_trusted"), lit(is_raw).alias("is_raw")]
    texts = deduplicate_texts(docs.select("text", *kinds), ["is_trusted", "is_raw"])
    tokens = texts.withColumn("tokens", matches(col("text"), _TOKEN_PATTERN)).drop(
        "text"
    )
    # In generated code, all rows of a text share its array of tokens; it is not copied for each.
    tokens = tokens.select(
        "*", posexplode_outer("tokens").alias("place", "token")
    ).where(isnotnull("token"))
    bucket = stack(
        lit(2), *_ngram_buckets(col("tokens"), col("token"), col("place"), buckets)
    )
    counts = tokens.withColumn("bucket", bucket).groupBy("bucket", "copies")
    counts = counts.agg(
        count_if("is_trusted").alias("trusted"), count_if("is_raw").alias("raw")
    )
    once = [F.sum(col(kind) / col("copies")).alias(kind) for kind in ("trusted", "raw")]
    counts = counts.groupBy("bucket").agg(*once)
    all_buckets = Window.partitionBy()
    expected = col("raw") * try_divide(
        F.sum("trusted").over(all_buckets), F.sum("raw").over(all_buckets)
    )
    log_ratio = ln((col("trusted") + smoothing) / (expected + smoothing))
    ratios = dict(
        counts.select("bucket", rint(log_ratio / _NATS_PER_UNIT).cast("int")).collect()
    )
    return [ratios.get(bucket) or 0 for bucket in range(buckets)]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the :func:`text_statistics`, ``log_ratio``, ``base_failed`` and ``kept`` to every row, without a shuffle.

    ``base_failed`` says that the text is too short or too repetitive. A null text is an empty one: its statistics
    and score are 0, and it is too short. Texts of any length are read whole. A score that equals the threshold
    passes, and equal texts get equal verdicts, whatever their ids. Other columns pass through; no rows give no rows.
    """
    ratios = constant_array(log_ratios, "bigint")

    def mean_ratio(tokens: Column) -> Column:
        def ratio_at(token: Column, place: Column) -> Column:
            unigram, bigram = _ngram_buckets(tokens, token, place, len(log_ratios))
            return ratios[unigram] + ratios[bigram]

        summed = aggregate(
            transform(tokens, ratio_at),
            lit(0).cast("bigint"),
            lambda so_far, more: so_far + more,
        )
        return struct(summed * _NATS_PER_UNIT / greatest(2 * size(tokens), lit(1)))

    measured = with_struct_fields(docs, text_statistics(text_or_empty()), STATISTICS)
    scored = with_struct_fields(
        measured,
        let(matches(text_or_empty(), _TOKEN_PATTERN), mean_ratio),
        ["log_ratio"],
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    kept = ~base_failed & (col("log_ratio") >= rules.min_log_ratio)
    return scored.withColumns({"base_failed": base_failed, "kept": kept})


def text_statistics(text: Column) -> Column:
    """A struct of five counts.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters among ``#*$%&|<>``;
    ``n_dup_lines``, the lines with a word that equal an earlier line; and ``n_repeat_words``, the words that lie in a
    run of three words which the text holds more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            let(lines, lambda found: size(found) - size(array_distinct(found))),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for value, name in zip(values, STATISTICS)
            )
        )

    return let(matches(text), counts)


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers is far cheaper than sorting words, so only runs whose hashes repeat are compared in full."""

    def run_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*run_at(start)), 32).bitwiseOR(start)

    def spelt_out(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(concat_ws(" ", *run_at(start)).alias("run"), start.alias("start"))

    hashed = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_and_start
    )
    suspects = _entries_with_duplicate_key(
        hashed, lambda packed: shiftright(packed, 32)
    )
    repeats = _entries_with_duplicate_key(
        transform(suspects, spelt_out), lambda entry: entry["run"]
    )
    covered = transform(
        repeats, lambda entry: array(*(entry["start"] + i for i in range(3)))
    )
    return size(array_distinct(flatten(covered)))


def _entries_with_duplicate_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key, by which they sort first, another entry has too."""

    def repeated(ordered: Column) -> Column:
        def beside_its_like(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(ordered, i - 1))) | (
                key(entry) == key(get(ordered, i + 1))
            )

        return F.filter(ordered, beside_its_like)

    return let(sort_array(entries), repeated)


def _ngram_buckets(
    tokens: Column, token: Column, place: Column, buckets: int
) -> list[Column]:
    """The buckets of a token and of the bigram that it ends. The first token's bigram is with the start of the text."""
    hashes = F.hash(token), F.hash(lit(0), get(tokens, place - 1), token)
    return [hashed.bitwiseAND(buckets - 1) for hashed in hashes]
