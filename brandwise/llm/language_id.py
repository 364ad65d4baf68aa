"""Word-based language identification with backoff to successively shorter character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is
scored by the mean over its longest in-vocabulary character n-grams. A word or n-gram that is unseen in a language gets
a fixed penalty in that language.

The full model is a materialized table. Its most frequent features are broadcast, and the rest are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    ln,
    md5,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from brandwise.llm.frames import (
    LookupTable,
    unique_column_name,
    materialize,
    text_bytes,
    with_struct_fields,
)
from brandwise.llm.workers import (
    WorkerLocal,
    Tokens,
    arrow_schema,
    make_batch_udf,
    batch_texts,
    make_text_udf,
)
from brandwise.operators.skew import lookup
from brandwise.session import create_local_dataframe

UNDETERMINED = "und"

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# The ``order`` value for whole-word features; an n-gram has order n.
_WHOLE_WORD_ORDER = 0
# Longer words, as in scripts without spaces, contribute only their n-grams to the model.
_MAX_KNOWN_WORD_LENGTH = 32
_COUNTS_SCHEMA = "lang string, order int, feature string, count bigint"
# Each text has one row with the summed gains of its broadcast words, plus one row per other word with its count.
_TEXT_PARTS_SCHEMA = "text_key binary, word string, uses bigint, summed array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the languages, most frequent first, and the per-language gain of each word and n-gram.

    A gain is a log frequency minus the unseen-feature penalty, the log of half the lowest frequency of that order.
    ``table`` holds all features as (order, feature, uses, gains). ``features`` is the subset to broadcast, as (order,
    feature, language, gain); it is incomplete for ``joined_orders`` and complete for all other orders.
    """

    languages: list[str]
    longest_ngram: int
    table: DataFrame
    features: pa.Table
    joined_orders: frozenset[int]


def fit_language_model(
    docs: DataFrame, longest_ngram: int = 4, most_features: int = 600_000
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of each ``text`` with a non-null ``lang``, including duplicates.

    At most ``most_features`` (feature, language) pairs are broadcast: the most frequent features, each with all its
    languages. This limit affects speed and memory only.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    with materialize(
        _sum_feature_counts(labelled.mapInArrow(_count_words, _COUNTS_SCHEMA)),
        "word-counts",
    ) as words:
        partial_counts = words.mapInArrow(
            lambda batches: _count_ngrams(batches, longest_ngram), _COUNTS_SCHEMA
        )
        with materialize(_sum_feature_counts(partial_counts), "ngram-counts") as ngrams:
            word_totals = words.groupBy("lang").agg(F.sum("count").alias("size"))
            languages = [
                row.lang for row in word_totals.orderBy(desc("size"), "lang").collect()
            ]
            counts = words.where(length("feature") <= _MAX_KNOWN_WORD_LENGTH).union(
                ngrams
            )
            table = materialize(_gains(counts, languages), "language-features").rows
    thresholds = _compute_broadcast_thresholds(table, most_features)
    frequent = table
    for order, threshold in thresholds.items():
        frequent = frequent.where((col("order") != order) | (col("uses") > threshold))
    features = frequent.select("order", "feature", inline("gains")).toArrow()
    return LanguageModel(
        languages, longest_ngram, table, features, frozenset(thresholds)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    No shuffle is needed if the whole model is broadcast. Otherwise ``docs`` is read twice, the first time eagerly.

    A text that is null or has no letters gets ``und`` with score 0, as do all texts if the model has no languages.
    Ties, such as for a text in an unknown script, go to the language with the most training words. Identical texts get
    identical results. Other columns pass through, and an empty input produces an empty result.
    """
    scorer = WorkerLocal(docs.sparkSession, _Scorer, model.languages, model.features)
    if not model.joined_orders:
        predict = make_text_udf(
            lambda texts: scorer.get().predict(texts), "lang_pred string, score double"
        )
        return with_struct_fields(docs, predict(text_bytes()), ["lang_pred", "score"])

    text_key = unhex(md5(text_bytes()))
    schema = arrow_schema(_TEXT_PARTS_SCHEMA)
    key_col = unique_column_name(docs, "text_key")
    prediction_col = unique_column_name(docs, "verdict")
    texts = docs.select(text_key.alias("text_key"), text_bytes().alias("text"))
    split_texts = texts.mapInArrow(
        lambda batches: scorer.get().split(batches, schema), _TEXT_PARTS_SCHEMA
    )
    with materialize(split_texts, "text-parts") as text_parts:
        word_gains = _compute_word_gains(
            text_parts.select("word").dropna().distinct(), model, scorer
        )
        predictions = LookupTable(
            _predict_languages(text_parts, word_gains, model.languages).toDF(
                key_col, prediction_col
            ),
            "languages",
        )
        word_gains.drop()
    scored_docs = predictions.joined_to(
        docs.withColumn(key_col, text_key), key_col, "left"
    )
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return with_struct_fields(
        scored_docs, coalesce(prediction_col, undetermined), ["lang_pred", "score"]
    ).drop(key_col, prediction_col)


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))


def _gains(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Return (order, feature, uses, gains), with a (language index, gain) entry per language that has the feature."""
    stats = (
        counts.groupBy("lang", "order").agg(F.sum("count"), F.min("count")).collect()
    )
    unseen_freq: dict[int, float] = {}
    for _, order, total_count, min_count in stats:
        unseen_freq[order] = min(
            unseen_freq.get(order, 1.0), min_count / total_count / 2
        )
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    rows = [
        (lang, order, lang_to_index[lang], total_count * unseen_freq[order])
        for lang, order, total_count, _ in stats
    ]
    unseen_counts = create_local_dataframe(
        counts.sparkSession, rows, "lang string, order int, language int, unseen double"
    )
    gain = struct(
        "language", ln(col("count") / col("unseen")).cast("float").alias("gain")
    )
    features = lookup(counts, broadcast(unseen_counts), ["lang", "order"]).groupBy(
        "order", "feature"
    )
    return features.agg(F.sum("count").alias("uses"), collect_list(gain).alias("gains"))


def _compute_broadcast_thresholds(table: DataFrame, capacity: int) -> dict[int, int]:
    """Return the count a feature must exceed to be broadcast, for each order too large to broadcast in full.

    Capacity is split equally between orders, and any left unused by smaller orders goes to larger ones. Thresholds are
    computed from a histogram to avoid sorting a vocabulary in a single task.
    """
    histograms: dict[int, dict[int, int]] = {}
    for order, count, n_entries in (
        table.groupBy("order", "uses").agg(F.sum(size("gains"))).collect()
    ):
        histograms.setdefault(order, {})[count] = n_entries
    thresholds = {}
    for i, order in enumerate(
        sorted(histograms, key=lambda order: (sum(histograms[order].values()), order))
    ):
        quota = capacity // (len(histograms) - i)
        for count, n_entries in sorted(histograms[order].items(), reverse=True):
            if n_entries > quota:
                thresholds[order] = count
                break
            quota = quota - n_entries
            capacity = capacity - n_entries
    return thresholds


def _compute_word_gains(
    words: DataFrame, model: LanguageModel, scorer: WorkerLocal
) -> LookupTable:
    """Build a (word, gains) lookup table for distinct words, backing off to n-gram gains for OOV words."""
    vocabulary = model.table.where(col("order") == _WHOLE_WORD_ORDER).select(
        col("feature").alias("word"), "gains"
    )
    with materialize(lookup(words, vocabulary, "word", "left"), "rare-words") as joined:
        oov_words = joined.where(isnull("gains")).select("word")
        if model.joined_orders == {_WHOLE_WORD_ORDER}:
            dense_gains_udf = make_batch_udf(
                lambda batch: [scorer.get().word_gains(batch).T.tolist()],
                "gains array<float>",
            )
            gains = transform(
                "gains",
                lambda gain, index: struct(index.alias("language"), gain.alias("gain")),
            )
            backoff_gains = with_struct_fields(
                oov_words, dense_gains_udf("word"), ["gains"]
            ).withColumn("gains", gains)
        else:
            backoff_gains = _join_ngram_gains(oov_words, model)
        row_bytes = 64 + octet_length("word") + 32 * size("gains")
        return LookupTable(
            joined.where(isnotnull("gains")).unionByName(backoff_gains),
            "word-gains",
            row_bytes,
        )


def _join_ngram_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (word, gains), averaged over each word's longest n-grams in the model. Words with none are dropped."""
    max_order = model.longest_ngram

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(1, max_order + 1):
                word_idx, codes, vocabulary = _ngrams(batch["word"], order)
                columns = [
                    batch["key"].take(word_idx),
                    np.full(len(codes), order, np.int32),
                    vocabulary.take(codes),
                ]
                yield pa.record_batch(columns, ["key", "order", "feature"])

    # A word can be as long as an entire text, so key its n-grams by its hash instead.
    keyed_words = words.withColumn("key", unhex(md5("word")))
    ngrams = keyed_words.mapInArrow(
        explode_ngrams, "key binary, order int, feature string"
    )
    matched = lookup(
        ngrams,
        model.table.where(col("order") != _WHOLE_WORD_ORDER),
        ["order", "feature"],
    )
    word_window = Window.partitionBy("key")
    matched = matched.withColumn("longest", F.max("order").over(word_window)).where(
        col("order") == col("longest")
    )
    matched = matched.withColumn("parts", F.count("*").over(word_window)).select(
        "key", "parts", inline("gains")
    )
    means = matched.groupBy("key", "language").agg(
        (F.sum("gain") / F.max("parts")).cast("float").alias("gain")
    )
    gains = means.groupBy("key").agg(
        collect_list(struct("language", "gain")).alias("gains")
    )
    return lookup(keyed_words, gains, "key").drop("key")


def _predict_languages(
    text_parts: DataFrame, word_gains: LookupTable, languages: list[str]
) -> DataFrame:
    """Return the key and (lang_pred, score) per distinct text with a word. Duplicates share a key and are averaged."""
    broadcast_gains = text_parts.select(
        "text_key",
        lit(1).alias("copies"),
        posexplode("summed").alias("language", "gain"),
    )
    joined_gains = word_gains.joined_to(text_parts, "word").select(
        "text_key", "uses", inline("gains")
    )
    joined_gains = joined_gains.select(
        "text_key", lit(0), "language", col("gain").cast("double") * col("uses")
    )
    losses = broadcast_gains.union(joined_gains).groupBy("text_key", "language")
    losses = losses.agg((-F.sum("gain") / F.sum("copies")).alias("loss"))
    ranked = losses.groupBy("text_key").agg(
        sort_array(collect_list(struct("loss", "language"))).alias("ranked")
    )
    best = col("ranked")[0]
    normalizer = aggregate(
        "ranked", lit(0.0), lambda acc, x: acc + exp(best["loss"] - x["loss"])
    )
    predicted_lang = lit(languages)[best["language"]]
    return ranked.select(
        "text_key",
        struct(predicted_lang.alias("lang_pred"), (1 / normalizer).alias("score")),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(batches):
        for texts in batch_texts(rows["text"]):
            words = Tokens.find(texts, _WORD_PATTERN)
            yield _build_count_batch(
                lang, _WHOLE_WORD_ORDER, words.vocabulary, np.bincount(words.codes)
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    for lang, words in _split_by_language(batches):
        for order in range(1, max_order + 1):
            ngrams = _ngrams(words["feature"], order)
            counts = np.bincount(
                ngrams.codes, np.asarray(words["count"])[ngrams.text_of]
            )
            yield _build_count_batch(lang, order, ngrams.vocabulary, counts)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_count_batch(
    lang: pa.Scalar, order: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.repeat(lang, len(counts)),
        np.full(len(counts), order, np.int32),
        features,
        counts.astype(np.int64),
    ]
    return pa.record_batch(columns, ["lang", "order", "feature", "count"])


def _ngrams(words: pa.Array, order: int) -> Tokens:
    """Extract character n-grams. For order 2 and above, words are padded with spaces to mark their boundaries."""
    padding = " " if order > 1 else ""
    padded = [f"{padding}{word}{padding}" for word in words.to_pylist()]
    word_idx = np.repeat(
        np.arange(len(padded)), np.fromiter(map(len, padded), np.int64)
    )
    end_word_idx = word_idx[order - 1 :]
    starts = np.flatnonzero(word_idx[: len(end_word_idx)] == end_word_idx)
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")[
        starts[:, None] + np.arange(order)
    ]
    packed = pa.Array.from_buffers(
        pa.binary(4 * order), len(starts), [None, pa.py_buffer(characters.tobytes())]
    )
    encoded = packed.dictionary_encode()
    vocabulary = pa.array(
        [ngram.decode("utf-32-le") for ngram in encoded.dictionary.to_pylist()],
        pa.string(),
    )
    return Tokens(word_idx[starts], np.asarray(encoded.indices), vocabulary)


class _FeatureTable:
    """Gain lookup for the broadcast features of one order."""

    def __init__(self, features: pa.Table, languages: list[str]) -> None:
        encoded = features["feature"].combine_chunks().dictionary_encode()
        self._names = encoded.dictionary
        self._codes = np.asarray(encoded.indices)
        self._languages = np.asarray(features["language"])
        self._gains = np.asarray(features["gain"])
        self._n_languages = len(languages)

    def gains_of(self, distinct_features: pa.Array) -> np.ndarray:
        """Return a languages-by-features gain matrix, with an all-zero column for each feature not in this table."""
        column_idx = np.asarray(
            pc.index_in(self._names, distinct_features).fill_null(-1)
        )[self._codes]
        is_requested = column_idx >= 0
        gains = np.zeros((self._n_languages, len(distinct_features)), np.float32)
        gains[self._languages[is_requested], column_idx[is_requested]] = self._gains[
            is_requested
        ]
        return gains


class _Scorer:
    def __init__(self, languages: list[str], features: pa.Table) -> None:
        self._languages = languages
        orders = [
            _WHOLE_WORD_ORDER,
            *sorted(
                set(features["order"].unique().to_pylist()) - {_WHOLE_WORD_ORDER},
                reverse=True,
            ),
        ]
        self._tables = {
            n: _FeatureTable(features.filter(pc.equal(features["order"], n)), languages)
            for n in orders
        }

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        if not self._languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        words = Tokens.find(texts, _WORD_PATTERN)
        vocab_gains = self.word_gains(words.vocabulary)
        text_gains = np.array(
            [
                np.bincount(words.text_of, row[words.codes], len(texts))
                for row in vocab_gains
            ]
        )
        probability = 1 / np.exp(text_gains - text_gains.max(axis=0)).sum(axis=0)
        has_words = np.bincount(words.text_of, minlength=len(texts)) > 0
        labels = np.where(
            has_words,
            np.array(self._languages, object)[text_gains.argmax(axis=0)],
            UNDETERMINED,
        )
        return labels.tolist(), (probability * has_words).tolist()

    def split(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Sum the gains of each text's broadcast words, and count its other words."""
        for batch in batches:
            keys = batch["text_key"]
            for texts in batch_texts(batch["text"]):
                words = Tokens.find(texts, _WORD_PATTERN)
                vocab_gains = self._tables[_WHOLE_WORD_ORDER].gains_of(words.vocabulary)
                text_gains = np.array(
                    [
                        np.bincount(words.text_of, row[words.codes], len(texts))
                        for row in vocab_gains
                    ]
                )
                nonempty_idx = np.flatnonzero(np.bincount(words.text_of))
                nulls = [None] * len(nonempty_idx)
                yield pa.record_batch(
                    [
                        keys.take(nonempty_idx),
                        nulls,
                        nulls,
                        text_gains.T[nonempty_idx].tolist(),
                    ],
                    schema,
                )

                is_rare = ~vocab_gains.any(axis=0)[words.codes]
                pairs, counts = np.unique(
                    words.text_of[is_rare] << 32 | words.codes[is_rare],
                    return_counts=True,
                )
                rare_words = words.vocabulary.take(pairs & 0xFFFFFFFF)
                nulls = [None] * len(pairs)
                yield pa.record_batch(
                    [keys.take(pairs >> 32), rare_words, counts, nulls], schema
                )
                keys = keys[len(texts) :]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(self._languages), len(words)), np.float32)
        unscored_idx = np.arange(len(words))
        for order, table in self._tables.items():
            features = (
                Tokens(unscored_idx, unscored_idx, words)
                if order == _WHOLE_WORD_ORDER
                else _ngrams(words.take(unscored_idx), order)
            )
            feature_gains = table.gains_of(features.vocabulary)
            match_counts = np.bincount(
                features.text_of,
                feature_gains.any(axis=0)[features.codes],
                len(unscored_idx),
            )
            for lang_idx, row in enumerate(feature_gains):
                gain_sums = np.bincount(
                    features.text_of, row[features.codes], len(unscored_idx)
                )
                gains[lang_idx, unscored_idx] = gain_sums / np.maximum(match_counts, 1)
            unscored_idx = unscored_idx[match_counts == 0]
        return gains
