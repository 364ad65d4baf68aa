"""Toxicity scoring with a learned lexicon, fuzzy matching, and context windows that distinguish quotation from abuse.

The lexicon contains words that occur in documents labelled toxic but rarely in clean ones. A :class:`FuzzyLexicon`
maps each word to an exact or approximate term. Matches are weighted by the labelled precision of that spelling, or of
similar misspellings of the term, so a benign word that resembles a term gets zero weight. The surrounding words then
lower a match's weight for quoted or reported speech, and raise it for second-person address.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, octet_length

from brandwise.functions.numbers import total
from brandwise.llm.frames import (
    label_sample,
    deduplicate_by_id,
    materialize,
    text_bytes,
    with_struct_fields,
)
from brandwise.llm.fuzzy_lexicon import (
    MANNERS,
    NO_TERM,
    FuzzyLexicon,
    classify_misspelling,
)
from brandwise.llm.logistic import Logistic, sigmoid
from brandwise.llm.workers import (
    WorkerLocal,
    Tokens,
    make_batch_udf,
    batch_texts,
    make_text_udf,
)
from brandwise.session import BROADCAST_BYTES

# Words may contain symbols that mask letters, as in "f**l". Quotation marks and newlines are also tokens.
_TOKEN_PATTERN = regex.compile(r'[^\W_]+(?:[*@$!]+[^\W_]+)*|["“”„«»\n]')
_QUOTATION_MARKS = ('"', "“", "”", "„", "«", "»")
# Cue words for reported speech and second-person address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote writes called quote quoted quoting word term slur insult "
    "sagte schrieb nannte zitat wort dit écrit traité mot terme dijo escribió llamó palabra término"
).split()
_SECOND_PERSON_WORDS = (
    "you your yourself dich dein deine bist toi tu vous tú eres usted".split()
)

_MAX_TERM_LENGTH = 40
_MAX_EDITS = 2
# A misspelling's prior precision is the term's precision multiplied by this factor per edit.
_DISCOUNT_PER_EDIT = 0.9
# Per-word overhead in the broadcast model, excluding the word's characters.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class ToxicityParams:
    """Parameters of the toxicity model.

    Training samples at most ``most_labelled`` documents. A learned term must occur in ``min_uses`` distinct phrases
    across at least two toxic documents and reach ``min_precision``; ``seed_terms`` are always included. The model
    stores every such term and all of its spellings in the sample; if they exceed the broadcast limit, fitting raises
    ValueError. Cue words count only within ``window`` tokens of a match and on the same line.
    """

    most_labelled: int = 100_000
    min_uses: int = 3
    min_precision: float = 0.75
    seed_terms: Sequence[str] = ()
    window: int = 4
    quoted_weight: float = 0.1
    aimed_weight: float = 2.0
    threshold: float = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, match weights by (term, edit distance, misspelling type) or spelling, and a calibration curve."""

    method: ToxicityParams
    terms: list[str]
    weights: np.ndarray
    spelling_weights: dict[str, float]
    curve: Logistic


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (doc_id, label) marks as toxic (1) or clean (0).

    Null and conflicting labels are ignored, and duplicate texts count once. If either class is missing, the model
    uses only the seed terms, and a single plain occurrence of a term flags a text.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    labelled = label_sample(labels, texts, params.most_labelled).joined_to_texts(texts)
    with materialize(
        labelled.select("label", "text").distinct(), "examples"
    ) as examples:
        counts_table = materialize(
            _aggregate_word_counts(examples),
            "word-uses",
            toxic=total("toxic"),
            clean=total("clean"),
        )
        n_toxic = counts_table.measured["toxic"]
        n_clean = counts_table.measured["clean"]
        with counts_table as word_counts:
            if not (n_toxic and n_clean):
                return _fit_hit_weights(word_counts.limit(0), 0.5, params)
            model = _fit_hit_weights(word_counts, n_toxic / (n_toxic + n_clean), params)
        scored = (
            score_toxicity(examples, model)
            .select("label", "evidence", "n_tokens")
            .toArrow()
        )
    scored = scored.sort_by([(name, "ascending") for name in scored.column_names])
    features = _calibration_features(
        np.asarray(scored["evidence"]), np.asarray(scored["n_tokens"])
    )
    return replace(
        model, curve=Logistic.fit(features, np.asarray(scored["label"]), ridge=0.1)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted``, matched ``terms``, their summed ``evidence`` and ``n_tokens``, without a shuffle.

    Only ``text`` is read, and it is never truncated. Null and empty texts are scored with zero evidence.
    ``predicted`` is 1 at or above the threshold, else 0. Identical texts get identical results regardless of id.
    Other columns pass through, and empty input produces empty output.
    """
    worker_matcher = WorkerLocal(
        docs.sparkSession,
        _TermMatcher,
        model.terms,
        model.weights,
        model.spelling_weights,
    )
    params, calibrator = model.method, model.curve

    def score_batch(texts):
        matcher = worker_matcher.get()
        tokens = Tokens.find(texts, _TOKEN_PATTERN)
        positions, term_ids, weights = matcher.hits(tokens)
        text_indices = tokens.text_of[positions]
        evidence = np.bincount(
            text_indices,
            weights * _context_scores(tokens, positions, params),
            len(texts),
        )
        n_tokens = np.bincount(tokens.text_of, minlength=len(texts))
        scores = sigmoid(calibrator.log_odds(_calibration_features(evidence, n_tokens)))
        term_ids_by_text = np.split(
            term_ids, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        matched_terms = [
            sorted({matcher.terms[term_id] for term_id in ids})
            for ids in term_ids_by_text
        ]
        return (
            scores,
            (scores >= params.threshold).astype(np.int32),
            matched_terms,
            evidence.astype(float),
            n_tokens,
        )

    score_udf = make_text_udf(
        score_batch,
        "score double, predicted int, terms array<string>, evidence double, n_tokens bigint",
    )
    return with_struct_fields(
        docs,
        score_udf(text_bytes()),
        ["score", "predicted", "terms", "evidence", "n_tokens"],
    )


class _TermMatcher:
    def __init__(
        self, terms: list[str], weights: np.ndarray, spelling_weights: dict[str, float]
    ) -> None:
        self.terms = terms
        self._weights = weights
        self._spelling_weights = spelling_weights
        self._lexicon = FuzzyLexicon(terms)

    def hits(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, term id and weight of every token with a non-zero weight."""
        words = tokens.vocabulary.to_pylist()
        term_ids, edits = self._lexicon.nearest(words)
        weights = np.zeros(len(words))
        for code in np.flatnonzero(term_ids != NO_TERM).tolist():
            category = (
                term_ids[code],
                edits[code],
                classify_misspelling(words[code], self.terms[term_ids[code]]),
            )
            weights[code] = self._spelling_weights.get(
                words[code], self._weights[category]
            )
        positions = np.flatnonzero(weights[tokens.codes])
        return (
            positions,
            term_ids[tokens.codes[positions]],
            weights[tokens.codes[positions]],
        )


def _context_scores(
    tokens: Tokens, positions: np.ndarray, params: ToxicityParams
) -> np.ndarray:
    """Return a weight multiplier per match. A match is quoted if opening and closing quotes enclose it on its line."""

    def token_mask(words: Sequence[str]) -> np.ndarray:
        return np.asarray(pc.is_in(tokens.vocabulary, pa.array(words)))[tokens.codes]

    def count_in_ranges(
        words: Sequence[str], starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        cue_positions = np.flatnonzero(token_mask(words))
        return np.searchsorted(cue_positions, stops) - np.searchsorted(
            cue_positions, starts
        )

    is_line_start = token_mask(["\n"]) | (np.diff(tokens.text_of, prepend=-1) != 0)
    line_boundaries = np.append(np.flatnonzero(is_line_start), len(tokens.codes))
    line_index = np.searchsorted(line_boundaries, positions, side="right")
    line_start = line_boundaries[line_index - 1]
    line_stop = line_boundaries[line_index]
    window_start = np.maximum(positions - params.window, line_start)
    window_stop = np.minimum(positions + params.window + 1, line_stop)

    has_open_quote = count_in_ranges(_QUOTATION_MARKS, line_start, positions) % 2 == 1
    is_quoted = has_open_quote & (
        count_in_ranges(_QUOTATION_MARKS, positions, line_stop) > 0
    )
    is_second_person = (
        count_in_ranges(_SECOND_PERSON_WORDS, window_start, window_stop) > 0
    )
    is_reported = count_in_ranges(_REPORTED_SPEECH_WORDS, window_start, positions) > 0
    multipliers = [params.quoted_weight, params.aimed_weight, params.quoted_weight]
    return np.select([is_quoted, is_second_person, is_reported], multipliers, 1.0)


def _calibration_features(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return log-scaled features for total evidence and smoothed evidence per hundred tokens."""
    return np.column_stack(
        [np.log1p(evidence), np.log1p(100 * evidence / (n_tokens + 50))]
    )


def _aggregate_word_counts(examples: DataFrame) -> DataFrame:
    """Return (word, toxic, clean, in_several): counts per label, and whether multiple toxic texts contain the word.

    Toxic occurrences are deduplicated by their preceding and following tokens. Otherwise every rare word in a toxic
    text with many near-duplicates would qualify as a term.
    """
    texts = examples.select("label", text_bytes().alias("text"))
    occurrences = texts.mapInArrow(
        _count_word_occurrences, "word string, phrase bigint, text bigint, clean bigint"
    )
    phrases = occurrences.groupBy("word", "phrase").agg(
        F.min("text").alias("first"),
        F.max("text").alias("last"),
        F.sum("clean").alias("clean"),
    )
    return phrases.groupBy("word").agg(
        count("phrase").alias("toxic"),
        total("clean").alias("clean"),
        (F.min("first") < F.max("last")).alias("in_several"),
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_values(values: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh32_intdigest, values), np.int64)

    columns = ["word", "phrase", "text", "clean"]
    for batch in batches:
        for texts in batch_texts(batch["text"].filter(pc.equal(batch["label"], 0))):
            tokens = Tokens.find(texts, _TOKEN_PATTERN)
            nulls = pa.nulls(len(tokens.vocabulary), pa.int64())
            yield pa.record_batch(
                [tokens.vocabulary, nulls, nulls, np.bincount(tokens.codes)], columns
            )
        for texts in batch_texts(batch["text"].filter(pc.equal(batch["label"], 1))):
            tokens = Tokens.find(texts, _TOKEN_PATTERN)
            token_hashes = hash_values(tokens.vocabulary.cast(pa.binary()).to_pylist())[
                tokens.codes
            ]
            prev_hashes = np.roll(token_hashes, 1) * (
                np.diff(tokens.text_of, prepend=-1) == 0
            )
            next_hashes = np.roll(token_hashes, -1) * (
                np.diff(tokens.text_of, append=-1) == 0
            )
            words = tokens.vocabulary.take(tokens.codes)
            nulls = pa.nulls(len(token_hashes), pa.int64())
            yield pa.record_batch(
                [
                    words,
                    prev_hashes << 32 | next_hashes,
                    hash_values(texts)[tokens.text_of],
                    nulls,
                ],
                columns,
            )


def _collect_words(words: DataFrame, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if their estimated size exceeds the broadcast limit."""
    size = words.agg(total(octet_length("word") + _ENTRY_BYTES)).first()[0]
    if size > BROADCAST_BYTES.of(words.sparkSession):
        raise ValueError(
            f"the lexicon's {description} take {size} bytes, which is more than {BROADCAST_BYTES.key} allows"
        )
    return words.collect()


def _select_terms(
    word_counts: DataFrame, base_rate: float, params: ToxicityParams
) -> dict[str, float]:
    """Map learned terms (highest first) to their precision, smoothed by one base-rate pseudo-count. Seeds get 1.0."""
    precision = (col("toxic") + base_rate) / (col("toxic") + col("clean") + 1)
    meets_thresholds = (
        col("in_several")
        & (col("toxic") >= params.min_uses)
        & (precision >= params.min_precision)
    )
    is_word = (length("word") <= _MAX_TERM_LENGTH) & ~col("word").isin(
        "\n", *_QUOTATION_MARKS
    )
    selected = word_counts.where(meets_thresholds & is_word).select(
        "word", precision.alias("precision")
    )
    learned_terms = sorted(
        _collect_words(selected, "terms"), key=lambda row: (-row.precision, row.word)
    )
    return dict(learned_terms) | dict.fromkeys(
        (term.lower() for term in params.seed_terms), 1.0
    )


def _fit_hit_weights(
    word_counts: DataFrame, base_rate: float, params: ToxicityParams
) -> ToxicityModel:
    """Fit match weights as ``max(0, 2 * precision - 1)`` and return a model with the default calibration curve."""
    precisions = _select_terms(word_counts, base_rate, params)
    lexicon = WorkerLocal(word_counts.sparkSession, FuzzyLexicon, list(precisions))
    nearest_term_udf = make_batch_udf(
        lambda batch: lexicon.get().nearest(batch.to_pylist()), "term int, edits int"
    )
    matched = with_struct_fields(
        word_counts, nearest_term_udf("word"), ["term", "edits"]
    ).where(col("edits") > 0)
    with materialize(
        matched.withColumn("uses", col("toxic") + col("clean")), "spellings"
    ) as spellings:
        observed_spellings = sorted(
            _collect_words(spellings, "spellings"), key=lambda row: row.word
        )
    terms = list(precisions)
    spellings_by_category = defaultdict(list)
    for row in observed_spellings:
        spellings_by_category[
            row.term, row.edits, classify_misspelling(row.word, terms[row.term])
        ].append(row)

    # Unseen spellings back off to their category, where each observed spelling counts once regardless of frequency.
    # Misspelling types are estimated separately so that the benign "food" does not down-weight "f**l" and "folo".
    priors = np.outer(
        list(precisions.values()), _DISCOUNT_PER_EDIT ** np.arange(_MAX_EDITS + 1)
    )
    category_precisions, spelling_precisions = (
        np.repeat(priors[:, :, None], len(MANNERS), axis=2),
        {},
    )
    for category, rows in spellings_by_category.items():
        category_precisions[category] = (
            sum(row.toxic / row.uses for row in rows) + category_precisions[category]
        ) / (len(rows) + 1)
        spelling_precisions |= {
            row.word: (row.toxic + category_precisions[category]) / (row.uses + 1)
            for row in rows
        }
    spelling_weights = {
        word: max(0.0, float(2 * precision - 1))
        for word, precision in spelling_precisions.items()
    }
    calibrator = Logistic(np.array([6.0, 0.0]), -3.0)
    return ToxicityModel(
        params,
        terms,
        np.maximum(2 * category_precisions - 1, 0),
        spelling_weights,
        calibrator,
    )
