"""Full-table queries for each corpus operator, taking a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from brandwise.llm import corpus
from brandwise.llm.corpus import read_corpus_table
from brandwise.llm.frames import matches, text_or_empty
from brandwise.llm.inner_product_search import quantize_vector, top_inner_products
from brandwise.llm.language_id import fit_language_model, identify_languages
from brandwise.llm.mixing import mix_sources
from brandwise.llm.packing import pack_documents
from brandwise.llm.quality_classifier import co_train_quality, metadata_features
from brandwise.llm.quality_rules import STATISTICS, apply_quality_rules
from brandwise.llm.simhash import find_near_duplicate_groups
from brandwise.llm.substring_dedup import remove_repeated_spans
from brandwise.llm.toxicity import fit_toxicity_model, score_toxicity
from brandwise.llm.url_filter import apply_url_rules


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-word spans that also occur in a document with a smaller id.

    Columns: doc_id, n_words, n_removed, kept_sha256
    """
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, sf_dir, "documents"), min_words=50
    )
    return cleaned.withColumn("kept", matches(text_or_empty())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2 per edge).

    Columns: doc_id, fingerprint, component_id
    """
    groups = find_near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed.

    Columns: page_id, host, path, rule, verdict
    """
    verdicts = apply_url_rules(
        read_corpus_table(spark, sf_dir, "pages"), corpus.URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with co-training, holding out the labels of one fifth of the documents.

    Columns: doc_id, content_score, metadata_score, score, kept, held_out
    """
    held_out = _assign_fold(5) == 0
    labels = _read_labels(spark, sf_dir, "quality").where(~held_out)
    scored = co_train_quality(
        read_corpus_table(spark, sf_dir, "documents"), labels, metadata_features()
    )
    return scored.withColumn("held_out", held_out)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training.

    Columns: doc_id, held_out, lang_pred, score
    """
    docs = read_corpus_table(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens and return the placement of each piece.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, context, step_id, rank
    """
    return with_checksums(
        pack_documents(
            read_corpus_table(spark, sf_dir, "documents"), corpus.tokenizer_file()
        )
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to documents labelled good, and quality filter result.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, log_ratio
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    log_ratios = corpus.fit_quality_log_ratios(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "log_ratio"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus to the target mixture at the same word count, with at most three epochs per document.

    Columns: doc_id, text, lang, source, n_chars, domain, epoch
    """
    mixture = mix_sources(
        read_corpus_table(spark, sf_dir, "documents"),
        corpus.build_mixture_config(share=1.0, max_epochs=3),
    )
    selected = mixture.documents.withColumn("domain", corpus.domain())
    return selected.select(
        "doc_id", "text", "lang", "source", "n_chars", "domain", "epoch"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every id divisible by 100, return the top ten other embeddings by inner product (quantization scale 1024).

    Columns: query_id, rank, vec_id, score
    """
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity, holding out the labels of one third of the documents.

    Columns: doc_id, held_out, score, predicted, evidence
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, _read_labels(spark, sf_dir, "toxic").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def with_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's placement, the CRC-32 of its token ids, and any ``extra_cols``."""
    checksum = crc32("token_ids").alias("ids_crc32")
    placement_cols = ["sequence_id", "offset", "context", "step_id", "rank"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_cols,
        *extra_cols,
    )


def _read_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", col(name).alias("label")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
