"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last preserve the columns of ``docs``, including extra ones. Each stage's
operator defines how nulls, empty or very long texts, ties and duplicates are handled. Empty input yields empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from brandwise.llm import corpus
from brandwise.llm.frames import WORD_PATTERN, materialize
from brandwise.llm.mixing import mix_sources
from brandwise.llm.packing import pack_documents
from brandwise.llm.quality_rules import apply_quality_rules
from brandwise.llm.queries import with_checksums
from brandwise.llm.simhash import drop_near_duplicates
from brandwise.llm.substring_dedup import remove_repeated_spans

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null texts), too repetitive, or unlike those labelled good."""
    log_ratios = corpus.fit_quality_log_ratios(
        docs, corpus.read_corpus_table(spark, sf_dir, "labels")
    )
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, log_ratios).where("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and drop documents that lose all their words."""

    def deduplicate_spans(df: DataFrame) -> DataFrame:
        is_modified = col("n_removed") > 0
        deduped_df = remove_repeated_spans(df, min_words=50).where(
            ~is_modified | col("text").rlike(WORD_PATTERN)
        )
        return deduped_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )

    return _apply_preserving_columns(docs, deduplicate_spans)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the corpus by word count, matching the target mix as closely as possible without replacement."""
    return _apply_preserving_columns(
        docs,
        lambda df: mix_sources(
            df, corpus.build_mixture_config(share=0.8, max_epochs=1)
        ).documents,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its token IDs, their checksum and its training sequence position."""
    return with_checksums(pack_documents(docs, corpus.tokenizer_file()), "token_ids")


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in cleaning_stages:
        materialized = materialize(stage(spark, docs, sf_dir), name)
        if previous:
            previous.drop()
        docs, previous = materialized.rows, materialized
    return packing_stage(spark, docs, sf_dir)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with extra columns temporarily renamed so its output columns cannot overwrite them."""
    aliases = [
        name if name in _OPERATOR_INPUT_COLUMNS else f"further_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
