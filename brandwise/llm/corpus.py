"""Corpus table access and the settings shared by the built-in queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brandwise.llm.frames import LookupTable
from brandwise.llm.mixing import MixtureLevel, MixtureConfig, mapped
from brandwise.llm.quality_rules import fit_log_ratios
from brandwise.llm.url_filter import ALLOW, BLOCK, UrlRule
from brandwise.session import with_recommended_settings

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Target data mixture. Unlisted sources default to "web". Sources within a domain and language are weighted equally.
SOURCES_BY_DOMAIN = {
    "reference": ("src10", "src11", "src12", "src13", "src14"),
    "forums": ("src15", "src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "reference": 0.3, "forums": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.04


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``<data_dir>/<name>.parquet``."""
    return with_recommended_settings(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def fit_quality_log_ratios(docs: DataFrame, labels: DataFrame) -> list[int]:
    """Fit the n-gram log ratios of documents with a ``quality`` label of 1 relative to the full corpus."""
    trusted_ids = (
        labels.where(col("quality") == 1)
        .select("doc_id", lit(True).alias("is_good"))
        .distinct()
    )
    flagged = LookupTable(trusted_ids, "trusted-ids").joined_to_texts(
        docs.select("doc_id", "text"), how="left"
    )
    return fit_log_ratios(flagged, is_trusted=col("is_good"))


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    domain_by_source = {
        source: name
        for name, sources in SOURCES_BY_DOMAIN.items()
        for source in sources
    }
    return mapped(col("source"), domain_by_source, "web")


def build_mixture_config(share: float, max_epochs: int) -> MixtureConfig:
    """Build the domain/language/source mixture hierarchy, with a budget of ``share`` times the available tokens."""
    levels = [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return MixtureConfig(levels, share=share, max_epochs=max_epochs, seed=42)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for sequence packing. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("set TOKENIZER_DIR to the folder that holds word_bpe_49k.json")
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")
