"""DataFrame helpers shared by the corpus operators: word splitting, output columns, materialization and id joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    md5,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    transform,
)

from brandwise.functions.numbers import total
from brandwise.operators.ordering import sample_by_hash
from brandwise.operators.skew import lookup, lookup_sparse
from brandwise.session import BROADCAST_BYTES, BROADCAST_ROWS, overridden
from brandwise.sources.scratch import ScratchTable

# Words are delimited by ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Cast :func:`text_or_empty` to binary, so that even invalid UTF-8 can be passed to Python."""
    return text_or_empty().cast("binary")


def matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all regex matches from a text. The default pattern matches words."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would recompute it for every array element."""
    return transform(array(value), body)[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is expanded with a generator so that it is evaluated once per row, even if a downstream filter reads it.
    """
    temp_names = {unique_column_name(df, name): name for name in names}
    return (
        df.select("*", inline(array(struct_col)).alias(*temp_names))
        .drop(*names)
        .withColumnsRenamed(temp_names)
    )


def materialize(df: DataFrame, label: str, **metrics: Column) -> ScratchTable:
    """Write an intermediate result to the shared directory and clean up the shuffle files it no longer needs."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return ScratchTable(df, label, **metrics)


class LookupTable:
    """A materialized lookup table. Uses a broadcast join if its measured size is small, otherwise a shuffle join."""

    def __init__(self, df: DataFrame, label: str, row_bytes: Column | int = 64) -> None:
        self._stored = materialize(df, label, size=total(lit(row_bytes)))
        self.count, self.rows, spark = (
            self._stored.count,
            self._stored.rows,
            df.sparkSession,
        )
        size_bytes = self._stored.measured["size"]
        self._is_small = self.count <= BROADCAST_ROWS.of(
            spark
        ) and size_bytes <= BROADCAST_BYTES.of(spark)

    def joined_to(
        self, df: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` (the left side) to this table."""
        return lookup(
            df, broadcast(self.rows) if self._is_small else self.rows, on, how
        )

    def joined_to_texts(
        self, docs: DataFrame, on: Sequence[str] = ("doc_id",), how: str = "inner"
    ) -> DataFrame:
        """Join stored documents as in :meth:`joined_to`, but avoid shuffling unmatched documents."""
        if self._is_small:
            return self.joined_to(docs, on, how)
        return lookup_sparse(docs, self.rows, self.count, on, how)

    def drop(self) -> None:
        """Delete the materialized data. Call this only when nothing will read the table again."""
        self._stored.drop()


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Duplicate detection reads only the id column, and only rows with a duplicate id are compared.
    """
    df = df.where(col(key).isNotNull())
    duplicate_ids = LookupTable(
        df.groupBy(key).count().where(col("count") > 1).select(key), "repeated-ids"
    )
    if not duplicate_ids.count:
        return df
    hash_col = unique_column_name(df, "content")
    rank_col = unique_column_name(df, "place")
    duplicates = duplicate_ids.joined_to(df, key, "left_semi").withColumn(
        hash_col, md5(to_json(struct("*")))
    )
    ranked = duplicates.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(hash_col))
    )
    return duplicate_ids.joined_to(df, key, "left_anti").union(
        ranked.where(col(rank_col) == 1).drop(hash_col, rank_col)
    )


def label_sample(
    labels: DataFrame, docs: DataFrame, max_docs: int, seed: int = 0
) -> LookupTable:
    """Return (doc_id, label) for a hash-based sample of at most ``max_docs`` documents labelled 0 or 1.

    Label rows with a null in either column are ignored, as are documents with conflicting labels.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        col("label").isin(0, 1)
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    label_ranges = matched_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = materialize(
        label_ranges.where(col("label") == col("highest")).drop("highest"), "labels"
    )
    with consistent_labels:
        return LookupTable(
            sample_by_hash(consistent_labels, "doc_id", max_docs, seed), "label-sample"
        )
