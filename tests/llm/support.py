"""Helpers and edge-case data for corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, assert_rows, create_df, collect_rows

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Names that collide with the operators' intermediate and output columns, plus some that need escaping.
CLASHING_NAMES = (
    "count",
    "start",
    "offset",
    "words",
    "label",
    "path",
    "tokens",
    "Score",
    "kept",
    "epoch",
    "fingerprint",
    "n_removed",
    "content",
    "_spans_0",
    "_score_0",
    "_leaf_0",
    "a.b",
    "a`b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two\u00a0words\u2003joined \x1c \x85 ÀÉ İß Σ",
    "\U0001f35c \U0001f35c\ufe0f 商店 \x00 12 ?!",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, alphabet: str = "aeinrstl") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def assert_passed_through(result: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Assert that all ``CLASHING_NAMES`` columns are present and unchanged, except those in ``replaced``."""
    table = result.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in CLASHING_NAMES:
        if name.lower() not in replaced:
            assert set(table[name].to_pylist()) == {"mine"}


def write_corpus(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every corpus table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, ()), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def stored(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's ID column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def assert_matches_corpus_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))
