"""Executor-side helpers for the corpus operators: per-worker models, size-bounded text batches and tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class WorkerLocal:
    """An object built lazily from broadcast plain data, once per Python worker, and reused across tasks.

    The object may keep a cache, provided results do not depend on it. The caller must limit the broadcast size.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Needs a session, so call on the driver and pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_batch_udf(
    func: Callable[..., Iterable[Any]], ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct. ``func`` maps Arrow arrays to one sequence per field."""
    fields = list(arrow_schema(ddl))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        values = [
            pa.array(column, field.type)
            for column, field in zip(func(*arrays), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(values, fields=fields)

    return arrow_udf(process_batch, StructType.fromDDL(ddl))


def batch_texts(texts: pa.Array, run_bytes: int = 2 << 20) -> Iterator[list[bytes]]:
    """Yield texts in batches of about ``run_bytes``, to avoid holding all their tokens in memory at once."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= run_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def make_text_udf(
    func: Callable[[list[bytes]], Iterable[Any]], ddl: str
) -> Callable[[Column], Column]:
    """Like :func:`make_batch_udf`, for one non-null binary column passed to ``func`` in size-bounded batches."""

    def process_texts(texts):
        return [
            list(chain.from_iterable(parts))
            for parts in zip(*map(func, batch_texts(texts)))
        ]

    return make_batch_udf(process_texts, ddl)


class Tokens(NamedTuple):
    """Flattened, dictionary-encoded tokens of a text batch, with each token's text index and vocabulary index."""

    text_of: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def find(
        cls, texts: list[bytes], pattern: regex.Pattern, fold_case: bool = True
    ) -> Tokens:
        """Tokenize texts by extracting all matches of ``pattern``."""
        decoded = (text.decode(errors="replace") for text in texts)
        token_lists = [
            pattern.findall(text.lower() if fold_case else text, concurrent=False)
            for text in decoded
        ]
        encoded = pa.array(
            list(chain.from_iterable(token_lists)), pa.string()
        ).dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), [len(tokens) for tokens in token_lists]
        )
        return cls(text_indices, np.asarray(encoded.indices), encoded.dictionary)
