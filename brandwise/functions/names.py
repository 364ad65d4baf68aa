"""Merchant name normalization. These are UDFs because Spark has no Unicode normalizer; use on distinct names only."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Combining diacritical marks used by Latin, Greek and Cyrillic letters.
_ACCENTS = range(0x300, 0x370)


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and trim and collapse its spaces."""
    return _apply_name_udf(_normalize_name, name)


def canonicalize_name(name: Column | str) -> Column:
    """Reduce a name to letters, digits and symbols: fold case and width, and strip accents, spaces and punctuation."""
    return _apply_name_udf(_canonicalize_name, name)


def _normalize_name(name: str) -> str:
    return " ".join(filter(None, unicodedata.normalize("NFC", name).lower().split(" ")))


def _canonicalize_name(name: str) -> str:
    normalized = unicodedata.normalize("NFKD", name).casefold()
    return "".join(
        char for char in normalized if char.isalnum() or _is_significant_symbol(char)
    )


def _is_significant_symbol(char: str) -> bool:
    """Return True for pictographs and for non-accent combining marks, which distinguish words in some scripts."""
    category = unicodedata.category(char)
    return category == "So" or (category.startswith("M") and ord(char) not in _ACCENTS)


def _apply_name_udf(normalizer: Callable[[str], str], name: Column | str) -> Column:
    def convert(names: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else normalizer(text) for text in names.to_pylist()],
            pa.string(),
        )

    return arrow_udf(convert, "string")(name)
