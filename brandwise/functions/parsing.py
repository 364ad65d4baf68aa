"""Column expressions for parsing delimited text that has no quoting or escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import split, when

from brandwise.functions.numbers import is_finite

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def split_fields(line: Column, separator: str, limit: int = -1) -> Column:
    """Split a line on a literal separator, keeping empty fields."""
    if not separator:
        raise ValueError("the separator must not be empty")
    escaped_separator = "".join(
        char if char.isalnum() else f"\\{char}" for char in separator
    )
    return split(line, escaped_separator, limit)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a finite double, or return null. A cast alone would also accept ``3d`` or ``NaN``."""
    value = text.try_cast("double")
    return when(is_finite(value) & text.rlike(_DECIMAL_PATTERN), value)
