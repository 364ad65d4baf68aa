"""Numeric column expressions that handle invalid counts and empty groups safely."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    explode,
    from_json,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    rint,
    sequence,
    xxhash64,
)

from brandwise.config import RATING_SCALE

_MAX_SCALABLE_VALUE = 1e300


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (Spark orders NaN above infinity). Null input returns null."""
    return F.abs(value) < math.inf


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def clip_to_bounds(value: Column | str, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``. Null input returns the lower bound."""
    return least(greatest(value, lit(lower)), lit(upper))


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Build a sort key on which values equal to ``decimals`` places tie, regardless of summation order."""
    return rint(value * 10.0**decimals)


def ceil_div(count: Column, divisor: Column | int) -> Column:
    """Return ``count / divisor`` rounded up, using exact integer arithmetic."""
    return floor_div(count + divisor - 1, divisor)


def floor_div(count: Column, divisor: Column | int) -> Column:
    """Return ``count / divisor`` rounded down for non-negative counts, using exact integer arithmetic."""
    return call_function("div", count, lit(divisor))


def log_rating(txn: Column) -> Column:
    """Compute ``ln(1 + RATING_SCALE * txn)``. The result is finite even if the product alone would overflow."""
    log_excess = log(greatest(txn / _MAX_SCALABLE_VALUE, lit(1.0)))
    return log1p(least(txn, lit(_MAX_SCALABLE_VALUE)) * RATING_SCALE) + log_excess


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys uniformly to a bucket in ``[0, num_buckets)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Generate one row for each bucket id that :func:`hash_bucket` can return."""
    return explode(sequence(lit(0), (lit(num_buckets) - 1).cast("int")))
