"""Vector arithmetic on fixed-length array columns.

Operations on short vectors are unrolled so that they run in generated code. The JVM does not compile generated
methods above a size limit, so elements are accessed with ``get``, which generates much less code than checked
indexing, and long vectors fall back to higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, array_repeat, expr, lit, sqrt

_MAX_UNROLLED_LENGTH = 32


def dot(left: str, right: str, length: int) -> Column:
    """Compute the double-precision dot product, summed left to right. Return null if either vector is null."""
    return _sum_over_elements("double({x}) * {y}", left, right, length)


def norm(vector: str, length: int) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(dot(vector, vector, length))


def distance(left: str, right: str, length: int) -> Column:
    """Compute the Euclidean distance in double precision."""
    return sqrt(_sum_over_elements("pow(double({x}) - {y}, 2)", left, right, length))


def divide_vector(vector: str, divisor: str, length: int) -> Column:
    """Divide each element of a vector by a scalar column."""
    return expr(
        "array({})".format(
            ", ".join(f"get(`{vector}`, {i}) / `{divisor}`" for i in range(length))
        )
    )


def zero_vector(length: int) -> Column:
    """Return an all-zero float vector, the cold-start default."""
    return array_repeat(lit(0).cast("float"), length)


def is_nonzero(vector: str) -> Column:
    """Check whether a vector has at least one non-zero element."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def mean_vector(vector: str, length: int) -> Column:
    """Return an aggregate expression for the element-wise mean."""
    return expr(
        "array({})".format(
            ", ".join(f"avg(get(`{vector}`, {i}))" for i in range(length))
        )
    )


def _sum_over_elements(template: str, left: str, right: str, length: int) -> Column:
    if length > _MAX_UNROLLED_LENGTH:
        terms = (
            f"zip_with(`{left}`, `{right}`, (x, y) -> {template.format(x='x', y='y')})"
        )
        return expr(f"aggregate({terms}, 0D, (so_far, term) -> so_far + term)")
    return expr(
        " + ".join(
            template.format(x=f"get(`{left}`, {i})", y=f"get(`{right}`, {i})")
            for i in range(length)
        )
    )
