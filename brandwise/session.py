"""Spark session utilities: size limits, planner settings, local DataFrames and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Limit:
    """A size threshold above which an operator switches strategy. Affects speed and memory, never exact results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit from the session config, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = Limit("spark.brandwise.broadcastRows", 200_000)
BROADCAST_BYTES = Limit("spark.brandwise.broadcastBytes", 64 << 20)
# Keys with more rows than this are treated as hot keys and split across multiple tasks.
GROUP_ROWS = Limit("spark.brandwise.groupRows", 1_000_000)
# Vectors per side of a tile, used when neither vector table is small enough to broadcast.
TILE_ROWS = Limit("spark.brandwise.tileRows", 4096)
# Brands per chunk of a customer's basket when counting co-purchases.
BASKET_BRANDS = Limit("spark.brandwise.basketBrands", 2048)
# Number of selected brands processed together in one dense vector.
VECTOR_BRANDS = Limit("spark.brandwise.vectorBrands", 512)
# Compressed input bytes per task for high-cardinality aggregations, where keys are nearly unique.
TASK_BYTES = Limit("spark.brandwise.taskBytes", 16 << 20)

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions over twice the median size, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Cap the Arrow batch size so Python workers have memory for intermediate copies of wide rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def with_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply any recommended settings not already set on the session. Call from entry points, never from operators."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small local DataFrame via Arrow, so reading it does not require Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
