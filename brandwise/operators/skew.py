"""Size-checked broadcasts and helpers for mitigating data skew from hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from brandwise.functions.numbers import hash_bucket, ceil_div
from brandwise.operators.sieve import BitmapFilter
from brandwise.session import BROADCAST_BYTES, BROADCAST_ROWS, TASK_BYTES
from brandwise.sources.filesystem import HadoopPath, count_input_files
from brandwise.sources.scratch import ScratchTable

_MIN_BYTES_PER_TASK = 64 << 10
_BYTES_PER_SCAN_TASK = 128 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def collect_if_small(
    df: DataFrame, row_bytes: int = 1, count: int | None = None
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is within the broadcast limits; otherwise return None.

    At most one row beyond the limit is collected. For wide rows, ``row_bytes`` lowers that limit up front.
    If ``count`` is given and exceeds the limit, the DataFrame is not evaluated.
    """
    max_bytes = BROADCAST_BYTES.of(df.sparkSession)
    max_rows = min(BROADCAST_ROWS.of(df.sparkSession), max_bytes // row_bytes)
    if count is not None and count > max_rows:
        return None
    collected = (df.limit(max_rows + 1) if count is None else df).toArrow()
    return (
        collected
        if collected.num_rows <= max_rows and collected.nbytes <= max_bytes
        else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and mark it for broadcast if it is small; otherwise return it as is for a shuffle join."""
    collected = collect_if_small(df)
    return (
        df
        if collected is None
        else broadcast(df.sparkSession.createDataFrame(collected, df.schema))
    )


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a materialized table that has few rows per key.

    Spark broadcasts the table when its measured size allows. Otherwise, adaptive query execution splits a hot key
    across several tasks, provided that the table is shuffled specifically for this join. For an aggregate that is
    already partitioned by the join key, use :func:`lookup_totals`.
    """
    return df.join(table, on if isinstance(on, str) else list(on), how)


def lookup_totals(
    df: DataFrame, totals: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` against totals that were just grouped by the join key.

    The totals are rebalanced because reusing their partitioning would prevent skew join optimization.
    """
    return lookup(df, totals.hint("rebalance"), on, how)


def lookup_sparse(
    df: DataFrame, table: DataFrame, count: int, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` against a table of ``count`` rows, shuffling only the rows of ``df`` that may match.

    Left and anti joins scan ``df`` twice, so it should be materialized.
    """
    bitmap_filter = BitmapFilter(table.select(*on), count)
    joined = lookup(bitmap_filter.passed(df), table, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bitmap_filter.held_back(df), allowMissingColumns=True)


def lookup_exceptions(
    df: DataFrame, exceptions: DataFrame, on: str, how: str
) -> DataFrame:
    """Join to a computed table that few rows match, by broadcast if it is small or else via :func:`lookup_sparse`."""
    exceptions = exceptions.hint("rebalance")
    if (maybe_broadcast := broadcast_if_small(exceptions)) is not exceptions:
        return lookup(df, maybe_broadcast, on, how)
    stored = ScratchTable(exceptions, "exceptions")
    return lookup_sparse(df, stored.rows, stored.count, [on], how)


def restricted(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to ``keys``.

    If the keys can be broadcast, the table is not shuffled. Otherwise only rows that pass a :class:`BitmapFilter` are.
    """
    distinct_keys = keys.distinct().hint("rebalance")
    maybe_broadcast = broadcast_if_small(distinct_keys)
    candidates = (
        BitmapFilter(distinct_keys, distinct_keys.count()).passed(stored)
        if maybe_broadcast is distinct_keys
        else stored
    )
    return lookup(candidates, maybe_broadcast, keys.columns, "left_semi").select(
        *stored.columns
    )


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows and their ``group_rows`` counts, or None if there are none."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    hot_groups = broadcast_if_small(
        group_sizes.where(col("group_rows") > max_rows).hint("rebalance")
    )
    return None if hot_groups.isEmpty() else hot_groups


def salt_hot_groups(
    df: DataFrame,
    hot_groups: DataFrame | None,
    key: str,
    salt_by: str,
    rows_per_shard: int,
) -> DataFrame:
    """Add ``shard`` and ``shards`` columns, salting each hot group into shards of about ``rows_per_shard`` rows."""
    if hot_groups is None:
        return df.withColumns({"shards": lit(1), "shard": lit(0)})
    shard_counts = hot_groups.select(
        key, ceil_div(col("group_rows"), rows_per_shard).cast("int").alias("shards")
    )
    joined = lookup(df, shard_counts, key, "left").fillna(1, ["shards"])
    return joined.withColumn("shard", hash_bucket(col("shards"), salt_by))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input files are too few and too small to use every core."""
    spark = df.sparkSession
    n_files = count_input_files(df)
    n_cores = spark.sparkContext.defaultParallelism
    if n_files >= n_cores:
        return df
    input_bytes = get_input_bytes(df)
    n_partitions = min(n_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_files < n_partitions and input_bytes < n_cores * _BYTES_PER_SCAN_TASK
        else df
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    return sum(
        HadoopPath(df.sparkSession, unquote(file)).size_in_bytes()
        for file in df.inputFiles()
    )


def get_task_size_settings(spark: SparkSession, size_in_bytes: int) -> dict[str, int]:
    """Return Spark settings that cap task size so task count scales with the input. Finer session settings are kept.

    A hash table of mostly distinct keys is tens of times larger than the compressed rows it is built from.
    """
    task_bytes = TASK_BYTES.of(spark)
    partitions_key = "spark.sql.shuffle.partitions"
    size_settings = {
        key: min(task_bytes, _parse_bytes(spark.conf.get(key)))
        for key in _TASK_SIZE_SETTINGS
    }
    return size_settings | {
        partitions_key: max(
            int(spark.conf.get(partitions_key)), math.ceil(size_in_bytes / task_bytes)
        )
    }


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
