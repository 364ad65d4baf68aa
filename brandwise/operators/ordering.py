"""Exact row numbers and running totals, without sorting any large group in a single task.

Rows are range-partitioned by the sort order and numbered within each partition; adding the sizes of all preceding
partitions gives the global position. Only one value per partition is collected to the driver. The partitions are
materialized first because their bounds are sampled, so recomputing them could assign rows differently.
Every sort order passed to this module must be free of ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from brandwise.functions.numbers import constant_array
from brandwise.operators.skew import find_hot_groups, lookup, lookup_totals
from brandwise.session import GROUP_ROWS
from brandwise.sources.scratch import ScratchTable, materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in these low bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ``start``, ``start + 1``, ... in the given order."""
    partitioned = materialize(_range_partition_and_sort(df, order), "ranges")
    row_offset, _ = _compute_partition_offsets(partitioned, count("*"), "bigint")
    return partitioned.withColumn(output_col, row_offset + col("_row") + start).drop(
        "_range", "_row"
    )


def add_cumulative_shares(
    df: DataFrame, order: SortOrder, amount_col: str
) -> DataFrame:
    """Add a 1-based rank ``place`` and the ``cumulative_share`` of a positive amount, which ends at exactly 1."""
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _range_partition_and_sort(df, order).withColumn(
        "_running", F.sum(amount_col).over(running_window)
    )
    partitioned = materialize(partitioned, "ranges")
    row_offset, _ = _compute_partition_offsets(partitioned, count("*"), "bigint")
    amount_offset, grand_total = _compute_partition_offsets(
        partitioned, F.max("_running"), "double"
    )
    return partitioned.select(
        *df.columns,
        (row_offset + col("_row") + 1).alias("place"),
        try_divide(amount_offset + col("_running"), lit(grand_total)).alias(
            "cumulative_share"
        ),
    )


def add_group_positions(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add each row's 0-based position in its group, using range partitioning for hot keys and a window otherwise."""
    window_position = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint") - 1
    )
    hot_keys = find_hot_groups(df, keys, GROUP_ROWS.of(df.sparkSession))
    if hot_keys is None:
        return df.withColumn(output_col, window_position)
    numbered = add_row_numbers(
        lookup(df, hot_keys, keys, "left_semi"), [*keys, *order], output_col
    )
    group_offsets = numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    hot_df = lookup_totals(numbered, group_offsets, keys).withColumn(
        output_col, col(output_col) - col("_first")
    )
    regular_df = lookup(df, hot_keys, keys, "left_anti").withColumn(
        output_col, window_position
    )
    return regular_df.unionByName(hot_df.drop("_first")).select(*df.columns, output_col)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 0-based ``pos``.

    Spark limits each group to ``n`` rows in every map task before the shuffle, so hot keys do not cause skew.
    """
    ranked = df.withColumn(
        "pos", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col("pos") <= n).withColumn("pos", col("pos") - 1)


def sample_by_hash(table: ScratchTable, key: str, n: int, seed: int = 0) -> DataFrame:
    """Return a deterministic, representative sample of ``n`` rows, or all rows if the table is smaller.

    A pre-filter oversamples by a safe margin, to avoid every task sending ``n`` rows to the final task.
    """
    hash_fraction = xxhash64(key, lit(seed)) / 2.0**64 + 0.5
    return (
        table.rows.where(hash_fraction * table.count <= 2 * n + 100)
        .orderBy(hash_fraction, key)
        .limit(n)
    )


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return partitioned.withColumns({"_range": spark_partition_id(), "_row": row_index})


def _compute_partition_offsets(
    partitioned: DataFrame, size_expr: Column, data_type: str
) -> tuple[Column, float]:
    """Return each row's offset (``size_expr`` summed over preceding partitions) and the total over all partitions."""
    sizes = dict(partitioned.groupBy("_range").agg(size_expr).collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    return constant_array(offsets, data_type)[col("_range")], offsets[-1]
