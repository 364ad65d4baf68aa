"""Delimited text without headers or quoting, for exchange with tools that cannot read Parquet.

matrix        cust_id|brand_id|txn      one directory per split
ID map        name|id
ranked list   cust_id|[3, 6, 4]
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    get,
    lit,
    size,
    split,
    when,
)

from brandwise.config import SEPARATOR, TRAIN, VALID
from brandwise.functions.parsing import split_fields
from brandwise.sources.text_lines import append_lines


def write_delimited(df: DataFrame, path: str, separator: str = SEPARATOR) -> None:
    """Write all columns, in order, as delimited text to a new directory."""
    append_lines(
        df.select(
            concat_ws(separator, *[col(name).cast("string") for name in df.columns])
        ),
        path,
    )


def read_matrix(
    spark: SparkSession, train_path: str, valid_path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Read both matrix splits as (split, cust_id, brand_id, txn). A malformed line fails the job."""
    reader = spark.read.schema("cust_id bigint, brand_id bigint, txn double").options(
        sep=separator, mode="FAILFAST"
    )
    train_df = reader.csv(train_path).select(lit(TRAIN).alias("split"), "*")
    return train_df.unionByName(reader.csv(valid_path).withColumn("split", lit(VALID)))


def read_id_map(
    spark: SparkSession,
    path: str,
    name_col: str,
    id_col: str,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read (name, id) pairs from an ID map. Names containing the separator cannot be parsed and are skipped."""
    lines = _read_delimited_lines(spark, path, separator).where(size("fields") == 2)
    return lines.select(
        get("fields", 0).alias(name_col), get("fields", 1).cast("bigint").alias(id_col)
    )


def count_unreadable_map_lines(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> int:
    """Count the malformed lines that :func:`read_id_map` skips."""
    return (
        _read_delimited_lines(spark, path, separator).where(size("fields") != 2).count()
    )


def write_ranked_lists(
    ranked_lists: DataFrame, path: str, separator: str = SEPARATOR
) -> None:
    """Write (cust_id, brands) rows to a new directory, one line per customer."""
    serialized_ids = concat(
        lit("["), array_join(col("brands").cast("array<string>"), ", "), lit("]")
    )
    write_delimited(
        ranked_lists.select("cust_id", serialized_ids.alias("listing")), path, separator
    )


def read_ranked_lists(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Read (cust_id, line, brands) rows. Lines are split on the first separator only, so it can be a comma."""
    lines = _read_delimited_lines(spark, path, separator, 2)
    return lines.select(
        col("fields")[0].cast("bigint").alias("cust_id"),
        "line",
        _parse_ids(col("fields")[1]).alias("brands"),
    )


def _parse_ids(serialized_ids: Column) -> Column:
    trimmed = btrim(serialized_ids, lit("[]"))
    return (
        when(trimmed == "", array())
        .otherwise(split(trimmed, ", "))
        .cast("array<bigint>")
    )


def _read_delimited_lines(
    spark: SparkSession, path: str, separator: str, limit: int = -1
) -> DataFrame:
    return (
        spark.read.text(path)
        .toDF("line")
        .withColumn("fields", split_fields(col("line"), separator, limit))
    )
