"""Integrity checks across the stored matrix, id maps, model and allow-list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit, when

from brandwise.config import SEPARATOR
from brandwise.operators.filters import is_train, filter_by_brands, select_brands


def resolve_allow_list(
    allow_list: DataFrame,
    brand_map: DataFrame,
    brand_vectors: DataFrame,
    matrix: DataFrame,
) -> DataFrame:
    """Return each allow-listed brand's line count, id (if mapped), vector availability and training totals."""
    line_counts = allow_list.groupBy("brand").agg(count("*").alias("n_lines"))
    train_stats = (
        filter_by_brands(matrix.where(is_train()), select_brands(brand_map, allow_list))
        .groupBy("brand_id")
        .agg(count("*").alias("train_customers"), F.sum("txn").alias("train_txn"))
    )
    return (
        line_counts.join(brand_map, "brand", "left")
        .join(
            brand_vectors.select("brand_id", lit(True).alias("has_vector")),
            "brand_id",
            "left",
        )
        .join(train_stats, "brand_id", "left")
        .fillna({"has_vector": False, "train_customers": 0, "train_txn": 0.0})
        .select(
            "brand", "n_lines", "brand_id", "has_vector", "train_customers", "train_txn"
        )
    )


def find_integrity_violations(
    matrix: DataFrame,
    party_map: DataFrame,
    brand_map: DataFrame,
    customer_vectors: DataFrame,
    brand_vectors: DataFrame,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Return (problem, id, n_rows) for each violation that would break scoring or text export; empty for valid data."""
    customers = _summarize_by_id(
        "cust_id",
        matrix,
        party_map,
        customer_vectors,
        col("party_id").contains(separator),
    )
    brands = _summarize_by_id(
        "brand_id", matrix, brand_map, brand_vectors, col("brand").contains(separator)
    )
    return _run_integrity_checks(
        "customer", customers, negative_txn=col("lowest_train_txn") < 0
    ).unionByName(
        _run_integrity_checks("brand", brands, name_holds_separator=col("odd_name"))
    )


def _summarize_by_id(
    key: str, matrix: DataFrame, id_map: DataFrame, vectors: DataFrame, bad_name: Column
) -> DataFrame:
    """Summarize each id across the three tables, using a union and one aggregation instead of outer joins."""
    unioned = (
        matrix.select(key, "split", "txn")
        .unionByName(
            id_map.select(key, bad_name.alias("odd_name")), allowMissingColumns=True
        )
        .unionByName(
            vectors.select(key, lit(True).alias("has_vector")), allowMissingColumns=True
        )
    )
    return unioned.groupBy(col(key).alias("id")).agg(
        count("split").alias("n_rows"),
        F.min(when(is_train(), col("txn"))).alias("lowest_train_txn"),
        (count("odd_name") > 0).alias("mapped"),
        bool_or("odd_name").alias("odd_name"),
        (count("has_vector") > 0).alias("has_vector"),
    )


def _run_integrity_checks(
    side: str, summary: DataFrame, **extra_checks: Column
) -> DataFrame:
    has_train_rows = col("lowest_train_txn").isNotNull()
    checks = {
        "unmapped": (col("n_rows") > 0) & ~col("mapped"),
        "without_vector": has_train_rows & ~col("has_vector"),
        "vector_unused": ~has_train_rows & col("has_vector"),
        **extra_checks,
    }
    violations = array(
        *[when(check, f"{side}_{name}") for name, check in checks.items()]
    )
    return summary.select(explode(violations).alias("problem"), "id", "n_rows").where(
        col("problem").isNotNull()
    )
