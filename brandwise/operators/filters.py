"""Filter rare brands and inactive customers out of the purchase matrix, as they give a factor model no useful signal.

Thresholds are evaluated on training rows only; the resulting filters also apply to validation rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    try_divide,
    when,
)

from brandwise.config import SPLITS, TRAIN, VALID
from brandwise.functions.numbers import total
from brandwise.operators.encoding import MATRIX_COLUMNS
from brandwise.operators.skew import (
    broadcast_if_small,
    lookup,
    lookup_exceptions,
    lookup_totals,
)
from brandwise.sources.scratch import ScratchTable, materialize


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return col("split") == TRAIN


def is_valid() -> Column:
    """Return a predicate that matches rows in the validation split, the later period used to evaluate rankings."""
    return col("split") == VALID


def positive_interactions(matrix: DataFrame) -> DataFrame:
    """Return (cust_id, brand_id, txn) for training rows with a positive transaction count."""
    return matrix.where(is_train() & (col("txn") > 0)).drop("split")


def select_brands(brand_map: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Return the brand_id of each *selected* brand: a known brand whose exact name is on the allow-list."""
    return broadcast_if_small(
        brand_map.join(allow_list, "brand", "left_semi").select("brand_id")
    )


def filter_by_brands(df: DataFrame, brand_ids: DataFrame) -> DataFrame:
    """Keep only rows for the given brands, preserving column order."""
    return lookup(df, brand_ids, "brand_id", "left_semi").select(*df.columns)


def filter_by_customers(df: DataFrame, cust_ids: DataFrame) -> DataFrame:
    """Keep only rows for the given customers, preserving column order."""
    return lookup(df, cust_ids, "cust_id", "left_semi").select(*df.columns)


def mark_selected(
    df: DataFrame, selected: DataFrame, flag_col: str = "allow_listed"
) -> DataFrame:
    """Add a boolean column indicating whether each row's brand is selected."""
    return lookup(
        df, selected.withColumn(flag_col, lit(True)), "brand_id", "left"
    ).fillna(False, [flag_col])


def brand_volumes(matrix: DataFrame) -> DataFrame:
    """Return (brand_id, txn): the training volume of each brand that has training rows, including refunds."""
    return matrix.where(is_train()).groupBy("brand_id").agg(F.sum("txn").alias("txn"))


def brand_totals(matrix: DataFrame, selected: DataFrame, threshold: float) -> DataFrame:
    """Return :func:`brand_volumes` with flags ``over_threshold``, ``allow_listed`` and ``kept`` (either is true)."""
    volumes = brand_volumes(matrix).withColumn("over_threshold", col("txn") > threshold)
    return mark_selected(volumes, selected).withColumn(
        "kept", col("over_threshold") | col("allow_listed")
    )


def kept_brands(totals: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the brand_id of each retained brand. Selected brands are retained even if they have no training rows."""
    return (
        totals.where(col("over_threshold") & ~col("allow_listed"))
        .select("brand_id")
        .unionByName(selected)
    )


def customer_brand_counts(matrix: DataFrame, threshold: int) -> DataFrame:
    """Return (cust_id, n_brands, kept) for each customer with training rows."""
    counts = (
        matrix.where(is_train()).groupBy("cust_id").agg(count("*").alias("n_brands"))
    )
    return counts.withColumn("kept", col("n_brands") > threshold)


def filter_active_customers(matrix: DataFrame, threshold: int) -> DataFrame:
    """Keep rows for customers retained by :func:`customer_brand_counts`. Only excluded rows may be shuffled."""
    active_ids = (
        customer_brand_counts(matrix, threshold).where("kept").select("cust_id")
    )
    non_null_df = matrix.where(col("cust_id").isNotNull())
    excluded_ids = non_null_df.select("cust_id").distinct().exceptAll(active_ids)
    return lookup_exceptions(non_null_df, excluded_ids, "cust_id", "left_anti").select(
        *matrix.columns
    )


def describe_matrix(matrix: DataFrame) -> DataFrame:
    """Return (split, n_rows, customers, brands, txn) for both splits, with zeros for an empty split."""
    both_splits = matrix.sparkSession.range(1).select(
        explode(lit(list(SPLITS))).alias("split")
    )
    return (
        matrix.unionByName(both_splits, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            count("txn").alias("n_rows"),
            count_distinct("cust_id").alias("customers"),
            count_distinct("brand_id").alias("brands"),
            total("txn").alias("txn"),
        )
    )


def filter_until_stable(
    matrix: DataFrame,
    selected: DataFrame,
    brand_threshold: float,
    customer_threshold: int,
) -> DataFrame:
    """Return the largest submatrix that satisfies both thresholds at once, as in k-core filtering.

    Dropping customers reduces brand volumes and vice versa, so the filters repeat until an iteration drops no
    rows. Only positive rows count; including refunds would make the result depend on the order of removals.
    """
    interactions = ScratchTable(positive_interactions(matrix), "core")
    while True:
        totals = brand_totals(
            interactions.rows.withColumn("split", lit(TRAIN)), selected, brand_threshold
        )
        brands = broadcast_if_small(kept_brands(totals, selected))
        filtered_df = filter_by_brands(interactions.rows, brands)
        customers = (
            filtered_df.groupBy("cust_id")
            .count()
            .where(col("count") > customer_threshold)
            .select("cust_id")
        )
        previous = interactions
        interactions = ScratchTable(
            lookup_totals(filtered_df, customers, "cust_id", "left_semi"), "core"
        )
        if interactions.count == previous.count:
            interactions.drop()
            return lookup_totals(
                filter_by_brands(matrix, brands), customers, "cust_id", "left_semi"
            ).select(*MATRIX_COLUMNS)
        previous.drop()


def threshold_sweep(
    matrix: DataFrame,
    selected: DataFrame,
    brand_thresholds: Sequence[int],
    customer_thresholds: Sequence[int],
) -> DataFrame:
    """Compute the matrix size and density after one filtering pass for every combination of thresholds.

    To avoid filtering per combination, the grid is derived from two aggregations: each customer's row counts at
    every brand threshold, and the longest purchase history among each brand's buyers.
    """
    threshold_indices = range(len(brand_thresholds))
    volumes = brand_volumes(matrix).unionByName(
        selected.withColumn("txn", lit(float("inf")))
    )
    volumes = broadcast_if_small(
        volumes.groupBy("brand_id").agg(F.max("txn").alias("volume")).hint("rebalance")
    )
    interactions = lookup(matrix.drop("txn"), volumes, "brand_id")
    brand_filters = [col("volume") > threshold for threshold in brand_thresholds]

    by_customer = interactions.groupBy("cust_id").agg(
        array(
            *[count_if(brand_filters[i] & is_train()) for i in threshold_indices]
        ).alias("train_rows"),
        array(
            *[count_if(brand_filters[i] & is_valid()) for i in threshold_indices]
        ).alias("valid_rows"),
    )
    by_customer = materialize(by_customer, "sweep")
    by_brand = (
        lookup(interactions.where(is_train()), by_customer, "cust_id")
        .groupBy("brand_id")
        .agg(
            array(
                *[
                    F.max(when(brand_filters[i], col("train_rows")[i]))
                    for i in threshold_indices
                ]
            ).alias("longest")
        )
    )

    customers = by_customer.select(
        posexplode("train_rows").alias("step", "history"), "valid_rows"
    ).withColumns(
        {
            "customers": lit(1),
            "train_rows": col("history"),
            "valid_rows": col("valid_rows")[col("step")],
        }
    )
    brands = by_brand.select(
        posexplode("longest").alias("step", "history"), lit(1).alias("brands")
    )
    indices_df = matrix.sparkSession.range(len(threshold_indices)).select(
        col("id").cast("int").alias("step")
    )
    counts = customers.unionByName(brands, allowMissingColumns=True).unionByName(
        indices_df, allowMissingColumns=True
    )
    customer_filter = col("history") > col("customer_threshold")
    metrics = ("customers", "brands", "train_rows", "valid_rows")
    return (
        counts.withColumn("customer_threshold", explode(lit(list(customer_thresholds))))
        .groupBy(
            lit(list(brand_thresholds))[col("step")].alias("brand_threshold"),
            "customer_threshold",
        )
        .agg(
            *[
                total(when(customer_filter, col(metric))).alias(metric)
                for metric in metrics
            ]
        )
        .withColumn(
            "density",
            try_divide("train_rows", col("customers").cast("double") * col("brands")),
        )
    )
