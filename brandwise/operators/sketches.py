"""Approximate aggregations using mergeable sketches, whose shuffle size is independent of the number of parties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from brandwise.operators.feed_reports import filter_dated_purchases
from brandwise.operators.filters import is_train
from brandwise.operators.ordering import add_row_numbers
from brandwise.operators.skew import lookup
from brandwise.sources.scratch import materialize

# Log2 of the sketch sizes. The standard errors are about 1.1% and 0.8%, respectively.
_REACH_PRECISION = 13
_OVERLAP_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_brand_reach(df: DataFrame) -> DataFrame:
    """Return (brand, span, reach): estimated distinct buyers per month (``yyyy-MM``) and across ``all`` months."""
    monthly = (
        filter_dated_purchases(df)
        .groupBy("brand", "month_start")
        .agg(hll_sketch_agg(_party_hash(), _REACH_PRECISION).alias("sketch"))
    )
    spans = array(date_format("month_start", "yyyy-MM"), lit("all"))
    return (
        monthly.withColumn("span", explode(spans))
        .groupBy("brand", "span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"))
    )


def estimate_threshold_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 5, 10, 25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Return (measure, pct, estimate): percentiles of training volume per brand and pair, and of brands per party."""
    pairs = (
        df.where(is_train()).groupBy("party_id", "brand").agg(F.sum("txn").alias("txn"))
    )
    pairs = materialize(pairs, "pairs")
    values = (
        pairs.select(lit("pair_txn").alias("measure"), col("txn").alias("value"))
        .union(
            pairs.groupBy("brand")
            .agg(F.sum("txn").alias("txn"))
            .select(lit("brand_txn"), "txn")
        )
        .union(
            pairs.groupBy("party_id")
            .count()
            .select(lit("party_brands"), col("count").cast("double"))
        )
    )
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    estimates = values.groupBy("measure").agg(
        map_from_arrays(lit(list(percentiles)), quantiles).alias("estimates")
    )
    return estimates.select("measure", explode("estimates").alias("pct", "estimate"))


def estimate_audience_overlap(df: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of allow-listed brands.

    Returns (brand_a, brand_b, combined, shared). The feeds are first aggregated to one theta sketch per brand.
    Only the sketches are paired, so the cost of pairing is independent of the size of the feeds.
    """
    purchases = lookup(df.where(col("txn") > 0), allow_list, "brand", "left_semi")
    sketches = purchases.groupBy("brand").agg(
        theta_sketch_agg(_party_hash(), _OVERLAP_PRECISION).alias("sketch")
    )
    sketches = materialize(
        sketches.withColumn("buyers", theta_sketch_estimate("sketch")), "sketches"
    )
    brands = add_row_numbers(sketches.select("brand"), ["brand"], "number")
    preceding_numbers = explode(sequence(lit(0), col("number") - 1)).alias("number")
    pair_keys = brands.where(col("number") > 0).select(
        col("brand").alias("brand_b"), preceding_numbers
    )
    pairs = pair_keys.join(brands.withColumnRenamed("brand", "brand_a"), "number")
    # Repartition to use all cores: there are few pairs, but each one requires a pass over two sketches.
    pairs = pairs.repartition(df.sparkSession.sparkContext.defaultParallelism)
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            sketches.toDF(f"brand_{side}", side, f"buyers_{side}"),
            f"brand_{side}",
        )
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), "buyers_a", "buyers_b"
    )
    union_size = col("buyers_a") + col("buyers_b") - col("shared")
    return pairs.withColumn("shared", intersection_size).select(
        "brand_a", "brand_b", union_size.alias("combined"), "shared"
    )


def _party_hash() -> Column:
    """Hash ``party_id`` so that the empty string, a valid id that sketches would otherwise skip, is counted."""
    return xxhash64("party_id")
