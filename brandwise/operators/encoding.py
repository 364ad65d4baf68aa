"""Build the purchase matrix from feed rows: aggregate by party and brand, assign integer ids and encode the names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from brandwise.config import CREDIT, DEBIT, TRAIN
from brandwise.functions.numbers import is_finite
from brandwise.operators.ordering import add_row_numbers
from brandwise.operators.skew import lookup
from brandwise.sources.feed_files import is_valid_record

MATRIX_COLUMNS = ("split", "cust_id", "brand_id", "txn")
# The two sides of the matrix and their id columns.
CUSTOMER, BRAND = "customer", "brand"
ID_COLUMNS = {CUSTOMER: "cust_id", BRAND: "brand_id"}
# The (name column, id column) of each id map.
ID_MAPS = {"party_map": ("party_id", "cust_id"), "brand_map": ("brand", "brand_id")}


def combine_feeds(credit: DataFrame, debit: DataFrame) -> DataFrame:
    """Union both typed feeds, batch or streaming, tagging each row with its ``feed``. Duplicates are kept."""
    tagged_credit = credit.withColumn("feed", lit(CREDIT))
    return tagged_credit.unionByName(
        debit.withColumn("feed", lit(DEBIT)), allowMissingColumns=True
    )


def is_valid_row() -> Column:
    """Check that a typed feed row has a party_id, a brand and a finite txn. Never null, so it is safe to negate."""
    has_names = col("party_id").isNotNull() & col("brand").isNotNull()
    return has_names & col("txn").isNotNull() & is_finite(col("txn"))


def earns_ids(id_feeds: Sequence[str] = (CREDIT,)) -> Column:
    """Check whether a row is eligible for id assignment, i.e. is a training row from one of ``id_feeds``."""
    return col("feed").isin(*id_feeds) & (col("split") == TRAIN)


def aggregate_by_pair(df: DataFrame) -> DataFrame:
    """(split, party_id, brand, txn, n_rows) of typed feed rows.

    Each split's unusable rows end up in one row with null names, so they can be counted without a second scan.
    """
    is_valid = is_valid_row()
    name_cols = [
        when(is_valid, col(name)).alias(name) for name in ("party_id", "brand")
    ]
    return df.groupBy("split", *name_cols).agg(
        F.sum("txn").alias("txn"), count("*").alias("n_rows")
    )


def aggregate_feed_lines(parsed: DataFrame, id_feeds: Sequence[str]) -> DataFrame:
    """Aggregate valid and rejected feed lines together for encoding, so the raw text is scanned only once.

    Valid lines are summed to (split, party_id, brand, txn, earns_ids) with a null ``refused``. Rejected lines are
    deduplicated to one row per ``refused`` (feed, file_name, reason, line), with their count in ``copies``.
    """
    is_valid = is_valid_record()
    name_cols = [
        when(is_valid, col(name)).alias(name) for name in ("party_id", "brand")
    ]
    rejected = when(~is_valid, struct("feed", "file_name", "reason", "line")).alias(
        "refused"
    )
    return parsed.groupBy("split", *name_cols, rejected).agg(
        F.sum("txn").alias("txn"),
        bool_or(earns_ids(id_feeds)).alias("earns_ids"),
        count("*").alias("copies"),
    )


def assign_ids(
    df: DataFrame, name_col: str, id_col: str, first_id: int = 1
) -> DataFrame:
    """Return (id, name) for each distinct name. Ids are consecutive in code-point order, so they are deterministic."""
    return add_row_numbers(
        df.select(name_col).distinct(), [name_col], id_col, first_id
    ).select(id_col, name_col)


def assign_incremental_ids(
    df: DataFrame, id_map: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Return (id, name) for names missing from ``id_map``, continuing after its maximum id."""
    max_id = id_map.agg(F.max(id_col)).first()[0]
    new_names = (
        df.select(name_col)
        .distinct()
        .join(id_map, name_col, "left")
        .where(col(id_col).isNull())
    )
    return assign_ids(new_names, name_col, id_col, 1 if max_id is None else max_id + 1)


def attach_ids(
    df: DataFrame, party_map: DataFrame, brand_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add cust_id and brand_id. Rows with an unmapped name are dropped, or get a null id with ``how="left"``."""
    return lookup(lookup(df, brand_map, "brand", how), party_map, "party_id", how)


def attach_names(
    df: DataFrame, party_map: DataFrame, brand_map: DataFrame
) -> DataFrame:
    """Add party_id and brand, which are null for unmapped ids."""
    return lookup(
        lookup(df, party_map, "cust_id", "left"), brand_map, "brand_id", "left"
    )


def union_by_side(customers: DataFrame, brands: DataFrame) -> DataFrame:
    """Union a table keyed by cust_id with one keyed by brand_id, as (side, id, ...)."""
    customers, brands = (
        df.withColumnRenamed(ID_COLUMNS[side], "id").select(
            lit(side).alias("side"), "*"
        )
        for side, df in ((CUSTOMER, customers), (BRAND, brands))
    )
    return customers.unionByName(brands)


def union_id_maps(party_map: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Union both id maps into (kind, name, id) rows."""
    unioned = union_by_side(
        party_map.withColumnRenamed("party_id", "name"),
        brand_map.withColumnRenamed("brand", "name"),
    )
    return unioned.select(col("side").alias("kind"), "name", "id")
