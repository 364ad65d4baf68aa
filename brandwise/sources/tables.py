"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandwise.sources.filesystem import HadoopPath

SCHEMAS = {
    # A raw extract of both card feeds, one row per line of text.
    "feed_lines": "line_id bigint, feed string, split string, file_name string, line string",
    # Daily loads of the two feeds, typed but not cleaned.
    "credit_txns": (
        "party_id string, mcc string, brand string, txn double, split string, txn_day date, "
        "received_at timestamp_ntz"
    ),
    "debit_txns": (
        "party_id string, brand string, txn double, split string, txn_day date, received_at timestamp_ntz"
    ),
    # Lines of the manually maintained allow list of brands to promote.
    "allow_list": "line_no bigint, line string",
    # Paper slip transactions and a draft of the next allow list, both with manually entered merchant names.
    "keyed_txns": "slip_id bigint, party_id string, brand string, txn double, split string",
    "draft_allow_list": "line_no bigint, line string",
    # Existing ID mappings.
    "party_map": "cust_id bigint, party_id string",
    "brand_map": "brand_id bigint, brand string",
    # The purchase matrix: at most one row per split, customer and brand.
    "interactions": "split string, cust_id bigint, brand_id bigint, txn double",
    # Latent factors of a saved model.
    "customer_factors": "cust_id bigint, features array<float>",
    "brand_factors": "brand_id bigint, features array<float>",
    # Published rankings; each customer's positions are contiguous and start at 0.
    "saved_rankings": "cust_id bigint, brand_id bigint, pos int",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the named table."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class Tables:
    """A directory of tables, each stored as a file or subdirectory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, folder)

    def location(self, name: str) -> HadoopPath:
        """Return the path of the named table."""
        return self.folder / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.location(name).path)
