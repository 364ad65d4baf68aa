"""Save and load factor models, one directory per model.

Models are published like any other output: two factor tables, with the rank and training parameters stored in
``notes``. The directory layout of MLlib's ``MatrixFactorizationModel`` can also be read and written.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, size, when

from brandwise.model import FactorModel
from brandwise.session import run_concurrently
from brandwise.sources.outputs import Output, Version

# Format identifiers and schemas for the metadata and factor tables of a saved MLlib model.
_MLLIB_CLASS = "org.apache.spark.mllib.recommendation.MatrixFactorizationModel"
_MLLIB_VERSION = "1.0"
_MLLIB_METADATA = "class string, version string, rank int"
_MLLIB_VECTORS = "id int, features array<double>"


def save_model(model: FactorModel, output: Output, **notes: Any) -> Version:
    """Publish the model, superseding any previous version. Fails without publishing if a vector has the wrong length."""
    with output.publish(**notes, rank=model.rank) as version:
        run_concurrently(
            output.spark,
            partial(
                version.write,
                "customers",
                _validate_vector_lengths(model.customers, model.rank),
            ),
            partial(
                version.write,
                "brands",
                _validate_vector_lengths(model.brands, model.rank),
            ),
        )
    return version


def load_model(version: Version) -> FactorModel:
    """Load a model from a saved version. Reading a vector whose length differs from the saved rank fails the job."""
    rank = version.notes["rank"]
    return FactorModel(
        _validate_vector_lengths(version.read("customers"), rank),
        _validate_vector_lengths(version.read("brands"), rank),
        rank,
    )


def read_mllib_model(spark: SparkSession, path: str) -> FactorModel:
    """Read a model from a directory written by ``MatrixFactorizationModel.save``."""
    metadata = spark.read.schema(_MLLIB_METADATA).json(f"{path}/metadata").first()
    if metadata is None or metadata[:2] != (_MLLIB_CLASS, _MLLIB_VERSION):
        raise ValueError(
            f"{path} holds no MLlib factor model: its metadata is {metadata}"
        )

    def read_factors(subdir: str, id_col: str) -> DataFrame:
        factors = spark.read.schema(_MLLIB_VECTORS).parquet(f"{path}/data/{subdir}")
        return _validate_vector_lengths(
            factors.select(col("id").cast("bigint").alias(id_col), "features"),
            metadata.rank,
        )

    return FactorModel(
        read_factors("user", "cust_id"),
        read_factors("product", "brand_id"),
        metadata.rank,
    )


def write_mllib_model(model: FactorModel, path: str) -> None:
    """Write the model to a new directory readable by ``MatrixFactorizationModel.load``. Fails if an ID exceeds 32 bits."""
    for subdir, id_col, factors in (
        ("user", "cust_id", model.customers),
        ("product", "brand_id", model.brands),
    ):
        error_message = format_string(
            f"{id_col} %s does not fit the 32 bits that MLlib has for an id", id_col
        )
        int32_id = coalesce(
            col(id_col).try_cast("int"), raise_error(error_message)
        ).alias("id")
        factors.select(int32_id, col("features").cast("array<double>")).write.parquet(
            f"{path}/data/{subdir}"
        )
    metadata = model.brands.sparkSession.createDataFrame(
        [(_MLLIB_CLASS, _MLLIB_VERSION, model.rank)], _MLLIB_METADATA
    )
    metadata.coalesce(1).write.json(f"{path}/metadata")


def _validate_vector_lengths(factors: DataFrame, rank: int) -> DataFrame:
    error_message = format_string(
        f"a vector has %s elements, but the model's rank is {rank}", size("features")
    )
    features = when(size("features") == rank, col("features")).otherwise(
        raise_error(error_message)
    )
    return factors.withColumn("features", features)
