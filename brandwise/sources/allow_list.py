"""Read and write the allow-list, a manually maintained text file of brands to promote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from brandwise.config import SEPARATOR, AllowListFile
from brandwise.functions.parsing import split_fields
from brandwise.sources.filesystem import HadoopPath


def parse_allow_list(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Extract the second field as ``brand``, skipping lines without one. Whitespace and duplicates are preserved."""
    brands = lines.select(
        get(split_fields(col("line"), separator, 3), 1).alias("brand")
    )
    return brands.where(col("brand").isNotNull())


def read_allow_list(spark: SparkSession, file: AllowListFile) -> DataFrame:
    """Read an allow-list file and parse it with :func:`parse_allow_list`."""
    return parse_allow_list(spark.read.text(file.path).toDF("line"), file.separator)


def write_allow_list(lines: DataFrame, output_dir: HadoopPath) -> AllowListFile:
    """Write stored allow-list lines as text files in a new directory."""
    lines.select("line").write.text(output_dir.path)
    return AllowListFile(output_dir.path)
