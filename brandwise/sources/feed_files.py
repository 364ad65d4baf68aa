"""Read, parse and write the raw credit and debit card feed files.

The feeds have no quoting, escaping or null marker, and a header can appear anywhere in a debit file.
Lines are therefore read as text and split on the separator: the CSV reader would strip quotes, convert empty
names to nulls and treat the first line of each file as its header.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation
from pyspark.sql.functions import col, count_if, get, lit, trim, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from brandwise.config import CREDIT, DEBIT, FEEDS, SEPARATOR, SPLITS, FeedFiles
from brandwise.functions.parsing import parse_decimal, split_fields
from brandwise.sources.filesystem import HadoopPath
from brandwise.sources.text_lines import append_lines, starts_with_bom

_PARTY_ID, _MCC, _BRAND = (
    StructField(name, StringType(), False) for name in ("party_id", "mcc", "brand")
)
_TXN = StructField("txn", DoubleType(), False)
# Schema of the leading fields in each feed. Extra trailing fields are ignored.
LINE_SCHEMAS = {
    CREDIT: StructType([_PARTY_ID, _MCC, _BRAND, _TXN]),
    DEBIT: StructType([_PARTY_ID, _BRAND, _TXN]),
}

# Reason codes for lines that are not loaded, in order of precedence.
BLANK = "blank"
HEADER = "header"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TXN = "bad_txn"


class RejectedLinesError(ValueError):
    """Raised when a strict load finds lines that are neither valid records nor headers."""


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    files: FeedFiles,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Read the given feeds as (feed, split, file_name, line) rows using ``spark.read`` or ``spark.readStream``."""
    feed_dfs = [
        reader.schema("value string")
        .text(path)
        .select(
            lit(feed).alias("feed"),
            lit(split).alias("split"),
            "_metadata.file_name",
            col("value").alias("line"),
        )
        for feed, split, path in files.inputs()
        if feed in feeds
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


def parse_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add party_id, brand and txn to (feed, line) rows, and the ``reason`` for a line that cannot be loaded."""
    max_fields = max(map(len, LINE_SCHEMAS.values()))
    tokenized = lines.withColumn(
        "_fields", split_fields(col("line"), separator, max_fields + 1)
    )
    parsed = tokenized.withColumns(
        {
            "party_id": _extract_field("party_id"),
            "brand": _extract_field("brand"),
            "txn": parse_decimal(_extract_field("txn")),
        }
    )
    reason = (
        when(trim("line") == "", BLANK)
        .when((col("feed") == DEBIT) & (col("party_id") == "party_id"), HEADER)
        .when(_extract_field("txn").isNull(), TOO_FEW_FIELDS)
        .when(col("txn").isNull(), BAD_TXN)
    )
    return parsed.withColumn("reason", reason).drop("_fields")


def is_valid_record() -> Column:
    """Return a predicate matching parsed lines that are valid purchase records."""
    return col("reason").isNull()


def is_header() -> Column:
    """Return a predicate matching parsed lines that are debit file headers."""
    return col("reason").eqNullSafe(HEADER)


def is_rejected() -> Column:
    """Return a predicate matching lines that need review because they are neither valid records nor headers."""
    return ~is_valid_record() & ~is_header()


def write_feed_files(lines: DataFrame, output_dir: HadoopPath) -> FeedFiles:
    """Write an extract of (feed, split, line) rows as text files in a new directory, partitioned by feed and split."""
    has_bom = starts_with_bom(col("line"))
    observation = Observation()
    observed = lines.select("feed", "split", "line").observe(
        observation, count_if(has_bom).alias("marked")
    )
    observed.where(~has_bom).write.partitionBy("feed", "split").text(output_dir.path)
    paths = {}
    for feed, split in product(FEEDS, SPLITS):
        path = paths[f"{feed}_{split}"] = (
            (output_dir / f"feed={feed}" / f"split={split}").make_folder().path
        )
        if observation.get["marked"]:
            bom_lines = lines.where(
                has_bom & (col("feed") == feed) & (col("split") == split)
            )
            append_lines(bom_lines.select("line"), path)
    return FeedFiles(**paths)


def _extract_field(name: str) -> Column:
    """Extract a raw field by its position in the feed's schema. The result is null if the line has too few fields."""
    credit_index, debit_index = (
        LINE_SCHEMAS[feed].names.index(name) for feed in (CREDIT, DEBIT)
    )
    return get(
        "_fields", when(col("feed") == CREDIT, credit_index).otherwise(debit_index)
    )
