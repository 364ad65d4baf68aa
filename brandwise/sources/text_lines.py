"""Write text lines that round-trip without losing characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def starts_with_bom(line: Column) -> Column:
    """Check for a leading U+FEFF, which readers treat as a byte-order mark (BOM) at the start of a file."""
    return line.startswith(_BYTE_ORDER_MARK)


def append_lines(lines: DataFrame, path: str) -> None:
    """Append a single-column DataFrame as text files, prepending a BOM to any file whose data starts with U+FEFF."""
    line = col("line")
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    escaped = when(
        is_first_row & starts_with_bom(line), concat(lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    # observe() stops the optimizer from assigning IDs to a local relation's rows before they are partitioned.
    observed_df = lines.toDF("line").observe("lines", count("*"))
    observed_df.select(escaped).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).text(path)
