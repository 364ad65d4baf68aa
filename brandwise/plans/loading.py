"""Load text feeds into typed tables, validate raw extracts and aggregate the typed feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from brandwise.config import SEPARATOR, FeedFiles
from brandwise.functions.numbers import total
from brandwise.operators.encoding import aggregate_by_pair
from brandwise.sources.feed_files import (
    RejectedLinesError,
    is_header,
    is_valid_record,
    is_rejected,
    parse_lines,
    read_lines,
)
from brandwise.sources.outputs import Output, Version


def load_feed(files: FeedFiles, feed: str, output: Output) -> Version:
    """Publish ``rows`` (split, party_id, brand, txn), noting how many lines were loaded, headers or rejected."""
    parsed = parse_lines(read_lines(output.spark.read, files, [feed]), files.separator)
    parsed = parsed.select("split", "party_id", "brand", "txn", "reason")
    with output.publish() as draft, draft.counting(
        parsed, **_line_count_metrics()
    ) as observed_rows:
        draft.write("rows", observed_rows.where(is_valid_record()).drop("reason"))
    return draft


def quarantine_lines(
    lines: DataFrame, output: Output, separator: str = SEPARATOR, strict: bool = False
) -> Version:
    """Publish ``refused``: each (feed, line, ...) row that cannot be loaded, with its rejection reason.

    In ``strict`` mode, any invalid non-header line fails the job. The quarantine is published first for inspection.
    """
    with output.publish() as draft, draft.counting(
        parse_lines(lines, separator), **_line_count_metrics()
    ) as observed_rows:
        draft.write(
            "refused",
            observed_rows.where(~is_valid_record()).select(*lines.columns, "reason"),
        )
    if strict and draft.notes["rejected"]:
        raise RejectedLinesError(
            f"{draft.notes['rejected']} lines cannot be loaded; see {draft.path('refused')}"
        )
    return draft


def merge_ratings(rows: DataFrame, output: Output) -> Version:
    """Publish ``totals`` (split, party_id, brand, txn) of typed feed rows, noting the number of ``skipped`` rows."""
    is_invalid = col("party_id").isNull()
    n_skipped = total(when(is_invalid, col("n_rows")))
    with output.publish() as draft, draft.counting(
        aggregate_by_pair(rows), skipped=n_skipped
    ) as totals:
        draft.write("totals", totals.where(~is_invalid).drop("n_rows"), ["split"])
    return draft


def _line_count_metrics() -> dict[str, Column]:
    """Return count expressions for loaded, header and rejected lines.

    Counting before filtering also prevents predicate pushdown, which would make Spark parse the lines twice.
    """
    conditions = {
        "loaded": is_valid_record(),
        "headers": is_header(),
        "rejected": is_rejected(),
    }
    return {name: count_if(condition) for name, condition in conditions.items()}
