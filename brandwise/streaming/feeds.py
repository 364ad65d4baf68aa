"""Jobs that ingest and aggregate the live feeds. ``rows`` is a stream of valid, typed feed records.

No job uses a watermark: data can arrive months late, and late records must never be dropped.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    get,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from brandwise.config import SEPARATOR
from brandwise.functions.numbers import total
from brandwise.operators.ordering import top_n_per_group
from brandwise.session import run_concurrently
from brandwise.sources.feed_files import (
    is_header,
    is_valid_record,
    is_rejected,
    parse_lines,
)
from brandwise.sources.outputs import PendingVersion, Version
from brandwise.sources.scratch import ScratchTable
from brandwise.streaming.keyed_table import KeyedTable
from brandwise.streaming.runner import StreamJob, running_aggregates

PAIR_TOTALS = KeyedTable("pair_totals", ("party_id", "brand"))
WEEKLY_VOLUMES = KeyedTable("weekly_volumes", ("week_start", "brand"))
PARTY_PROGRESS = KeyedTable("party_progress", ("party_id",))

_FILE_KEY_COLUMNS = ("feed", "split", "file_name")


def ingest_lines(lines: DataFrame, separator: str = SEPARATOR) -> StreamJob:
    """Ingest a stream of (feed, split, file_name, line) into typed ``rows``, ``quarantine`` and ``ledger_entries``.

    The three tables are committed atomically, so the ledger always reconciles with the other two.
    """

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        file_stats = batch_df.groupBy(*_FILE_KEY_COLUMNS).agg(
            count_if(is_valid_record()).alias("n_loaded"),
            count_if(is_header()).alias("n_headers"),
            count_if(is_rejected()).alias("n_rejected"),
            total(when(is_valid_record(), col("txn"))).alias("txn"),
        )
        batch_df.persist()
        try:
            pending.append(
                "rows",
                batch_df.where(is_valid_record()).select(
                    *_FILE_KEY_COLUMNS, "party_id", "brand", "txn"
                ),
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    pending.append,
                    "quarantine",
                    batch_df.where(is_rejected()).select(
                        *_FILE_KEY_COLUMNS, "reason", "line"
                    ),
                ),
                partial(pending.append, "ledger_entries", file_stats),
            )
        finally:
            batch_df.unpersist()

    return StreamJob(parse_lines(lines, separator), process_batch)


def summarize_ingested_files(version: Version) -> DataFrame:
    """Return the loaded, header and rejected line counts and the loaded volume for each ingested file."""
    entries = version.read("ledger_entries")
    return entries.groupBy(*_FILE_KEY_COLUMNS).agg(
        *[
            F.sum(name).alias(name)
            for name in entries.columns
            if name not in _FILE_KEY_COLUMNS
        ]
    )


def pair_totals(rows: DataFrame) -> StreamJob:
    """Maintain :data:`PAIR_TOTALS`: the running txn total, row count and last purchase date per party and brand."""
    totals = rows.groupBy(*PAIR_TOTALS.keys).agg(
        F.sum("txn").alias("txn"),
        count("*").alias("n_rows"),
        F.max("txn_day").alias("last_day"),
    )
    return StreamJob(
        totals, lambda batch_df, pending: PAIR_TOTALS.upsert(pending, batch_df)
    )


def weekly_volumes(rows: DataFrame, grace_days: int = 7) -> StreamJob:
    """Maintain :data:`WEEKLY_VOLUMES` per purchase week (from Monday) and brand, counting late records separately."""
    is_late = datediff(col("received_at").cast("date"), "txn_day") > grace_days
    volumes = (
        rows.where(col("txn_day").isNotNull())
        .groupBy(trunc("txn_day", "week").alias("week_start"), "brand")
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            total(when(~is_late, col("txn"))).alias("on_time_txn"),
            count_if(is_late).alias("late_rows"),
            total(when(is_late, col("txn"))).alias("late_txn"),
        )
    )
    return StreamJob(
        volumes, lambda batch_df, pending: WEEKLY_VOLUMES.upsert(pending, batch_df)
    )


def deduplicate_resent_rows(rows: DataFrame) -> StreamJob:
    """Deduplicate on all columns except received_at, appending each first occurrence to the ``rows`` table."""
    dedup_keys = [name for name in rows.columns if name != "received_at"]
    return StreamJob(
        running_aggregates(rows, dedup_keys),
        lambda batch_df, pending: pending.append(
            "rows", batch_df.where("first_seen").select(*dedup_keys)
        ),
    )


def customer_qualification(rows: DataFrame, threshold: int) -> StreamJob:
    """Maintain :data:`PARTY_PROGRESS`: each party's distinct brand count and the date it exceeded the threshold.

    State is keyed by party and brand, so a pooled card with a very large number of brands does not cause skew.
    Each party's row stores only its brand count and its ``threshold + 1`` earliest brands.
    """

    def process_batch(batch_df: DataFrame, pending: PendingVersion) -> None:
        with ScratchTable(batch_df, "arrivals") as arrivals, ExitStack() as stack:
            new_brand_counts = arrivals.groupBy("party_id").agg(
                count_if("first_seen").alias("n_brands")
            )
            if pending.previous:
                # Materialize the parties, since a large lookup in the stored table scans them several times.
                new_brand_counts = stack.enter_context(
                    ScratchTable(new_brand_counts, "parties")
                )
                stored_progress = PARTY_PROGRESS.read(
                    pending.previous, only=new_brand_counts.select("party_id")
                )
                progress = _merge_progress(
                    _compute_batch_progress(arrivals, new_brand_counts, threshold + 1),
                    stored_progress,
                    threshold + 1,
                )
            else:
                progress = _compute_batch_progress(
                    arrivals, new_brand_counts, threshold + 1
                )
            qualified_on = get("earliest", threshold)["arrived_at"].cast("date")
            PARTY_PROGRESS.upsert(
                pending, progress.withColumn("qualified_on", qualified_on)
            )

    return StreamJob(
        running_aggregates(
            rows, ["party_id", "brand"], F.min("received_at").alias("arrived_at")
        ),
        process_batch,
    )


def get_qualified_parties(version: Version) -> DataFrame:
    """Return (party_id, n_brands, qualified_on) for parties that have exceeded the threshold."""
    return (
        PARTY_PROGRESS.read(version)
        .where(col("qualified_on").isNotNull())
        .drop("earliest")
    )


def _compute_batch_progress(
    arrivals: DataFrame, new_brand_counts: DataFrame, limit: int
) -> DataFrame:
    """Return (party_id, n_brands, earliest) for one batch: the new brand count and the first ``limit`` arrivals."""
    earliest_arrivals = (
        top_n_per_group(arrivals, ["party_id"], ["arrived_at", "brand"], limit)
        .groupBy("party_id")
        .agg(sort_array(collect_list(struct("arrived_at", "brand"))).alias("earliest"))
    )
    return new_brand_counts.join(earliest_arrivals, "party_id")


def _merge_progress(
    batch_progress: DataFrame, stored_progress: DataFrame, limit: int
) -> DataFrame:
    """Merge batch progress with stored progress, keeping the earliest arrival for each brand."""
    previous_df = stored_progress.select(
        "party_id", col("n_brands").alias("n_before"), col("earliest").alias("before")
    )
    merged_df = batch_progress.join(previous_df, "party_id", "left").select(
        "party_id",
        (col("n_brands") + coalesce("n_before", lit(0))).alias("n_brands"),
        sort_array(coalesce(concat("earliest", "before"), "earliest")).alias(
            "earliest"
        ),
    )
    first_arrivals = F.filter(
        "earliest",
        lambda arrival, i: array_position("earliest.brand", arrival["brand"]) == i + 1,
    )
    return merged_df.withColumn("earliest", F.slice(first_arrivals, 1, limit))
