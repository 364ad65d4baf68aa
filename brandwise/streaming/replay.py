"""Backfill a streaming job from archived feeds.

A stream cannot stop partway through a file, and archive files are unordered. The archive is therefore first staged
as batches partitioned by arrival period, regardless of its layout. Batches move to the landing directory one at a
time, and the job catches up and stops after each. Rerun an interrupted backfill to resume it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, url_decode, url_encode

from brandwise.functions.numbers import hash_bucket, floor_div
from brandwise.operators.skew import get_task_size_settings
from brandwise.session import TASK_BYTES, run_concurrently, overridden
from brandwise.sources.filesystem import HadoopPath
from brandwise.sources.outputs import PendingVersion, Output, Version
from brandwise.sources.tables import SCHEMAS, Tables
from brandwise.streaming.runner import StreamJob

_ARCHIVE_BYTES_PER_BATCH = 256 << 30
_MIN_ARCHIVE_BYTES_PER_CORE = 1 << 19
_STATE_PARTITIONS_PER_CORE = 16


def replay_feeds(
    archive: Tables,
    table_names: Sequence[str],
    job_factory: Callable[..., StreamJob],
    output: Output,
    batches: int = 3,
) -> Version:
    """Replay typed tables through a job built from one stream per table, and return its output.

    Uses at least ``batches`` arrival periods, and more if the average period would exceed 256 GiB of archive data.
    """
    spark = archive.spark
    archive_bytes = sum(archive.location(name).size_in_bytes() for name in table_names)
    batches, state_partitions = max(
        batches, math.ceil(archive_bytes / _ARCHIVE_BYTES_PER_BATCH)
    ), _choose_state_partition_count(spark, archive_bytes)

    def write_batches(pending: PendingVersion) -> None:
        period = _arrival_period(archive, table_names, batches)
        tables = {
            name: archive[name].withColumn("period", period) for name in table_names
        }
        with overridden(spark, get_task_size_settings(spark, archive_bytes)):
            run_concurrently(
                spark,
                *[
                    partial(pending.write, name, df, ["period"])
                    for name, df in tables.items()
                ],
            )

    def read_stream(name: str) -> DataFrame:
        folder = (landing_dir / name).make_folder()
        return (
            spark.readStream.schema(SCHEMAS[name])
            .option("recursiveFileLookup", True)
            .parquet(folder.path)
        )

    staging_dir = _stage_batches_once(output, write_batches)
    landing_dir = output.root / "landing"
    job = job_factory(*map(read_stream, table_names))
    for batch_id in range(batches):
        for name in table_names:
            _move_staged_batch(
                staging_dir / name / f"period={batch_id}",
                landing_dir / name / str(batch_id),
            )
        with overridden(spark, get_task_size_settings(spark, archive_bytes // batches)):
            job.catch_up(output, state_partitions)
    return output.current()


def replay_extract(
    lines: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    output: Output,
    batches: int = 3,
) -> Version:
    """Replay a raw extract of (feed, split, file_name, line) rows through a job as a stream of text files.

    Each source file becomes a directory of part files, so no single task has to write a large file.
    """
    partition_cols = ["instalment", "feed", "split", "file_name"]

    def write_batches(pending: PendingVersion) -> None:
        partition_exprs = {
            "instalment": hash_bucket(batches, "file_name"),
            "file_name": url_encode("file_name"),
        }
        lines.withColumns(partition_exprs).select(
            *partition_cols, "line"
        ).write.partitionBy(*partition_cols).text(pending.path("lines"))

    staging_dir = _stage_batches_once(output, write_batches)
    landing_dir = (output.root / "landing").make_folder()
    reader = lines.sparkSession.readStream.schema(
        ", ".join(f"{name} string" for name in ["value", *partition_cols])
    )
    # An empty file_name partition value is read back as null.
    file_name = coalesce(url_decode("file_name"), lit("")).alias("file_name")
    for batch_id in range(batches):
        _move_staged_batch(
            staging_dir / "lines" / f"instalment={batch_id}",
            landing_dir / f"instalment={batch_id}",
        )
        stream_df = reader.text(landing_dir.path).select(
            "feed", "split", file_name, col("value").alias("line")
        )
        job_factory(stream_df).catch_up(output)
    return output.current()


def _stage_batches_once(
    output: Output, write_batches: Callable[[PendingVersion], None]
) -> HadoopPath:
    """Stage an output's batches unless they are already committed, and return the staging directory."""
    staging_output = Output(output.spark, (output.root / "instalments").path)
    if staging_output.latest() is None:
        with staging_output.publish() as pending:
            write_batches(pending)
    return staging_output.current().folder


def _move_staged_batch(source: HadoopPath, target: HadoopPath) -> None:
    if source.exists():
        source.move_to(target)


def _arrival_period(
    archive: Tables, table_names: Sequence[str], n_periods: int
) -> Column:
    """Bucket rows by arrival date into ``n_periods`` equal-length periods, numbered from 0."""
    arrivals = reduce(
        DataFrame.union, [archive[name].select("received_at") for name in table_names]
    )
    day = unix_date(col("received_at").cast("date"))
    first_day, last_day = (
        value or 0 for value in arrivals.agg(F.min(day), F.max(day)).first()
    )
    return floor_div(day - first_day, math.ceil((last_day - first_day + 1) / n_periods))


def _choose_state_partition_count(spark: SparkSession, archive_bytes: int) -> int:
    """Derive the state partition count from the archive size, since state cannot be repartitioned at runtime.

    Each partition keeps a state store open, so the count is capped per core unless the session is configured for more.
    """
    cores = spark.sparkContext.defaultParallelism
    active_cores = min(cores, math.ceil(archive_bytes / _MIN_ARCHIVE_BYTES_PER_CORE))
    target_partitions = max(
        2, active_cores, math.ceil(archive_bytes / TASK_BYTES.of(spark))
    )
    return min(
        target_partitions,
        max(
            _STATE_PARTITIONS_PER_CORE * cores,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
