"""Write a streaming query to a versioned output with exactly-once semantics.

Spark replays the last micro-batch on restart. Each batch is published as one version tagged with its batch ID,
so a replayed batch is either skipped as already published or reapplied to the unmodified output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from brandwise.session import overridden
from brandwise.sources.outputs import PendingVersion, Output, Version

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Limit memory use: each executor hosts many small state stores, each with its own write buffers.
    f"{_STATE_STORE}.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame of ``changes`` and an ``apply`` callback that writes a micro-batch to the next version."""

    changes: DataFrame
    apply: Callable[[DataFrame, PendingVersion], object]

    def start(
        self,
        output: Output,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. "5 minutes") or, if unset, as availableNow.

        The checkpoint is stored under the output root because neither is usable without the other. State is kept
        off-heap in RocksDB unless the session configures a provider. The first run fixes the state partition count.
        """
        spark = output.spark
        settings = (
            {}
            if spark.conf.get(f"{_STATE_STORE}.providerClass", None)
            else dict(_ROCKSDB_SETTINGS)
        )
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.publish_batch(
                    batch_df, batch_id, output
                )
            )
            .option("checkpointLocation", (output.root / "checkpoint").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with overridden(spark, settings):
            return writer.start()

    def catch_up(self, output: Output, state_partitions: int | None = None) -> Version:
        """Process all data that has arrived since the last run, then stop and return the current output version."""
        self.start(output, state_partitions=state_partitions).awaitTermination()
        if output.latest() is None:
            self.publish_batch(
                output.spark.createDataFrame([], self.changes.schema), -1, output
            )
        return output.current()

    def publish_batch(self, batch_df: DataFrame, batch_id: int, output: Output) -> None:
        """Publish a micro-batch as the next output version, unless it is already published."""
        current = output.latest()
        if current and current.notes["batch"] > batch_id:
            raise RuntimeError(
                f"{output.root.path} is ahead of its checkpoint, which must have been lost or reset"
            )
        if current and current.notes["batch"] == batch_id:
            # Run a no-op write because state stores commit only when the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.publish(batch=batch_id) as pending_version:
            self.apply(batch_df, pending_version)


def running_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running aggregates per key, with ``first_seen`` true in the micro-batch where the key first appears.

    Unlike ``dropDuplicates``, this partially aggregates before the shuffle, so a hot key cannot overload a task.
    In a streaming query, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("first_seen")
    )
