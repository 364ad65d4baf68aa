"""Truncate lineage by materializing intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, keeps query plans short, and gives the optimizer accurate size
statistics for choosing join strategies. The library only deletes directories that it created in the same run.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from brandwise.sources.filesystem import HadoopPath


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. A local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = HadoopPath(spark, tempfile.mkdtemp(prefix="brandwise-"))
        temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
        checkpoint_dir = temp_dir.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> HadoopPath:
    """Return a unique path under the checkpoint directory."""
    return (
        HadoopPath(spark, get_checkpoint_dir(spark))
        / f"brandwise-{label}-{uuid.uuid4().hex}"
    )


class ScratchTable:
    """A DataFrame materialized in its own temporary directory, which is deleted on ``drop`` or application exit.

    The row count and any additional ``metrics`` are observed during the write, avoiding a second scan.
    As a context manager, it returns the materialized DataFrame and drops the table on exit.
    """

    def __init__(self, rows: DataFrame, label: str, **metrics: Column) -> None:
        self._folder = new_scratch_path(rows.sparkSession, label)
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        rows.observe(
            observation, count("*").alias("count"), *metric_cols
        ).write.parquet(self._folder.path)
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)
        self.measured: dict[str, Any] = observation.get
        self.count: int = self.measured["count"]
        self.rows: DataFrame = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.drop()

    def drop(self) -> None:
        """Delete the table's files early. Call this only when nothing will read them again."""
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)
        self._folder.file_system.delete(self._folder.hadoop_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table so that downstream steps can reuse them without recomputation."""
    return ScratchTable(rows, label).rows
