"""Versioned outputs with atomic commits.

Each job run writes plain Parquet to a new directory, e.g. ``<output>/v000007/``, and commits it by writing a manifest
last. The latest directory with a manifest is the current version. A rerun therefore replaces the previous result
atomically, a failed run has no visible effect, readers of the previous version are unaffected, and no job needs
to delete anything. Each output supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from brandwise.session import overridden
from brandwise.sources.filesystem import HadoopPath
from brandwise.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
# File open overhead dominates small writes, so avoid coalescing small partitions that each write many files.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class Version:
    """A committed snapshot of an output: its tables and the run metadata (counts, parameters) in ``notes``."""

    def __init__(
        self,
        root: HadoopPath,
        number: int,
        notes: dict[str, Any],
        tables: dict[str, dict],
    ) -> None:
        self.spark = root.spark
        self.root = root
        self.number = number
        self.folder = root / _version_folder_name(number)
        self.notes = notes
        self.tables = tables

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this version's directory."""
        return (self.folder / name).path

    def folders(self, name: str) -> list[str]:
        """Return all data directories of a table, including those inherited from earlier versions."""
        return [(self.root / folder).path for folder in self.tables[name]["folders"]]

    def read(self, name: str) -> DataFrame:
        """Read a full table using the schema it was written with."""
        return self._read(name, self.folders(name))

    def read_added(self, name: str) -> DataFrame:
        """Read only the rows that this version appended to a table."""
        return self._read(name, [self.path(name)])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        df = self.spark.read.schema(schema).parquet(*folders)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _relative(self, name: str) -> str:
        return f"{_version_folder_name(self.number)}/{name}"


class PendingVersion(Version):
    """An uncommitted version, invisible to readers until the ``publish`` block exits."""

    def __init__(
        self,
        root: HadoopPath,
        number: int,
        notes: dict[str, Any],
        previous: Version | None,
    ) -> None:
        super().__init__(root, number, notes, {})
        self.previous = previous

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> DataFrame:
        """Write a full table and read it back. ``metrics`` are aggregates to record in ``notes``."""
        with self.counting(df, **metrics) as observed_df:
            observed_df.write.partitionBy(*partition_by).parquet(self.path(name))
        self.tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [self._relative(name)],
        }
        return self.read(name)

    def write_by(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """:meth:`write` a table partitioned by a high-cardinality key: one file per value, more for skewed values."""
        with overridden(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            return self.write(name, df.hint("rebalance", key), [key])

    def append(self, name: str, df: DataFrame, **metrics: Column) -> DataFrame:
        """Append rows to the previous version's table and read back the appended rows."""
        appended_df = self.write(name, df, **metrics)
        self.tables[name]["folders"][:0] = self._earlier_folders(name)
        return appended_df

    def replace_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> None:
        """Overwrite the partitions present in ``df`` and inherit the rest from the previous version."""
        with overridden(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            partitioned_df = df.withColumn("part", partition_expr).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(self.path(name))
        new_partitions = {
            part for part in (self.folder / name).children() if part.startswith("part=")
        }
        folders = [
            folder
            for folder in self._earlier_folders(name)
            if folder.rpartition("/")[2] not in new_partitions
        ]
        folders += [self._relative(f"{name}/{part}") for part in sorted(new_partitions)]
        self.tables[name] = {"schema": df.schema.jsonValue(), "folders": folders}

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable report as a single CSV file. Downstream jobs read the Parquet table instead."""
        df.repartition(1).write.option("maxRecordsPerFile", 0).csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    @contextmanager
    def counting(self, df: DataFrame, **metrics: Column) -> Iterator[DataFrame]:
        """Record observed ``metrics`` in ``notes``. The block must write the yielded DataFrame once."""
        if not metrics:
            yield df
            return
        observation = Observation()
        yield df.observe(
            observation, *[metric.alias(label) for label, metric in metrics.items()]
        )
        self.notes.update(observation.get)

    def _earlier_folders(self, name: str) -> list[str]:
        if self.previous is None or name not in self.previous.tables:
            return []
        return self.previous.tables[name]["folders"]


class Output:
    """A named output and its version history.

    Jobs that publish repeatedly can set ``keep_versions`` to retain only the latest N versions and any versions they
    reference. Retention applies only to versions published by this instance, never to those of other runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ) -> None:
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("at least one version must be kept")
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._last_seen: int | None = None
        self._keep_versions = keep_versions
        self._own_versions: list[Version] = []

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(
            filter(None, map(self.version, range(self._last_number(), 0, -1))), None
        )

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished run has written {self.root.path}")
        return version

    def version(self, number: int) -> Version | None:
        """Return the given version, or ``None`` if it has not been committed."""
        manifest = self.root / _version_folder_name(number) / _MANIFEST
        return (
            Version(self.root, number, **manifest.read_json())
            if manifest.exists()
            else None
        )

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[PendingVersion]:
        """Yield the next version for writing, and commit it only if the block exits without an error."""
        pending = PendingVersion(
            self.root, self._last_number() + 1, notes, self.latest()
        )
        yield pending
        (pending.folder / _MANIFEST).create_json(
            {"notes": pending.notes, "tables": pending.tables}
        )
        log.info(
            "published %s, version %d: %s",
            self.root.path,
            pending.number,
            pending.notes,
        )
        if self._keep_versions:
            self._own_versions.append(pending)
            self._prune()

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a version containing only this table, and read the table back."""
        with self.publish() as pending:
            return pending.write(name, df, partition_by)

    def _prune(self) -> None:
        retained = self._own_versions[-self._keep_versions :]
        referenced_folders = {
            _version_folder_name(version.number) for version in retained
        }
        for table in (
            table for version in retained for table in version.tables.values()
        ):
            referenced_folders.update(
                folder.partition("/")[0] for folder in table["folders"]
            )
        for version in [
            v
            for v in self._own_versions
            if _version_folder_name(v.number) not in referenced_folders
        ]:
            version.folder.file_system.delete(version.folder.hadoop_path, True)
            self._own_versions.remove(version)

    def _last_number(self) -> int:
        """Return the highest allocated version number. Versions are listed only once, as streams create thousands."""
        if self._last_seen is None:
            numbers = [
                int(name[1:])
                for name in self.root.children()
                if re.fullmatch(r"v\d+", name)
            ]
            self._last_seen = max(numbers, default=0)
        while (self.root / _version_folder_name(self._last_seen + 1)).exists():
            self._last_seen += 1
        return self._last_seen


class Workspace:
    """The root directory for all outputs of one recommender."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, path)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty workspace under the shared checkpoint directory. The workspace is deleted on exit."""
        folder = new_scratch_path(spark, label).make_folder()
        folder.file_system.deleteOnExit(folder.hadoop_path)
        return cls(spark, folder.path)

    def output(self, name: str, keep_versions: int | None = None) -> Output:
        """Return the named output, whether or not anything has been published to it."""
        return Output(self.spark, (self.root / name).path, keep_versions)

    def published(self) -> dict[str, Version]:
        """Return the current version of each published output, keyed by name."""
        versions = {
            name: self.output(name).latest() for name in sorted(self.root.children())
        }
        return {name: version for name, version in versions.items() if version}


def _version_folder_name(number: int) -> str:
    return f"v{number:06d}"
