"""Incremental upserts into a published table, with cost proportional to the changed rows rather than table size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from brandwise.operators.skew import restricted
from brandwise.sources.outputs import PendingVersion, Version


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that returns the latest row per key and is compacted after ``compact_after`` upserts."""

    name: str
    keys: tuple[str, ...]
    compact_after: int = 16

    def upsert(self, pending: PendingVersion, df: DataFrame) -> DataFrame:
        """Insert or replace rows and read them back. ``df`` must have at most one row per key."""
        versioned_df = df.withColumn("_version", lit(pending.number))
        if (
            pending.previous is None
            or len(pending.previous.folders(self.name)) < self.compact_after
        ):
            return pending.append(self.name, versioned_df).drop("_version")
        changes_df = pending.write(f"{self.name}_changes", versioned_df)
        pending.write(
            self.name,
            self._newest(pending.previous.read(self.name).unionByName(changes_df)),
        )
        return changes_df.drop("_version")

    def read(self, version: Version, only: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally filtered to rows matching ``only`` on a subset of the key columns.

        Filtering happens before the sort, and :func:`restricted` avoids shuffling unmatched rows where possible.
        """
        df = version.read(self.name)
        if only is not None:
            df = restricted(df, only)
        return (self._newest(df) if len(version.folders(self.name)) > 1 else df).drop(
            "_version"
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return df.withColumn("_age", row_num).where(col("_age") == 1).drop("_age")
