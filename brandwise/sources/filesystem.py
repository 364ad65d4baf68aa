"""File operations that DataFrame readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching a potentially huge list of names from the JVM one by one."""
    return len(df._jdf.inputFiles())


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self) -> Any:
        """The underlying JVM ``Path`` object."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        """The JVM ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> HadoopPath:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def children(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        ]

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory so it appears atomically at ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"another run has written {target.path}")

    def size_in_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically write ``value`` to a new JSON file, never overwriting an existing file."""
        temp_path = HadoopPath(self.spark, f"{self.path}.pending")
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_path.move_to(self)
