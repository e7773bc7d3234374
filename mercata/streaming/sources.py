"""Reading a table as a stream, and batch-id-versioned tables for exactly-once sinks."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path


def _glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a file source accepts a single file or folder."""
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet`` (file or folder of files) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


class VersionedTable:
    """A table written once per micro-batch as ``<root>/v=<batch_id>``.

    Batch ``n`` reads the newest version below ``n`` and writes version ``n`` with
    overwrite. A batch that is replayed after a failure therefore reads the same input
    and rewrites the same version, so every batch is applied exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema

    def _path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"v={batch_id:012d}")

    def _versions(self) -> list[int]:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def before(self, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty if none)."""
        older = [v for v in self._versions() if v < batch_id]
        if not older:
            # the limit tells the planner that there are no rows, so it leaves out joins with them
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(self._path(older[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(batch_id))

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the whole table and return it; earlier versions stay on disk, unread."""
        self.write(df, time.time_ns())
        return self.latest()

    def latest(self) -> DataFrame:
        return self.before(2 ** 62)
