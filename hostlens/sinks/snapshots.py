"""Snapshot publication.

A snapshot is a folder of Parquet tables.  Tables are written first and a
``_PUBLISHED`` marker last, so a reader that only trusts marked snapshots
never sees a half-written one, and a job that dies mid-write leaves only an
unmarked folder.  Snapshots are never written over the one being read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_snapshot_path(root: str, label: str = "snapshot") -> str:
    """A unique, time-ordered folder name under ``root``."""
    return f"{root.rstrip('/')}/{label}-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, path: str, tables: dict[str, DataFrame],
            sort_within: dict[str, list[str]] | None = None) -> str:
    """Write every table under ``path`` and mark the snapshot published."""
    sort_within = sort_within or {}
    for name, df in tables.items():
        keys = sort_within.get(name)
        out = df.sortWithinPartitions(*keys) if keys else df
        out.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
    mark_published(spark, path)
    return path


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, for rows that several tables are built from."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_published(spark: SparkSession, path: str) -> None:
    fs, jpath = filesystem(spark, f"{path}/{MARKER}")
    fs.create(jpath, False).close()


def is_published(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, f"{path}/{MARKER}")
    return bool(fs.exists(jpath))


def latest_published(spark: SparkSession, root: str, label: str = "snapshot") -> str | None:
    """The newest published snapshot folder under ``root``, if any."""
    fs, jroot = filesystem(spark, root)
    if not fs.exists(jroot):
        return None
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(jroot)
                   if st.isDirectory() and str(st.getPath().getName()).startswith(label + "-"))
    for name in reversed(names):
        path = f"{root.rstrip('/')}/{name}"
        if is_published(spark, path):
            return path
    return None


def next_in_sequence(path: str | None, root: str, label: str = "snapshot") -> str:
    """The folder after the numbered snapshot ``path`` (the first one after none).

    Numbers belong to the snapshots, not to the stream that writes them, so a stream with a
    new checkpoint goes on where the last one stopped.
    """
    last = int(path.rstrip("/").rpartition("-")[2]) if path else -1
    return f"{root.rstrip('/')}/{label}-{last + 1:012d}"


def mark_batch(spark: SparkSession, path: str, batch: str) -> None:
    """Note in a snapshot which stream batch it has taken in."""
    fs, jpath = filesystem(spark, f"{path}/_BATCH-{batch}")
    fs.create(jpath, True).close()


def holds_batch(spark: SparkSession, path: str | None, batch: str) -> bool:
    if path is None:
        return False
    fs, jpath = filesystem(spark, f"{path}/_BATCH-{batch}")
    return bool(fs.exists(jpath))


def read_snapshot_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")
