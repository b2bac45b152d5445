"""Snapshots that share what did not change.

A parted snapshot splits its tables by a hash of their key.  A new snapshot holds files only for
the parts that changed; its manifest says which earlier snapshot holds each other part.  The
manifest is written after the files and before the snapshot is marked published, so readers
always see one whole state.  A snapshot may be retired once no later manifest names it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostlens.sinks.snapshots import filesystem

PARTS = 256
MANIFEST = "parts.json"


def part_of(key_hash: Column) -> Column:
    """The part of a 64-bit hash."""
    return F.pmod(key_hash, F.lit(PARTS)).cast("int")


def touched_parts(df: DataFrame) -> list[int]:
    """The parts that rows of ``df`` belong to, by its column ``part``; ``PARTS`` numbers at most."""
    return sorted(r["part"] for r in df.select("part").distinct().collect())


def manifest_of(spark: SparkSession, snapshot: str | None) -> dict:
    """For each table its schema, and the snapshot folder that holds each part."""
    return json.loads(spark.read.text(f"{snapshot}/{MANIFEST}").first()[0]) if snapshot else {}


def read_parts(spark: SparkSession, snapshot: str, table: str, parts: list[int] | None = None) -> DataFrame:
    """A table of a parted snapshot, or only some of its parts."""
    entry = manifest_of(spark, snapshot)[table]
    root = snapshot.rstrip("/").rpartition("/")[0]
    paths = [f"{root}/{folder}/{table}/part={part}" for part, folder in sorted(entry["parts"].items())
             if parts is None or int(part) in parts]
    schema = StructType.fromJson(entry["schema"])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(spark: SparkSession, previous: str | None, target: str, table: str, rows: DataFrame,
                touched: list[int]) -> None:
    """Write the ``touched`` parts of a table, given as ``rows`` with a column ``part``, to ``target``;
    all other parts stay where the ``previous`` snapshot has them."""
    # adaptive execution splits large parts over tasks and joins small ones
    rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{target}/{table}")
    fs, folder = filesystem(spark, f"{target}/{table}")
    written = {s.getPath().getName().partition("=")[2] for s in fs.listStatus(folder) if s.isDirectory()}
    kept = manifest_of(spark, previous).get(table, {"parts": {}})["parts"]
    parts = {k: v for k, v in kept.items() if int(k) not in touched} | dict.fromkeys(written, target.rstrip("/").rpartition("/")[2])
    _, path = filesystem(spark, f"{target}/{MANIFEST}")
    manifest = manifest_of(spark, target) if fs.exists(path) else {}
    manifest[table] = {"schema": rows.drop("part").schema.jsonValue(), "parts": parts}
    out = fs.create(path, True)
    out.write(json.dumps(manifest).encode())
    out.close()
