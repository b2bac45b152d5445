"""CSV exports that round-trip exactly.

Values are written unchanged: leading and trailing blanks are kept, quotes
are doubled, an empty string is written as ``""`` and NULL as an empty
field, so a reader can tell them apart.  Multi-line values are quoted.
"""

from __future__ import annotations

import io
import os
import re
import shutil
from collections.abc import Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.sinks.snapshots import filesystem

_WRITE_OPTIONS = {
    "escape": '"', "quote": '"', "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
_EMPTY_SENTINEL = "\u0001"
_WHOLE_FILE = "part-00000.csv"
_ROWS_PER_RANGE = 10_000
_BYTES_PER_TASK = 64 << 20

Ranges = list[tuple[int, int]]


def write_csv(df: DataFrame, path: str, order: list[Column], single_file: bool = True) -> Ranges | None:
    """Write ``df`` sorted by ``order``.

    ``single_file=True`` produces one CSV file with one header line.  On a
    file system that all workers mount, many tasks write it together, each at
    its own place; the byte ranges of whole rows are returned for
    :func:`read_csv_export`.  Other storage cannot write inside a file: there
    one task sorts and writes everything, and its time grows with the table.
    ``single_file=False`` writes the same global order as numbered part files
    in parallel, each with a header line.
    """
    # materialise the sort keys: a computed key inside orderBy would be
    # re-evaluated by every comparison
    out = df
    if order:
        # the hash spreads rows with equal keys over tasks
        keys = [*order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
        keyed = df.select("*", *[c.alias(f"_sort{i}") for i, c in enumerate(keys)])
        out = keyed.orderBy(*[f"_sort{i}" for i in range(len(keys))]) \
            .drop(*[f"_sort{i}" for i in range(len(keys))])
    if single_file:
        if folder := _mounted(df.sparkSession, path):
            return _write_together(out, path, folder)
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(header=True, **_WRITE_OPTIONS).csv(path)
    return None


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as an ordinary file path, if it is one."""
    fs, jpath = filesystem(spark, path)
    return fs.makeQualified(jpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _tasks(spark: SparkSession, ranges: Ranges) -> int:
    size = sum(stop - start for start, stop in ranges)
    return min(len(ranges), max(spark.sparkContext.defaultParallelism, size // _BYTES_PER_TASK))


def _write_together(df: DataFrame, path: str, folder: str) -> Ranges:
    """Write ordered pieces in parallel, then copy each to its place in one file, in parallel too.

    Names with an underscore are hidden from readers until the file is whole.
    """
    if os.path.exists(folder):
        raise FileExistsError(folder)
    spark, pieces, target = df.sparkSession, Path(folder, "_pieces"), f"{folder}/_whole"
    spark.createDataFrame([], df.schema).coalesce(1).write \
        .options(header=True, **_WRITE_OPTIONS).csv(f"{path}/_pieces/header")
    df.write.options(header=False, maxRecordsPerFile=_ROWS_PER_RANGE, **_WRITE_OPTIONS).csv(f"{path}/_pieces/rows")
    files = [*pieces.glob("header/part-*"), *sorted(pieces.glob("rows/part-*"), key=_number)]
    files = [(str(f), size) for f in files if (size := f.stat().st_size)]
    ranges = list(pairwise(accumulate((size for _, size in files), initial=0)))
    open(target, "xb").close()

    def place(piece: tuple[str, int]) -> None:
        file, start = piece
        with open(file, "rb") as source, open(target, "r+b") as out:
            out.seek(start)
            shutil.copyfileobj(source, out, 1 << 20)

    places = [(file, start) for (file, _), (start, _) in zip(files, ranges)]
    spark.sparkContext.parallelize(places, _tasks(spark, ranges)).foreach(place)
    os.rename(target, f"{folder}/{_WHOLE_FILE}")
    shutil.rmtree(pieces)
    Path(folder, "_SUCCESS").touch()
    return ranges[1:]


def _number(file: Path) -> tuple[int, int]:
    """Task and file number in the name of a part file."""
    task, count = re.fullmatch(r"part-(\d+)-.*-c(\d+)\..*", file.name).groups()
    return int(task), int(count)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, ranges: Ranges | None = None) -> DataFrame:
    """Read an export written by :func:`write_csv`, restoring ``''`` versus
    NULL.

    One task reads a whole file, as line breaks inside values hide where rows
    begin.  With the ``ranges`` that :func:`write_csv` returned, each task
    reads one range of the file.
    """
    if ranges is not None:
        return _read_ranges(spark, f"{path}/{_WHOLE_FILE}", schema, ranges)
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("emptyValue", _EMPTY_SENTINEL)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .schema(schema).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == _EMPTY_SENTINEL, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _read_ranges(spark: SparkSession, file: str, schema: T.StructType, ranges: Ranges) -> DataFrame:
    if not ranges:
        return spark.createDataFrame([], schema)
    local = _mounted(spark, file)
    arrow = spark.createDataFrame([], schema).toArrow().schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                start, stop = ranges[i]
                with open(local, "rb") as f:
                    f.seek(start)
                    rows = f.read(stop - start)
                yield from arrow_csv.read_csv(
                    io.BytesIO(rows),
                    # a row must fit into one block
                    arrow_csv.ReadOptions(column_names=arrow.names, block_size=len(rows) + 1, use_threads=False),
                    arrow_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
                    arrow_csv.ConvertOptions(column_types=arrow, null_values=[""], strings_can_be_null=True,
                                             quoted_strings_can_be_null=False, check_utf8=False),
                ).to_batches()

    return spark.range(0, len(ranges), 1, _tasks(spark, ranges)).mapInArrow(read, schema)
