"""Readers for exported or saved files: web probe results, saved page
sources, saved scanner responses, and the inventory over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.sources.tables import SCANNER_DOCS, SCHEMAS, WEB_PAGES, WEB_RESULTS, Inventory


def read_web_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Web probe results ``(url, response_code, phase)`` from Parquet, CSV
    (with a header) or JSON lines, always with the declared schema."""
    reader = spark.read.schema(WEB_RESULTS)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.format(fmt).load(path)


def read_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Saved page sources as ``(file_name, body)``, one row per file read
    whole; malformed bytes become U+FFFD.  A missing or empty directory gives an empty table, which leaves
    web fingerprints unchanged."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(directory)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath) or len(fs.listStatus(jpath)) == 0:
        return spark.createDataFrame([], WEB_PAGES)
    pages = spark.read.format("binaryFile").load(directory)
    return pages.select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
                        F.make_valid_utf8(F.col("content").cast("string")).alias("body"))


def read_scanner_docs(spark: SparkSession, path: str) -> DataFrame:
    """Saved scanner API responses stored as JSON lines with the keys the
    request carried: ``doc_type, scan_id, host_id, plugin_id, hostname`` and
    ``body`` (the response document as JSON text)."""
    return spark.read.schema(SCANNER_DOCS).json(path)


def read_inventory_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                        bounds: dict[str, tuple[int, int]], partitions: int = 64) -> Inventory:
    """The five inventory tables from a database, read in parallel.

    Tables with an ``id`` column are split into ``partitions`` ranges of
    ``id`` between the given bounds (rows outside them still arrive, in the
    first and last ranges); ``vulns_refs`` is split on ``vuln_id``.  Column
    names follow the inventory schemas.
    """
    def read(name: str, column: str) -> DataFrame:
        low, high = bounds.get(name, (0, 0))
        df = spark.read.jdbc(url, name, column=column, lowerBound=low,
                             upperBound=max(high, low + 1),
                             numPartitions=partitions, properties=properties)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])

    return Inventory(read("hosts", "id"), read("services", "id"), read("vulns", "id"),
                     read("refs", "id"), read("vulns_refs", "vuln_id"))
