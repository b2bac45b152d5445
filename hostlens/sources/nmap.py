"""Nmap results.

Nmap XML files are read with Spark's XML source, one row per ``<host>``
element and an explicit nested schema (inference would turn a lone
``<port>`` into a struct instead of an array).  :func:`nmap_observations`
flattens host records into one row per recorded port.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.sources.tables import NMAP_RECORD


def read_nmap_xml(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read Nmap XML files into host records with ``file_name`` and
    ``file_time`` (the file's modification time, i.e. its arrival)."""
    df = (spark.read.format("xml").option("rowTag", "host")
          .option("ignoreSurroundingSpaces", False)
          .schema(NMAP_RECORD).load(paths))
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("file_time"),
                     *[F.col(c) for c in NMAP_RECORD.fieldNames()])


def first_address_any(records: DataFrame) -> DataFrame:
    """``(file_name, address)``: the first entry of every record's address
    list, whatever its type (a MAC can appear); repeats are kept."""
    return records.select("file_name", F.get(F.col("address"), 0)["_addr"].alias("address"))


def _first_of_type(addresses: Column, types: tuple[str, ...]) -> Column:
    return F.get(F.filter(addresses, lambda a: a["_addrtype"].isin(*types)), 0)["_addr"]


def _best_os(osmatch: Column) -> Column:
    ranked = F.transform(osmatch, lambda m, i: F.named_struct(
        F.lit("a"), m["_accuracy"], F.lit("p"), -i, F.lit("n"), m["_name"]))
    best = F.array_max(ranked)
    return F.when(F.coalesce(F.size(osmatch), F.lit(0)) > 0, best["n"]).otherwise(
        F.lit("Unknown"))


def nmap_observations(records: DataFrame, distinct_records: bool = True) -> DataFrame:
    """One observation row per ``(record, port entry)``.

    A record without ports gives one row whose port columns are NULL.
    ``address`` is the first IPv4/IPv6 entry, ``mac`` the first MAC entry,
    ``os_name`` the most accurate OS match (earliest on ties, ``Unknown``
    when there is none) and ``info`` the service product, version and extra
    info joined by single spaces ('' when all are absent).  Text is copied
    unchanged.
    """
    src = records.distinct() if distinct_records else records
    host = src.select(
        "file_name",
        F.timestamp_seconds(F.col("_endtime")).alias("scan_end"),
        _first_of_type(F.col("address"), ("ipv4", "ipv6")).alias("address"),
        _first_of_type(F.col("address"), ("mac",)).alias("mac"),
        F.get(F.col("hostnames.hostname"), 0)["_name"].alias("hostname"),
        _best_os(F.col("os.osmatch")).alias("os_name"),
        F.col("status._state").alias("host_state"),
        F.explode_outer(F.col("ports.port")).alias("p"))
    p = F.col("p")
    info = F.when(p.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", p["service"]["_product"], p["service"]["_version"],
                    p["service"]["_extrainfo"]))
    return host.select("file_name", "scan_end", "address", "mac", "hostname", "os_name",
                       "host_state", p["_portid"].alias("port"), p["_protocol"].alias("proto"),
                       p["state"]["_state"].alias("state"), p["service"]["_name"].alias("name"),
                       info.alias("info"))
