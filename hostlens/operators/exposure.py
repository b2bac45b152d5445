"""Exposure roll-ups and address histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import IPV4_PATTERN
from hostlens.operators.findings import Findings, critical_host_hits, insecure_protocol_hits
from hostlens.sources.nessus import host_tag


def subnet_of(address) -> F.Column:
    """The /24 network of an IPv4 address (``a.b.c.0/24``), else ``other``."""
    return F.when(address.rlike(IPV4_PATTERN),
                  F.concat(F.regexp_extract(address, r"^([0-9]+\.[0-9]+\.[0-9]+)\.", 1),
                           F.lit(".0/24"))).otherwise(F.lit("other"))


def subnet_exposure(f: Findings) -> DataFrame:
    """Per /24 network: distinct host addresses, open service rows, distinct
    (address, port) pairs exposing an insecure protocol, and distinct host
    addresses in a critical vulnerability group.

    Per-host facts (open-service count, critical flag) are aggregated by
    host id first and joined to the hosts once; insecure hits already carry
    their address, so they are rolled up without another join.
    """
    open_s = (f.services.filter(F.col("state") == "open").groupBy("host_id")
              .agg(F.count("*").alias("_open")).withColumnRenamed("host_id", "id"))
    crit = (critical_host_hits(f).select(F.col("host_id").alias("id")).distinct()
            .withColumn("_crit", F.lit(True)))
    per_host = (f.hosts.select("id", "address", subnet_of(F.col("address")).alias("subnet"))
                .join(open_s, "id", "left").join(crit, "id", "left"))
    base = per_host.groupBy("subnet").agg(
        F.countDistinct("address").alias("hosts"),
        F.coalesce(F.sum("_open"), F.lit(0)).alias("open_services"),
        F.countDistinct(F.when(F.col("_crit"), F.col("address"))).alias("critical_hosts"))
    ins = (insecure_protocol_hits(f).select("address", "port").distinct()
           .groupBy(subnet_of(F.col("address")).alias("subnet"))
           .agg(F.count("*").alias("insecure_services")))
    out = base.join(ins, "subnet", "left")
    cols = ["hosts", "open_services", "insecure_services", "critical_hosts"]
    return out.select("subnet", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in cols])


def address_timeline(nmap_records: DataFrame, nessus_records: DataFrame) -> DataFrame:
    """Per scanned address: first and last scan time over Nmap and Nessus
    records, the number of distinct Nmap and Nessus files that saw it, and
    the host state of its newest Nmap record."""
    addr = F.get(F.filter(F.col("address"), lambda a: a["_addrtype"].isin("ipv4", "ipv6")),
                 0)["_addr"]
    t = F.timestamp_seconds(F.col("_endtime"))
    nmap = nmap_records.select(addr.alias("address"), t.alias("t"), "file_name",
                               F.col("status._state").alias("state"))
    end = host_tag(F.col("HostProperties.tag"), "HOST_END")
    nessus = nessus_records.select(
        F.coalesce(host_tag(F.col("HostProperties.tag"), "host-ip"), F.col("_name"))
        .alias("address"),
        F.when(end.rlike("^[0-9]+$"), F.timestamp_seconds(end.try_cast("long"))).alias("t"),
        "file_name")
    obs = (nmap.select("address", "t", F.col("file_name").alias("nmap_file"),
                       F.lit(None).cast("string").alias("nessus_file"),
                       F.struct("t", "file_name", "state").alias("newest"))
           .unionByName(nessus.select("address", "t",
                                      F.lit(None).cast("string").alias("nmap_file"),
                                      F.col("file_name").alias("nessus_file"),
                                      F.lit(None).cast("struct<t:timestamp,file_name:string,"
                                                       "state:string>").alias("newest"))))
    g = obs.filter(F.col("address").isNotNull()).groupBy("address").agg(
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"),
        F.countDistinct("nmap_file").alias("nmap_files"),
        F.countDistinct("nessus_file").alias("nessus_files"),
        F.max("newest").alias("newest"))
    return g.select("address", "first_seen", "last_seen",
                    F.col("nmap_files").cast("long"), F.col("nessus_files").cast("long"),
                    F.col("newest.state").alias("last_state"))
