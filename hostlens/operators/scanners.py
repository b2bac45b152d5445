"""What Nmap and Nessus records say together: which device had a finding, and what one of
the scanners missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.remediation import address_scans
from hostlens.sources.nessus import record_address, record_end


def device_findings(scan_obs: DataFrame, items: DataFrame) -> DataFrame:
    """Per device and plugin: severity, number of addresses, first and last report, and where
    the device is now.

    A device is a MAC.  Nmap observations show which MAC held an address and since when; a
    Nessus item belongs to the MAC seen last on its address when the scan ended (the smallest
    of several seen at once), or to none.  Items without a plugin or a time are left out.
    """
    seen = scan_obs.where(F.col("address").isNotNull() & F.col("scan_end").isNotNull() & F.col("mac").rlike(r"(?U)\S")) \
        .select("address", "scan_end", F.upper("mac").alias("mac")).distinct()
    found = items.where("plugin_id is not null and scan_end is not null") \
        .groupBy("address", "scan_end", "plugin_id").agg(F.max("severity").alias("severity"))
    # one row per address and moment, so even a much-scanned address has a short history
    moments = seen.unionByName(found.select("address", "scan_end"), allowMissingColumns=True) \
        .groupBy("address", "scan_end").agg(F.min("mac").alias("mac"))
    until = Window.partitionBy("address").orderBy("scan_end").rowsBetween(Window.unboundedPreceding, 0)
    holders = moments.select("address", "scan_end", F.last("mac", ignorenulls=True).over(until).alias("mac"))
    current = seen.groupBy("mac").agg(F.min(F.struct((-F.unix_micros("scan_end")).alias("age"), "address")).alias("last")) \
        .select("mac", F.col("last.address").alias("current_address"))
    return found.join(holders, ["address", "scan_end"], "left").groupBy("mac", "plugin_id").agg(
        F.max("severity").alias("severity"), F.count_distinct("address").alias("addresses"),
        F.min("scan_end").alias("first_seen"), F.max("scan_end").alias("last_seen")).join(current, "mac", "left")


def scanner_comparison(scan_obs: DataFrame, records: DataFrame) -> DataFrame:
    """Per address: is it up by Nmap, did Nessus scan it, and which ports did one of them miss?

    The newest Nmap observation of a port says whether it is open; Nessus ports are those of
    the address's latest scan.  ``missed_ports`` are in Nessus reports but not open by Nmap,
    ``unchecked_ports`` the reverse, both as ``port/proto``.
    """
    def newest(value: str) -> Column:
        return F.max(F.struct("scan_end", "file_name", value))[value]

    hosts = records.select(record_address().alias("address"), "file_name", record_end().alias("scan_end"),
                           F.array_distinct(F.transform("ReportItem", lambda i: F.struct(
                               i["_port"].alias("port"), i["_protocol"].alias("proto")))).alias("ports"))
    latest = address_scans(hosts).groupBy("address").agg(
        F.max(F.struct("scan_end", "file_name"))["file_name"].alias("file_name"))
    is_open = scan_obs.groupBy("address", "port", "proto").agg(newest("state").alias("state")).where("state = 'open'") \
        .select("address", "port", "proto", F.lit(True).alias("nmap"))
    reported = hosts.select("address", "file_name", F.inline("ports")).where("port <> 0").distinct() \
        .join(latest, ["address", "file_name"]).select("address", "port", "proto", F.lit(True).alias("nessus"))
    ports = is_open.unionByName(reported, allowMissingColumns=True).where("port is not null and proto is not null") \
        .groupBy("address", "port", "proto").agg(F.max("nmap").alias("nmap"), F.max("nessus").alias("nessus")) \
        .where("nmap is null or nessus is null")

    def listed(by: str) -> Column:
        ordered = F.array_sort(F.collect_list(F.when(F.col(by), F.struct("port", "proto"))))
        return F.transform(ordered, lambda p: F.concat_ws("/", p["port"].cast("string"), p["proto"]))

    up = scan_obs.groupBy("address").agg(F.coalesce(newest("host_state") == "up", F.lit(False)).alias("nmap_up"))
    rows = up.unionByName(latest.select("address", F.lit(True).alias("nessus_scanned")), allowMissingColumns=True) \
        .unionByName(ports, allowMissingColumns=True)
    # an address has at most as many ports as exist, so its lists stay short
    return rows.where("address is not null").groupBy("address").agg(
        F.max("nmap_up").alias("nmap_up"), F.coalesce(F.max("nessus_scanned"), F.lit(False)).alias("nessus_scanned"),
        listed("nessus").alias("missed_ports"), listed("nmap").alias("unchecked_ports"))
