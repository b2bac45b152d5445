"""Following findings over repeated scans, and ranking what to fix first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.sources.nessus import record_address, record_end


def address_scans(hosts: DataFrame) -> DataFrame:
    """One row per address and file, timed by the latest of its records: one scan of the address."""
    return hosts.groupBy("address", "file_name").agg(F.max("scan_end").alias("scan_end"))


def finding_lifecycle(records: DataFrame) -> DataFrame:
    """Per address and plugin, the first and last scan that reported it, and whether and
    when it was fixed.

    A scan of an address is all its records in one file, timed by the latest of them.
    Scans without items count: they show that earlier findings are gone.  An address's
    scans are ordered by time, unknown times first, then by file name.
    """
    hosts = records.select(record_address().alias("address"), "file_name", record_end().alias("scan_end"),
                           F.array_distinct("ReportItem._pluginID").alias("plugins"))
    scans = address_scans(hosts).select("address", "file_name", F.struct("scan_end", "file_name").alias("scan"))
    # one row per address and file, so even a much-scanned address has a short history
    scans = scans.withColumn("next", F.lead("scan").over(Window.partitionBy("address").orderBy("scan")))
    reports = hosts.select("address", "file_name", F.explode("plugins").alias("plugin_id")) \
        .where("plugin_id is not null").distinct()
    spans = reports.join(scans, ["address", "file_name"]).groupBy("address", "plugin_id").agg(
        F.min("scan").alias("first"), F.max(F.struct("scan", "next")).alias("last"))
    return spans.select(
        "address", "plugin_id",
        F.col("first.file_name").alias("first_file"), F.col("first.scan_end").alias("first_seen"),
        F.col("last.scan.file_name").alias("last_file"), F.col("last.scan.scan_end").alias("last_seen"),
        F.col("last.next").isNull().alias("still_reported"), F.col("last.next.scan_end").alias("fixed_at"))


def remediation_trend(records: DataFrame) -> DataFrame:
    """Per month (UTC) and severity: findings that appeared, were fixed, and stayed open.

    A finding is a plugin on an address, as severe as its most severe item.  Each scan of an
    address is compared with the one before: what only the later one reports is found, what
    only the earlier one reports is fixed.  A finding that returns is found again.  Scans
    without a time are left out.  Every month with a scan has a row for every severity.
    """
    hosts = records.select(record_address().alias("address"), "file_name", record_end().alias("scan_end"), "ReportItem")
    # whole days since 1970 are UTC days, whatever the session's time zone
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("scan_end") / 86400).cast("int")), "month")
    in_turn = Window.partitionBy("address").orderBy("scan_end", "file_name")
    scans = address_scans(hosts).where("scan_end is not null").withColumn("month", month).select(
        "address", "file_name", "month", F.row_number().over(in_turn).alias("n"),
        F.lead("month").over(in_turn).alias("next_month"))
    reports = hosts.select("address", "file_name", F.explode("ReportItem").alias("item")) \
        .groupBy("address", "file_name", F.col("item._pluginID").alias("plugin_id")) \
        .agg(F.max("item._severity").alias("severity")).where("plugin_id is not null").join(scans, ["address", "file_name"])

    finding = Window.partitionBy("address", "plugin_id")
    found = ~F.lag("n").over(finding.orderBy("n")).eqNullSafe(F.col("n") - 1)
    fixed = ~F.lead("n").over(finding.orderBy("n")).eqNullSafe(F.col("n") + 1)
    none = F.lit(0).cast("long")
    changes = reports.select("month", "next_month", F.max("severity").over(finding).alias("severity"),
                             found.cast("long").alias("found"), fixed.cast("long").alias("fixed")) \
        .select("severity", F.inline(F.array(F.struct("month", "found", none.alias("fixed")),
                                             F.struct(F.col("next_month").alias("month"), none.alias("found"), "fixed")))) \
        .where("month is not null").groupBy("month", "severity").agg(F.sum("found").alias("found"), F.sum("fixed").alias("fixed"))

    # a few months and severities: gathered in one row, then spread to all their pairs
    level = F.struct("severity")
    axes = changes.select(F.lit(None).cast("date").alias("month"), level.alias("level")).unionByName(
        scans.select("month").distinct(), allowMissingColumns=True)
    grid = axes.agg(F.collect_set("month").alias("months"), F.collect_set("level").alias("levels")) \
        .select(F.explode("months").alias("month"), "levels").select("month", F.inline("levels"))
    counts = changes.unionByName(grid.withColumns({"found": none, "fixed": none})) \
        .groupBy("month", "severity").agg(F.sum("found").alias("found"), F.sum("fixed").alias("fixed"))
    so_far = Window.partitionBy("severity").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("open", F.sum(F.col("found") - F.col("fixed")).over(so_far))


def compliance_scorecard(records: DataFrame) -> DataFrame:
    """Per compliance check, the addresses that pass, fail or give another result.

    Only an address's newest items of a check count (latest scan end, then largest file
    name).  One failed item among them fails the address.
    """
    items = records.select(record_address().alias("address"), record_end().alias("scan_end"), "file_name",
                           F.explode("ReportItem").alias("item"))
    result = F.col("item").getField("cm:compliance-result")
    grade = F.when(result == "FAILED", 2).when(result == "PASSED", 1).otherwise(0)
    newest = items.select("address", F.col("item").getField("cm:compliance-check-name").alias("compliance_check"),
                          F.struct("scan_end", "file_name", grade.alias("grade")).alias("graded")) \
        .where("compliance_check is not null") \
        .groupBy("compliance_check", "address").agg(F.max("graded").getField("grade").alias("grade"))
    counts = newest.groupBy("compliance_check").agg(
        *[F.count_if(F.col("grade") == g).alias(name) for name, g in (("passed", 1), ("failed", 2), ("other", 0))])
    return counts.withColumn("pass_rate", F.try_divide("passed", F.col("passed") + F.col("failed")))


def cve_exposure(hosts: DataFrame, vulns: DataFrame, vulns_refs: DataFrame, refs: DataFrame) -> DataFrame:
    """Per CVE, the addresses and findings affected, the plugins that report it, and its rank
    by addresses.

    CVE names that differ only in case are one CVE.  Findings whose host is gone are left out.
    """
    def linked(names: DataFrame) -> DataFrame:
        return vulns_refs.join(names, "ref_id").select("vuln_id", "name").distinct()

    by_id = refs.select(F.col("id").alias("ref_id"), F.upper("name").alias("name"))
    cves = linked(by_id.where(F.col("name").startswith("CVE-"))).withColumnRenamed("name", "cve")
    plugins = linked(refs.select(F.col("id").alias("ref_id"), "name").where(F.col("name").startswith("NSS-")))
    found = vulns.select(F.col("id").alias("vuln_id"), "host_id", "created_at").join(
        hosts.select(F.col("id").alias("host_id"), "address"), "host_id")
    findings = cves.join(found, "vuln_id")
    exposed = findings.groupBy("cve").agg(
        F.count_distinct("address").alias("addresses"), F.count_distinct("vuln_id").alias("findings"),
        F.min("created_at").alias("first_found"), F.max("created_at").alias("last_found"))
    reporting = findings.select("cve", "vuln_id").join(plugins, "vuln_id").groupBy("cve").agg(
        F.count_distinct("name").alias("plugins"))
    # one row per published CVE reaches this window, whatever the number of findings
    rank = F.rank().over(Window.orderBy(F.desc("addresses"))).cast("long")
    return exposed.join(reporting, "cve", "left").select(
        "cve", "addresses", "findings", F.coalesce("plugins", F.lit(0)).cast("long").alias("plugins"),
        "first_found", "last_found", rank.alias("exposure_rank"))
