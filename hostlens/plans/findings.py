"""Findings jobs over a data folder.  Each job reads the tables it needs and
returns a lazy DataFrame; the SQL constants state the same results for
DuckDB over the same tables and serve as independent test oracles."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import findings as fnd
from hostlens.operators.refresh import refresh
from hostlens.plans.common import banner_pack, findings_input, table
from hostlens.session import new_work_dir
from hostlens.sinks.snapshots import new_snapshot_path, read_snapshot_table, written

# ------------------------------------------------------------------ oracles

_PLUGIN_VULNS = """
  SELECT DISTINCT vr.vuln_id, CAST(substr(r.name, 5) AS BIGINT) AS plugin_id
  FROM vulns_refs vr JOIN refs r ON r.id = vr.ref_id
  WHERE r.name IN ({names})
"""


def _plugin_vulns_sql(ids: list[int]) -> str:
    return _PLUGIN_VULNS.format(names=", ".join(f"'NSS-{i}'" for i in ids))


def insecure_hits_sql(hosts: str, services: str) -> str:
    """Per service row and check met, with the service's host_id."""
    branches = []
    for check, name_pat, port, info_pat in fnd.INSECURE_CHECKS:
        conds = ["state = 'open'"] if check != "P12" else ["snmp"]
        if name_pat:
            conds.append(f"name LIKE '{name_pat}'")
        if port == "not 23":
            conds.append("port <> 23")
        elif port is not None:
            conds.append(f"port = {port}")
        if info_pat:
            conds.append(f"info LIKE '{info_pat}'")
        service = {"P11": "'SSHv1'", "P12": "'SNMPv1/2'"}.get(check, "name")
        branches.append(
            f"SELECT host_id, '{check}' AS \"check\", address, host_name, {service} AS service, "
            f"port, os_name FROM j WHERE {' AND '.join(conds)}")
    union = "\n  UNION ALL ".join(branches)
    return f"""
WITH snmp_addr AS (
  SELECT DISTINCT h.address FROM {hosts} h JOIN vulns v ON v.host_id = h.id
  WHERE v.id IN (SELECT vuln_id FROM ({_plugin_vulns_sql([41028])}))
), j AS (
  SELECT s.host_id, s.port, s.state, s.name, s.info, h.address, h.name AS host_name,
         h.os_name, h.address IN (SELECT address FROM snmp_addr) AS snmp
  FROM {services} s JOIN {hosts} h ON s.host_id = h.id
)
SELECT * FROM (
  {union}
)"""


INSECURE_PROTOCOLS_SQL = f"""
SELECT DISTINCT "check", address, host_name, service, port, os_name
FROM ({insecure_hits_sql("hosts", "services")})
"""

OUTDATED_SERVICES_SQL = """
SELECT DISTINCT * FROM (
  SELECT CASE WHEN s.port = 1433 AND s.info LIKE '%SQL%Server%2016%' THEN 'O1' END AS c1,
         CASE WHEN s.port = 1433 AND s.info LIKE '%SQL%Server%2008%' THEN 'O2' END AS c2,
         CASE WHEN s.port = 6666 AND s.name LIKE '%tbd%' AND s.info LIKE '%tbdL%tbd%tbd%'
              THEN 'O3' END AS c3,
         h.address, s.port, h.name AS host_name, s.name AS service, h.os_name, s.info
  FROM services s JOIN hosts h ON s.host_id = h.id WHERE s.state = 'open'
) UNPIVOT ("check" FOR k IN (c1, c2, c3))
"""
OUTDATED_SERVICES_SQL = f"""
SELECT DISTINCT "check", address, port, host_name, service, os_name, info
FROM ({OUTDATED_SERVICES_SQL}) WHERE "check" IS NOT NULL
"""


def _plugin_findings_sql(ids: list[int], tagged: bool) -> str:
    tag = "p.plugin_id, " if tagged else ""
    return f"""
SELECT DISTINCT {tag}h.address, h.name AS host_name, s.name AS service, s.port, h.os_name
FROM ({_plugin_vulns_sql(ids)}) p
JOIN vulns v ON v.id = p.vuln_id
JOIN hosts h ON h.id = v.host_id
JOIN services s ON s.id = v.service_id
"""


PLUGIN_FINDINGS_SQL = _plugin_findings_sql([10079], tagged=False)
COMMON_FINDINGS_SQL = _plugin_findings_sql(fnd.COMMON_PLUGINS, tagged=True)
CRITICAL_SERVICE_FINDINGS_SQL = _plugin_findings_sql(fnd.CRITICAL_SERVICE_PLUGINS, tagged=True)

CRITICAL_GROUP_VALUES = ", ".join(f"('{label}', '{qual}', {pid})" for label, qual, ids
                          in fnd.CRITICAL_GROUPS for pid in ids)
CRITICAL_HOST_FINDINGS_SQL = f"""
WITH g(label, qualifier, plugin_id) AS (VALUES {CRITICAL_GROUP_VALUES})
SELECT DISTINCT h.address, h.name AS host_name, g.label, g.qualifier, h.os_name
FROM ({_plugin_vulns_sql(sorted({p for _, _, ids in fnd.CRITICAL_GROUPS for p in ids}))}) p
JOIN g ON g.plugin_id = p.plugin_id
JOIN vulns v ON v.id = p.vuln_id
JOIN hosts h ON h.id = v.host_id
"""


def _compliance_sql() -> str:
    branches = []
    for check, pats in fnd.COMPLIANCE_CHECKS:
        conds = " AND ".join(f"v.info LIKE '{p}'" for p in pats)
        branches.append(
            f"SELECT '{check}' AS \"check\", h.address, h.name AS host_name, h.os_name "
            f"FROM vulns v JOIN hosts h ON h.id = v.host_id "
            f"WHERE h.os_name NOT LIKE '%icrosoft%' AND v.name LIKE '%nix%ompliance%' "
            f"AND {conds}")
    return "SELECT DISTINCT * FROM (" + "\nUNION ALL ".join(branches) + ")"


COMPLIANCE_FINDINGS_SQL = _compliance_sql()

UNPRIVILEGED_SCANS_SQL = """
SELECT DISTINCT h.address, h.name AS host_name, h.os_name
FROM hosts h JOIN vulns v ON v.host_id = h.id
WHERE h.os_name NOT LIKE '%icrosoft%' AND v.info LIKE '%audit check is not running as root%'
"""

FAILED_AUTHENTICATION_SQL = f"""
SELECT DISTINCT h.address, h.os_name, v.name AS vuln_name
FROM ({_plugin_vulns_sql([21745])}) p JOIN vulns v ON v.id = p.vuln_id
JOIN hosts h ON h.id = v.host_id
"""

HOSTS_FOR_PLUGIN_SQL = f"""
SELECT DISTINCT h.address, h.name AS host_name, h.os_name, v.name AS vuln_name
FROM ({_plugin_vulns_sql([41028])}) p JOIN vulns v ON v.id = p.vuln_id
JOIN hosts h ON h.id = v.host_id
"""

DUPLICATE_MACS_SQL = """
WITH c AS (SELECT * FROM hosts WHERE mac IS NOT NULL AND mac <> ' ')
SELECT address, name, mac FROM c
WHERE mac IN (SELECT mac FROM c GROUP BY mac HAVING count(*) > 1)
"""

UNKNOWN_HOST_BANNERS_SQL = """
SELECT s.id AS service_id, h.address, s.port, s.name AS service, s.info
FROM services s JOIN hosts h ON s.host_id = h.id
WHERE h.os_name = 'Unknown' AND s.info <> ''
"""

DEVICES_FOR_REVIEW_SQL = "SELECT id, address FROM hosts WHERE os_name = 'Zebra Printer'"

HOST_EXPOSURE_SUMMARY_SQL = f"""
WITH chk AS (
  SELECT host_id, count(DISTINCT "check") AS n
  FROM ({insecure_hits_sql("hosts", "services")}) GROUP BY host_id),
open_s AS (SELECT host_id, count(*) AS n FROM services WHERE state = 'open' GROUP BY host_id),
vul AS (SELECT host_id, count(*) AS n FROM vulns GROUP BY host_id),
plg AS (
  SELECT v.host_id, count(DISTINCT substr(r.name, 5)) AS n
  FROM vulns v JOIN vulns_refs vr ON vr.vuln_id = v.id JOIN refs r ON r.id = vr.ref_id
  WHERE r.name LIKE 'NSS-%'
    AND CAST(TRY_CAST(substr(r.name, 5) AS BIGINT) AS VARCHAR) = substr(r.name, 5)
  GROUP BY v.host_id),
grp AS (
  SELECT v.host_id, count(DISTINCT (g.label, g.qualifier)) AS n
  FROM (VALUES {CRITICAL_GROUP_VALUES}) g(label, qualifier, plugin_id)
  JOIN refs r ON r.name = 'NSS-' || g.plugin_id
  JOIN vulns_refs vr ON vr.ref_id = r.id JOIN vulns v ON v.id = vr.vuln_id
  GROUP BY v.host_id)
SELECT h.id, h.address, h.os_name,
  coalesce(open_s.n, 0) AS open_services, coalesce(chk.n, 0) AS insecure_checks,
  coalesce(vul.n, 0) AS vulns, coalesce(plg.n, 0) AS plugins,
  coalesce(grp.n, 0) AS critical_groups
FROM hosts h LEFT JOIN open_s ON open_s.host_id = h.id LEFT JOIN vul ON vul.host_id = h.id
LEFT JOIN plg ON plg.host_id = h.id LEFT JOIN grp ON grp.host_id = h.id
LEFT JOIN chk ON chk.host_id = h.id
"""


# --------------------------------------------------------------------- jobs

def insecure_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services exposing insecure protocols, with host and device."""
    return fnd.insecure_protocols(findings_input(spark, data_dir))


def outdated_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open services running outdated SQL Server releases (plus a placeholder)."""
    return fnd.outdated_services(findings_input(spark, data_dir))


def plugin_findings(spark: SparkSession, data_dir: str, plugin_id: int = 10079) -> DataFrame:
    """Services where a plugin (by default anonymous FTP) reported a finding."""
    return fnd.plugin_findings(findings_input(spark, data_dir), plugin_id)


def common_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service findings of the 23 common-weakness plugins, tagged."""
    return fnd.common_findings(findings_input(spark, data_dir))


def critical_service_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-service findings of the four critical remote-exploit plugins."""
    return fnd.critical_service_findings(findings_input(spark, data_dir))


def critical_host_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts in any of the seven critical vulnerability groups."""
    return fnd.critical_host_findings(findings_input(spark, data_dir))


def compliance_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-Windows hosts failing the four Unix compliance checks."""
    return fnd.compliance_findings(findings_input(spark, data_dir))


def unprivileged_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-Windows hosts whose authenticated scan ran without root."""
    return fnd.unprivileged_scans(findings_input(spark, data_dir))


def failed_authentication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts where the scanner could not log in (plugin 21745)."""
    return fnd.failed_authentication(findings_input(spark, data_dir))


def hosts_for_plugin(spark: SparkSession, data_dir: str, plugin_id: int = 41028) -> DataFrame:
    """Every host where a plugin (by default SNMP default community) fired."""
    return fnd.hosts_for_plugin(findings_input(spark, data_dir), plugin_id)


def duplicate_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host rows sharing a MAC address with another row."""
    return fnd.duplicate_macs(table(spark, data_dir, "hosts"))


def unknown_host_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banners of hosts still marked Unknown, for review and new rules."""
    return fnd.unknown_host_banners(table(spark, data_dir, "hosts"),
                                    table(spark, data_dir, "services"))


def devices_for_review(spark: SparkSession, data_dir: str,
                       os_name: str = fnd.REVIEW_OS_NAME) -> DataFrame:
    """Devices of one kind (by default Zebra printers) due a factory-password review."""
    return fnd.devices_for_review(table(spark, data_dir, "hosts"), os_name)


def live_insecure_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which live hosts expose an insecure protocol, and what device each is.

    Prunes dead hosts and closed services, marks survivors, applies the
    banner rules, then runs the insecure-protocol checks on the result.
    """
    hosts, services = table(spark, data_dir, "hosts"), table(spark, data_dir, "services")
    r = refresh(hosts, services, banner_pack(spark, data_dir))
    f = findings_input(spark, data_dir, hosts=r.hosts, services=r.services)
    return fnd.insecure_protocols(f, extra_host_cols=("os_flavor", "purpose"))


def host_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exposure line per host: open services, insecure checks hit,
    findings, distinct plugins and critical groups."""
    return fnd.host_exposure_summary(findings_input(spark, data_dir))


def findings_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the inventory and persist it, then write every finding family
    as one report table partitioned by section; returns the report."""
    from hostlens.plans.cleaning import refresh_and_publish

    root = out_dir or new_work_dir(spark, "report")
    inv_path = refresh_and_publish(spark, data_dir, root)
    f = findings_input(spark, data_dir, hosts=read_snapshot_table(spark, inv_path, "hosts"),
                       services=read_snapshot_table(spark, inv_path, "services"))
    return write_report(f, root)


def write_report(f: fnd.Findings, root: str) -> DataFrame:
    """Write every finding family as one table under ``root``, partitioned by section, and read it back."""
    few = fnd.reported(f)
    few = replace(few, vulns=written(few.vulns, new_snapshot_path(root, "report-vulns")),
                  vulns_refs=written(few.vulns_refs, new_snapshot_path(root, "report-links")))
    path = new_snapshot_path(root, "report")
    report = fnd.findings_report(few)
    report.write.partitionBy("section").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(*fnd.REPORT_COLUMNS)
