"""Jobs that track findings over repeated scans and rank them for patching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import remediation as rm
from hostlens.plans.common import table

RECORDS_SQL = """
SELECT file_name, ReportItem,
  coalesce(list_filter(HostProperties.tag, lambda t: t._name = 'host-ip')[1]._VALUE, _name) AS address,
  CASE WHEN regexp_full_match(list_filter(HostProperties.tag, lambda t: t._name = 'HOST_END')[1]._VALUE, '[0-9]+')
    THEN to_timestamp(CAST(list_filter(HostProperties.tag, lambda t: t._name = 'HOST_END')[1]._VALUE AS BIGINT))
    END AS scan_end
FROM (SELECT * FROM nessus_hosts UNION ALL SELECT * FROM nessus_rescans)
"""

FINDING_LIFECYCLE_SQL = f"""
WITH rec AS ({RECORDS_SQL}),
scans AS (
  SELECT *, row_number() OVER (PARTITION BY address ORDER BY t NULLS FIRST, file_name) AS n
  FROM (SELECT address, file_name, max(scan_end) AS t FROM rec GROUP BY ALL)),
hits AS (
  SELECT r.address, it._pluginID AS plugin_id, min(s.n) AS a, max(s.n) AS b
  FROM (SELECT address, file_name, unnest(ReportItem) AS it FROM rec) r
  JOIN scans s ON s.address = r.address AND s.file_name = r.file_name
  WHERE it._pluginID IS NOT NULL GROUP BY ALL)
SELECT h.address, h.plugin_id, f.file_name, f.t, l.file_name, l.t, x.n IS NULL, x.t
FROM hits h JOIN scans f ON f.address = h.address AND f.n = h.a
JOIN scans l ON l.address = h.address AND l.n = h.b
LEFT JOIN scans x ON x.address = h.address AND x.n = h.b + 1
"""

REMEDIATION_TREND_SQL = f"""
WITH rec AS ({RECORDS_SQL}),
scans AS (
  SELECT *, CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month,
    row_number() OVER (PARTITION BY address ORDER BY t, file_name) AS n
  FROM (SELECT address, file_name, max(scan_end) AS t FROM rec GROUP BY ALL) WHERE t IS NOT NULL),
hit AS (
  SELECT r.address, it._pluginID AS p, s.n, max(it._severity) AS worst
  FROM (SELECT address, file_name, unnest(ReportItem) AS it FROM rec) r
  JOIN scans s ON s.address = r.address AND s.file_name = r.file_name
  WHERE it._pluginID IS NOT NULL GROUP BY ALL),
finding AS (SELECT address, p, max(worst) AS severity FROM hit GROUP BY ALL),
months AS (SELECT DISTINCT month FROM scans),
found AS (
  SELECT s.month, h.address, h.p FROM hit h JOIN scans s ON s.address = h.address AND s.n = h.n
  LEFT JOIN hit b ON b.address = h.address AND b.p = h.p AND b.n = h.n - 1 WHERE b.n IS NULL),
fixed AS (
  SELECT s.month, h.address, h.p FROM hit h JOIN scans s ON s.address = h.address AND s.n = h.n + 1
  LEFT JOIN hit a ON a.address = h.address AND a.p = h.p AND a.n = h.n + 1 WHERE a.n IS NULL),
latest AS (SELECT m.month, s.address, max(s.n) AS n FROM months m JOIN scans s ON s.month <= m.month GROUP BY ALL),
still AS (SELECT l.month, h.address, h.p FROM latest l JOIN hit h ON h.address = l.address AND h.n = l.n),
events AS (
  SELECT *, 'found' AS kind FROM found UNION ALL SELECT *, 'fixed' FROM fixed UNION ALL SELECT *, 'open' FROM still),
counted AS (
  SELECT month, severity, count(*) FILTER (kind = 'found') AS found, count(*) FILTER (kind = 'fixed') AS fixed,
    count(*) FILTER (kind = 'open') AS still
  FROM events e JOIN finding f ON f.address = e.address AND f.p = e.p GROUP BY ALL)
SELECT m.month, s.severity, coalesce(found, 0), coalesce(fixed, 0), coalesce(still, 0)
FROM months m CROSS JOIN (SELECT DISTINCT severity FROM finding) s
LEFT JOIN counted c ON c.month = m.month AND c.severity IS NOT DISTINCT FROM s.severity
"""

COMPLIANCE_SCORECARD_SQL = f"""
WITH items AS (
  SELECT address, scan_end, file_name, it."cm:compliance-check-name" AS c, it."cm:compliance-result" AS r
  FROM (SELECT * EXCLUDE (ReportItem), unnest(ReportItem) AS it FROM ({RECORDS_SQL}))
  WHERE it."cm:compliance-check-name" IS NOT NULL),
newest AS (
  SELECT c, address, coalesce(bool_or(r = 'FAILED'), false) AS bad, coalesce(bool_or(r = 'PASSED'), false) AS good
  FROM (SELECT *, rank() OVER (PARTITION BY c, address ORDER BY scan_end DESC NULLS LAST, file_name DESC) AS k
        FROM items) WHERE k = 1 GROUP BY ALL)
SELECT c, count(*) FILTER (good AND NOT bad), count(*) FILTER (bad), count(*) FILTER (NOT good AND NOT bad),
  count(*) FILTER (good AND NOT bad) / nullif(count(*) FILTER (good OR bad), 0)
FROM newest GROUP BY c
"""

CVE_EXPOSURE_SQL = """
WITH hit AS (
  SELECT DISTINCT upper(r.name) AS cve, v.id, h.address, v.created_at
  FROM refs r JOIN vulns_refs l ON l.ref_id = r.id JOIN vulns v ON v.id = l.vuln_id JOIN hosts h ON h.id = v.host_id
  WHERE upper(r.name) LIKE 'CVE-%'),
nss AS (
  SELECT cve, count(DISTINCT r.name) AS n
  FROM hit JOIN vulns_refs l ON l.vuln_id = hit.id JOIN refs r ON r.id = l.ref_id AND r.name LIKE 'NSS-%'
  GROUP BY cve),
per AS (
  SELECT cve, count(DISTINCT address) AS a, count(DISTINCT id) AS f, min(created_at) AS t0, max(created_at) AS t1
  FROM hit GROUP BY cve)
SELECT cve, a, f, coalesce(n, 0), t0, t1, rank() OVER (ORDER BY a DESC) FROM per LEFT JOIN nss USING (cve)
"""


def report_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Nessus records of first scans and rescans."""
    return table(spark, data_dir, "nessus_hosts").unionByName(table(spark, data_dir, "nessus_rescans"))


def finding_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and plugin: first and last report, and whether the latest scan still has it."""
    return rm.finding_lifecycle(report_hosts(spark, data_dir))


def remediation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and severity: findings that appeared, were fixed, and stayed open."""
    return rm.remediation_trend(report_hosts(spark, data_dir))


def compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compliance check: how many addresses pass and fail in their latest scan of it."""
    return rm.compliance_scorecard(report_hosts(spark, data_dir))


def cve_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CVE: affected addresses and findings, reporting plugins, and its rank for patching."""
    return rm.cve_exposure(*(table(spark, data_dir, name) for name in ("hosts", "vulns", "vulns_refs", "refs")))
