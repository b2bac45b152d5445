"""Jobs that read the records of both scanners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import scanners as sn
from hostlens.plans.common import table
from hostlens.plans.imports import NMAP_OBSERVATIONS_SQL
from hostlens.plans.remediation import RECORDS_SQL, report_hosts
from hostlens.sources.nessus import nessus_items
from hostlens.sources.nmap import nmap_observations

_OBSERVATIONS = NMAP_OBSERVATIONS_SQL.replace(
    "FROM nmap_hosts", "FROM (SELECT * FROM nmap_hosts UNION ALL SELECT * FROM nmap_rescans)")

DEVICE_FINDINGS_SQL = f"""
WITH seen AS (
  SELECT DISTINCT address, scan_end AS t, upper(mac) AS mac FROM ({_OBSERVATIONS})
  WHERE address IS NOT NULL AND scan_end IS NOT NULL AND regexp_matches(mac, '\\S')),
items AS (
  SELECT row_number() OVER () AS id, address, scan_end AS t, it._pluginID AS plugin_id, it._severity AS severity
  FROM (SELECT address, scan_end, unnest(ReportItem) AS it FROM ({RECORDS_SQL}))
  WHERE scan_end IS NOT NULL AND it._pluginID IS NOT NULL),
owned AS (
  SELECT i.*, s.mac FROM items i LEFT JOIN seen s ON s.address = i.address AND s.t <= i.t
  QUALIFY 1 = row_number() OVER (PARTITION BY i.id ORDER BY s.t DESC NULLS LAST, s.mac)),
now AS (SELECT mac, address FROM seen QUALIFY 1 = row_number() OVER (PARTITION BY mac ORDER BY t DESC, address))
SELECT o.mac, plugin_id, max(severity), count(DISTINCT o.address), min(t), max(t), any_value(now.address)
FROM owned o LEFT JOIN now ON now.mac = o.mac GROUP BY o.mac, plugin_id
"""

SCANNER_COMPARISON_SQL = f"""
WITH obs AS ({_OBSERVATIONS}),
rec AS ({RECORDS_SQL}),
up AS (
  SELECT address, coalesce(host_state = 'up', false) AS up FROM obs WHERE address IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY address
    ORDER BY scan_end DESC NULLS LAST, file_name DESC, host_state DESC NULLS LAST)),
a AS (
  SELECT address, port, proto FROM (
    SELECT * FROM obs WHERE port IS NOT NULL AND proto IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY address, port, proto
      ORDER BY scan_end DESC NULLS LAST, file_name DESC, state DESC NULLS LAST))
  WHERE state = 'open'),
last AS (
  SELECT address, file_name FROM (SELECT address, file_name, max(scan_end) AS t FROM rec GROUP BY ALL)
  QUALIFY 1 = row_number() OVER (PARTITION BY address ORDER BY t DESC NULLS LAST, file_name DESC)),
b AS (
  SELECT DISTINCT address, it._port AS port, it._protocol AS proto
  FROM (SELECT r.address, unnest(ReportItem) AS it FROM rec r
        JOIN last l ON l.address = r.address AND l.file_name = r.file_name)
  WHERE it._port <> 0 AND it._protocol IS NOT NULL),
gaps AS (
  (SELECT *, 'missed' AS kind FROM b ANTI JOIN a USING (address, port, proto))
  UNION ALL (SELECT *, 'unchecked' FROM a ANTI JOIN b USING (address, port, proto))),
lists AS (
  SELECT address,
    list(port || '/' || proto ORDER BY port, proto) FILTER (kind = 'missed') AS missed,
    list(port || '/' || proto ORDER BY port, proto) FILTER (kind = 'unchecked') AS unchecked
  FROM gaps GROUP BY address)
SELECT x.address, up.up, last.address IS NOT NULL, coalesce(missed, []), coalesce(unchecked, [])
FROM (SELECT address FROM up UNION SELECT address FROM last WHERE address IS NOT NULL) x
LEFT JOIN up ON up.address = x.address LEFT JOIN last ON last.address = x.address
LEFT JOIN lists ON lists.address = x.address
"""


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    records = table(spark, data_dir, "nmap_hosts").unionByName(table(spark, data_dir, "nmap_rescans"))
    # only newest values and sets are taken from them: repeated records change nothing
    return nmap_observations(records, distinct_records=False)


def device_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nessus findings per device (MAC) instead of per address, for devices that change address."""
    items = nessus_items(report_hosts(spark, data_dir), distinct_records=False)
    return sn.device_findings(_observations(spark, data_dir), items)


def scanner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: seen by which scanner, and which ports one of them missed."""
    return sn.scanner_comparison(_observations(spark, data_dir), report_hosts(spark, data_dir))
