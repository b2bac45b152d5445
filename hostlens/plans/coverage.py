"""Coverage-gap jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import coverage as cv
from hostlens.operators.web import clean_web_results, not_found_bases
from hostlens.plans.cleaning import refresh_and_publish
from hostlens.plans.common import table
from hostlens.session import new_work_dir
from hostlens.sinks.snapshots import new_snapshot_path, read_snapshot_table

PORT_BACKLOG_SQL = """
SELECT DISTINCT address FROM hosts WHERE info IS NULL AND os_name LIKE '%Unknown%'
EXCEPT
SELECT h.address FROM hosts h JOIN services s ON s.host_id = h.id
WHERE s.port > 1 AND s.port NOT IN (22, 80, 443, 445)
"""

SMB_BACKLOG_SQL = """
SELECT DISTINCT host_id FROM services WHERE port IN (137, 139, 445) AND info = ''
"""

BANNER_BACKLOG_HOSTS_SQL = """
SELECT DISTINCT h.address FROM services s JOIN hosts h ON s.host_id = h.id
WHERE s.proto = 'tcp' AND s.info = ''
"""

BANNER_BACKLOG_PORTS_SQL = """
SELECT address, list_sort(list(DISTINCT port)) AS ports,
       array_to_string(list_sort(list(DISTINCT port)), ',') AS port_list
FROM services s JOIN hosts h ON s.host_id = h.id
WHERE s.proto = 'tcp' AND s.info = ''
GROUP BY address
"""

BANNER_PROGRESS_SQL = """
SELECT count(*) FILTER (WHERE info = ' ') AS done, count(*) FILTER (WHERE info = '') AS todo,
  CASE WHEN count(*) FILTER (WHERE info IN (' ', '')) = 0 THEN NULL
       ELSE CAST(round(CAST(count(*) FILTER (WHERE info = ' ') AS DECIMAL(38, 6)) * 100
                 / count(*) FILTER (WHERE info IN (' ', '')), 2) AS DOUBLE) END AS pct
FROM services WHERE proto = 'tcp'
"""

PROBE_ENDPOINTS_SQL = """
SELECT DISTINCT target, h.address || ':' || CAST(s.port AS VARCHAR) AS endpoint
FROM services s JOIN hosts h ON s.host_id = h.id,
LATERAL (SELECT unnest(list_filter([
  CASE WHEN s.port IN (80, 443, 8000, 8080, 8443) AND s.state = 'open' THEN 'web' END,
  CASE WHEN s.port = 445 THEN 'smb' END,
  CASE WHEN s.port = 137 AND s.state = 'open' THEN 'netbios' END], lambda t: t IS NOT NULL))
  AS target)
"""


WEB_PROBE_GAPS_SQL = """
WITH ep AS (
  SELECT DISTINCT h.address, s.port FROM services s JOIN hosts h ON h.id = s.host_id
  WHERE s.port IN (80, 443, 8000, 8080, 8443) AND s.state = 'open'),
u AS (
  SELECT lower(substr(url, 1, strpos(url, '://') - 1)) AS scheme,
         translate(CASE WHEN strpos(substr(url, strpos(url, '://') + 3), '/') > 0
              THEN substr(substr(url, strpos(url, '://') + 3), 1,
                          strpos(substr(url, strpos(url, '://') + 3), '/') - 1)
              ELSE substr(url, strpos(url, '://') + 3) END,
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS auth
  FROM web_results WHERE strpos(url, '://') > 0),
k AS (
  SELECT CASE scheme WHEN 'http' THEN '80' WHEN 'https' THEN '443' END AS usual, auth,
    regexp_extract(auth, '^\\[([^]]*)\\](:(.*))?$', 1) AS inner_address,
    regexp_extract(auth, '^\\[([^]]*)\\]:(.*)$', 2) AS inner_port,
    starts_with(auth, '[') AND strpos(auth, ']') > 0 AS bracketed
  FROM u),
keys AS (
  SELECT inner_address AS address, coalesce(nullif(inner_port, ''), usual) AS port FROM k WHERE bracketed
  UNION SELECT regexp_extract(auth, '^(.*):([^:]*)$', 1), regexp_extract(auth, '^(.*):([^:]*)$', 2)
        FROM k WHERE NOT bracketed AND strpos(auth, ':') > 0
  UNION SELECT auth, usual FROM k WHERE NOT bracketed)
SELECT address, port FROM ep
WHERE NOT EXISTS (SELECT 1 FROM keys WHERE keys.port = CAST(ep.port AS VARCHAR) AND keys.address =
  translate(ep.address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
"""


def port_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unidentified addresses that still need a full port scan."""
    return cv.port_backlog(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))


def smb_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts whose SMB/NetBIOS ports still wait for a banner."""
    return cv.smb_backlog(table(spark, data_dir, "services"))


def banner_backlog_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with a TCP port whose banner was never requested."""
    return cv.banner_backlog_hosts(table(spark, data_dir, "hosts"),
                                   table(spark, data_dir, "services"))


def banner_backlog_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending TCP ports to probe, per address."""
    return cv.banner_backlog_ports(table(spark, data_dir, "hosts"),
                                   table(spark, data_dir, "services"))


def banner_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of banner grabbing over TCP services."""
    return cv.banner_progress(table(spark, data_dir, "services"))


def probe_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """address:port target lists for the web, SMB and NetBIOS passes."""
    return cv.probe_endpoints(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))


def web_probe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open web endpoints with no probe result yet."""
    return cv.web_probe_gaps(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                             table(spark, data_dir, "web_results"))


def next_scan_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the inventory, then list every port scan, Windows probe, banner request, web probe
    and directory search still to do.

    Under ``out_dir`` the job leaves the refreshed inventory and one target list per phase.  An
    error in a rule file stops it before anything is written.
    """
    root = out_dir or new_work_dir(spark, "scan-plan")
    inventory = refresh_and_publish(spark, data_dir, root)
    results = table(spark, data_dir, "web_results")
    tasks = cv.scan_tasks(read_snapshot_table(spark, inventory, "hosts"), read_snapshot_table(spark, inventory, "services"),
                          results, not_found_bases(clean_web_results(results)))
    path = new_snapshot_path(root, "targets")
    tasks.write.partitionBy("phase").parquet(path)
    return spark.read.schema(tasks.schema).parquet(path).select(*tasks.columns)
