"""Exposure roll-ups, address histories and stale hosts over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import coverage as cv
from hostlens.operators import exposure as ex
from hostlens.plans.common import findings_input, table
from hostlens.plans.findings import insecure_hits_sql, CRITICAL_GROUP_VALUES

STALE_DAYS = 30

SUBNET_EXPOSURE_SQL = f"""
WITH h AS (
  SELECT id, address,
    CASE WHEN regexp_full_match(address,
      '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){{3}}')
    THEN regexp_extract(address, '^([0-9]+\\.[0-9]+\\.[0-9]+)\\.', 1) || '.0/24'
    ELSE 'other' END AS subnet
  FROM hosts),
hs AS (SELECT subnet, count(DISTINCT address) AS hosts FROM h GROUP BY subnet),
os AS (SELECT h.subnet, count(*) AS n FROM services s JOIN h ON h.id = s.host_id
       WHERE s.state = 'open' GROUP BY h.subnet),
ins AS (SELECT hh.subnet, count(*) AS n FROM (
          SELECT DISTINCT address, port FROM ({insecure_hits_sql("hosts", "services")})) i
        JOIN (SELECT DISTINCT address, subnet FROM h) hh ON hh.address = i.address
        GROUP BY hh.subnet),
cr AS (SELECT h.subnet, count(DISTINCT h.address) AS n FROM h
       WHERE h.id IN (SELECT v.host_id FROM vulns v JOIN vulns_refs vr ON vr.vuln_id = v.id
                      JOIN refs r ON r.id = vr.ref_id
                      JOIN (VALUES {CRITICAL_GROUP_VALUES}) g(label, qualifier, plugin_id)
                        ON r.name = 'NSS-' || g.plugin_id)
       GROUP BY h.subnet)
SELECT hs.subnet, hs.hosts, coalesce(os.n, 0) AS open_services,
  coalesce(ins.n, 0) AS insecure_services, coalesce(cr.n, 0) AS critical_hosts
FROM hs LEFT JOIN os ON os.subnet = hs.subnet LEFT JOIN ins ON ins.subnet = hs.subnet
LEFT JOIN cr ON cr.subnet = hs.subnet
"""

STALE_HOSTS_SQL = f"""
SELECT id, address, updated_at,
  CAST(floor((epoch((SELECT max(updated_at) FROM hosts)) - epoch(updated_at)) / 86400)
       AS BIGINT) AS days_since
FROM hosts
WHERE updated_at < (SELECT max(updated_at) FROM hosts) - INTERVAL {STALE_DAYS} DAYS
"""

ADDRESS_TIMELINE_SQL = """
WITH n AS (
  SELECT list_filter(address, lambda a: a._addrtype IN ('ipv4', 'ipv6'))[1]._addr AS address,
         to_timestamp(_endtime) AS t, file_name, status._state AS state
  FROM nmap_hosts),
e AS (
  SELECT coalesce(list_filter(HostProperties.tag, lambda t: t._name = 'host-ip')[1]._VALUE,
                  _name) AS address,
         list_filter(HostProperties.tag, lambda t: t._name = 'HOST_END')[1]._VALUE AS he,
         file_name
  FROM nessus_hosts),
o AS (
  SELECT address, t, file_name AS nmap_file, NULL::VARCHAR AS nessus_file,
         {'t': t, 'f': file_name, 's': state} AS newest FROM n
  UNION ALL
  SELECT address, CASE WHEN regexp_full_match(he, '[0-9]+') THEN to_timestamp(CAST(he AS BIGINT)) END,
         NULL, file_name, NULL FROM e)
SELECT address, min(t) AS first_seen, max(t) AS last_seen,
  count(DISTINCT nmap_file) AS nmap_files, count(DISTINCT nessus_file) AS nessus_files,
  max(newest).s AS last_state
FROM o WHERE address IS NOT NULL GROUP BY address
"""


def subnet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per /24 network: hosts, open services, insecure endpoints and hosts
    in critical vulnerability groups."""
    return ex.subnet_exposure(findings_input(spark, data_dir))


def address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last scan of every address over Nmap and Nessus files."""
    return ex.address_timeline(table(spark, data_dir, "nmap_hosts"),
                               table(spark, data_dir, "nessus_hosts"))


def stale_hosts(spark: SparkSession, data_dir: str, days: int = STALE_DAYS) -> DataFrame:
    """Hosts not updated for more than ``days`` days before the newest
    inventory update."""
    hosts = table(spark, data_dir, "hosts")
    newest = hosts.agg(F.max("updated_at")).first()[0]
    if newest is None:
        return hosts.select("id", "address", "updated_at",
                            F.lit(None).cast("long").alias("days_since")).limit(0)
    return cv.stale_hosts(hosts, newest, days)
