"""Inventory cleaning jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import cleaning as cl
from hostlens.operators.refresh import refresh
from hostlens.plans.common import banner_pack, table, web_pack
from hostlens.session import new_work_dir
from hostlens.sinks.snapshots import new_snapshot_path, publish, read_snapshot_table
from hostlens.sources.rules import (BANNER_RULES_FILE, WEB_RULES_FILE, default_rule_lines,
                                    load_rule_file)
from hostlens.sources.nmap import nmap_observations

DEAD_HOSTS_SQL = """
SELECT DISTINCT address FROM hosts
EXCEPT
(SELECT h.address FROM hosts h JOIN services s ON s.host_id = h.id
 WHERE s.state IN ('open', 'closed')
 UNION SELECT address FROM hosts WHERE comments IS NOT NULL AND comments <> '')
"""

LIVE_HOSTS_SQL = f"""
SELECT * FROM hosts WHERE address NOT IN ({DEAD_HOSTS_SQL})
"""

PRUNED_SERVICES_SQL = """
SELECT * FROM services WHERE state IS NULL OR state NOT IN ('closed', 'filtered')
"""

CLEAR_FAILED_AUTH_SQL = """
SELECT * FROM vulns WHERE id NOT IN (
  SELECT vr.vuln_id FROM vulns_refs vr JOIN refs r ON r.id = vr.ref_id
  WHERE r.name = 'NSS-21745')
"""

MARK_BANNER_ATTEMPTED_SQL = """
WITH rec AS (SELECT DISTINCT * FROM nmap_hosts),
obs AS (
  SELECT list_filter(address, lambda a: a._addrtype IN ('ipv4', 'ipv6'))[1]._addr AS address,
         p._portid AS port, p._protocol AS proto,
         CASE WHEN p IS NULL THEN NULL
              ELSE concat_ws(' ', p.service._product, p.service._version,
                             p.service._extrainfo) END AS info
  FROM rec, LATERAL (SELECT unnest(ports.port) AS p)
),
att AS (
  SELECT DISTINCT h.id AS host_id, o.port FROM hosts h JOIN obs o ON o.address = h.address
  WHERE o.proto = 'tcp' AND o.info = ''
)
SELECT s.id, s.host_id, s.port, s.proto, s.state, s.name,
  CASE WHEN s.info = '' AND a.host_id IS NOT NULL THEN ' ' ELSE s.info END AS info
FROM services s LEFT JOIN att a ON a.host_id = s.host_id AND a.port = s.port
"""


def dead_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses a refresh would prune: no sign of life, no protecting comment."""
    return cl.dead_hosts(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))


def live_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host rows that survive pruning, unchanged."""
    return cl.live_hosts(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))


def pruned_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services without closed and filtered ones, unchanged."""
    return cl.prune_services(table(spark, data_dir, "services"))


def refresh_and_publish(spark: SparkSession, data_dir: str, root: str,
                        packs: tuple[list[dict], list[dict]] | None = None) -> str:
    """Validate both rule files (any error stops the job before anything is
    written), refresh the inventory and publish refreshed hosts and pruned
    services as a new snapshot under ``root``; returns its path.  Web rules
    are skipped when there are no pages.  ``packs`` holds loaded banner and
    web rules to use instead of the folder's rule files."""
    banner, web = packs or (banner_pack(spark, data_dir), web_pack(spark, data_dir))
    pages = table(spark, data_dir, "web_pages")
    has_pages = not pages.isEmpty()
    r = refresh(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"), banner,
                web if has_pages else None, pages if has_pages else None)
    return publish(spark, new_snapshot_path(root, "inventory"),
                   {"hosts": r.hosts, "services": r.services},
                   sort_within={"hosts": ["id"], "services": ["host_id", "port"]})


def inventory_refresh(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Refresh the inventory and publish refreshed hosts and pruned services
    as a new snapshot; returns the refreshed hosts read back from it.
    Children of pruned hosts are left in place."""
    path = refresh_and_publish(spark, data_dir, out_dir or new_work_dir(spark, "inventory"))
    return read_snapshot_table(spark, path, "hosts")


def default_pack_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the inventory with the library's own rule packs, for sites without rule files;
    otherwise as :func:`inventory_refresh`."""
    lines = default_rule_lines(spark)
    packs = (load_rule_file(lines, "banner", BANNER_RULES_FILE), load_rule_file(lines, "web", WEB_RULES_FILE))
    path = refresh_and_publish(spark, data_dir, out_dir or new_work_dir(spark, "inventory"), packs)
    return read_snapshot_table(spark, path, "hosts")


def clear_failed_auth(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Remove authentication-failure findings (plugin 21745) and publish the
    vulns table as a new snapshot; reference links are left untouched."""
    vulns = cl.clear_findings(table(spark, data_dir, "vulns"),
                              table(spark, data_dir, "vulns_refs"),
                              table(spark, data_dir, "refs"), 21745)
    root = out_dir or new_work_dir(spark, "vulns")
    path = publish(spark, new_snapshot_path(root), {"vulns": vulns},
                   sort_within={"vulns": ["host_id", "id"]})
    return read_snapshot_table(spark, path, "vulns")


def mark_banner_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark pending banners as attempted where a version scan probed the
    host port without an answer (TCP entries with an empty banner)."""
    hosts = table(spark, data_dir, "hosts")
    # a set of (address, port) pairs: repeated records change nothing
    obs = nmap_observations(table(spark, data_dir, "nmap_hosts"), distinct_records=False)
    probed = (obs.filter((F.col("proto") == "tcp") & (F.col("info") == ""))
              .select("address", "port").distinct())
    attempted = hosts.select(F.col("id").alias("host_id"), "address") \
        .join(probed, "address").select("host_id", "port")
    out = cl.mark_attempted(table(spark, data_dir, "services"), attempted)
    return out.select("id", "host_id", "port", "proto", "state", "name", "info")
