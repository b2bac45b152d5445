"""Inventory cleaning: prune dead hosts and closed services, mark survivors,
clear findings, mark banner attempts.

The inventory is immutable here: every operator returns a new DataFrame
(an ``UPDATE``/``DELETE`` becomes a projection or an anti join) and the jobs
publish the result as a new snapshot.  Deleting a host never cascades to
its services or findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.findings import vulns_with_plugins

DISCOVERY_MARK = "discovery"
LIVE_STATES = ("open", "closed")
PRUNED_STATES = ("closed", "filtered")


def _live_addresses(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Addresses with a sign of life (an open or closed service) or a
    protecting comment."""
    live_ids = (services.filter(F.col("state").isin(*LIVE_STATES))
                .select(F.col("host_id").alias("id")).distinct())
    by_service = hosts.join(live_ids, "id", "left_semi").select("address")
    protected = hosts.filter(F.col("comments").isNotNull() & (F.col("comments") != "")) \
        .select("address")
    return by_service.unionByName(protected)


def dead_hosts(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct addresses a refresh prunes: no host row with that address has
    an open or closed service, and none carries a non-empty comment.
    Filtered-only hosts without a comment are dead."""
    return (hosts.select("address")
            .join(_live_addresses(hosts, services), "address", "left_anti")
            .distinct())


def live_hosts(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Host rows whose address is not dead, all columns unchanged.  Rows
    sharing an address live or die together."""
    return hosts.join(_live_addresses(hosts, services).distinct(), "address", "left_semi") \
        .select(*hosts.columns)


def prune_services(services: DataFrame) -> DataFrame:
    """Drop services whose state is exactly ``closed`` or ``filtered``; NULL
    and every other state (``open|filtered`` too) stay."""
    return services.filter(F.col("state").isNull() | ~F.col("state").isin(*PRUNED_STATES))


def mark_discovered(hosts: DataFrame, mark: str = DISCOVERY_MARK) -> DataFrame:
    """Overwrite ``comments`` on every host with the discovery mark."""
    return hosts.withColumn("comments", F.lit(mark))


def clear_findings(vulns: DataFrame, vulns_refs: DataFrame, refs: DataFrame,
                   plugin_id: int = 21745) -> DataFrame:
    """Vulns without the given plugin; ``vulns_refs`` is not touched, so the
    links of removed vulns remain."""
    hit = vulns_with_plugins(vulns_refs, refs, [plugin_id]) \
        .select(F.col("vuln_id").alias("id"))
    return vulns.join(hit, "id", "left_anti").select(*vulns.columns)


def mark_attempted(services: DataFrame, attempted: DataFrame) -> DataFrame:
    """Set ``info`` from ``''`` to ``' '`` on services whose ``(host_id,
    port)`` is in ``attempted`` (any protocol).  NULL, ``' '`` and real
    banners never change.  ``attempted`` holds ``(host_id, port)`` pairs."""
    keys = attempted.select("host_id", "port").distinct().withColumn("_hit", F.lit(True))
    joined = services.join(keys, ["host_id", "port"], "left")
    info = F.when((F.col("info") == "") & F.col("_hit"), F.lit(" ")).otherwise(F.col("info"))
    return joined.select(*[info.alias("info") if c == "info" else F.col(c)
                           for c in services.columns])

