"""Readers for the inventory and the other saved tables.

Every table is read with an explicit schema, so a scan only decodes the
columns a plan uses (Catalyst prunes the rest) and filters reach the Parquet
reader as pushed predicates.  Empty strings and single blanks are sentinels
in this data model and are never trimmed or turned into NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HOSTS = _schema(("id", L), ("address", S), ("name", S), ("mac", S), ("os_name", S),
                ("os_flavor", S), ("purpose", S), ("info", S), ("comments", S),
                ("updated_at", TS))
SERVICES = _schema(("id", L), ("host_id", L), ("port", I), ("proto", S), ("state", S),
                   ("name", S), ("info", S), ("updated_at", TS))
VULNS = _schema(("id", L), ("host_id", L), ("service_id", L), ("name", S), ("info", S),
                ("created_at", TS))
REFS = _schema(("id", L), ("name", S))
VULNS_REFS = _schema(("vuln_id", L), ("ref_id", L))
WEB_RESULTS = _schema(("url", S), ("response_code", I), ("phase", I))
WEB_PAGES = _schema(("file_name", S), ("body", S))
DIR_LOGS = _schema(("file_name", S), ("line_no", I), ("line", S))
RULE_LINES = _schema(("pack", S), ("file_name", S), ("line_no", I), ("line", S))
SCANNER_DOCS = _schema(("doc_type", S), ("scan_id", L), ("host_id", L), ("plugin_id", L),
                       ("hostname", S), ("body", S))

_NMAP_PORT = T.StructType([
    T.StructField("_protocol", S), T.StructField("_portid", I),
    T.StructField("state", T.StructType([T.StructField("_state", S),
                                         T.StructField("_reason", S)])),
    T.StructField("service", T.StructType([
        T.StructField("_name", S), T.StructField("_product", S),
        T.StructField("_version", S), T.StructField("_extrainfo", S)])),
])

NMAP_RECORD = T.StructType([
    T.StructField("_starttime", L),
    T.StructField("_endtime", L),
    T.StructField("status", T.StructType([T.StructField("_state", S)])),
    T.StructField("address", T.ArrayType(T.StructType([
        T.StructField("_addr", S), T.StructField("_addrtype", S)]))),
    T.StructField("hostnames", T.StructType([T.StructField("hostname", T.ArrayType(
        T.StructType([T.StructField("_name", S), T.StructField("_type", S)])))])),
    T.StructField("os", T.StructType([T.StructField("osmatch", T.ArrayType(
        T.StructType([T.StructField("_name", S), T.StructField("_accuracy", I)])))])),
    T.StructField("ports", T.StructType([T.StructField("port", T.ArrayType(_NMAP_PORT))])),
])
"""One ``<host>`` element of an Nmap XML file, as the XML reader yields it."""

NMAP_HOSTS = T.StructType([T.StructField("file_name", S), T.StructField("file_time", TS)]
                          + NMAP_RECORD.fields)

NESSUS_ITEM = T.StructType([
    T.StructField("_port", I), T.StructField("_protocol", S), T.StructField("_svc_name", S),
    T.StructField("_pluginID", L), T.StructField("_pluginName", S),
    T.StructField("_severity", I), T.StructField("description", S),
    T.StructField("plugin_output", S), T.StructField("cve", T.ArrayType(S)),
    T.StructField("cm:compliance-check-name", S), T.StructField("cm:compliance-result", S),
    T.StructField("cm:compliance-actual-value", S),
])

NESSUS_RECORD = T.StructType([
    T.StructField("_name", S),
    T.StructField("HostProperties", T.StructType([T.StructField("tag", T.ArrayType(
        T.StructType([T.StructField("_name", S), T.StructField("_VALUE", S)])))])),
    T.StructField("ReportItem", T.ArrayType(NESSUS_ITEM)),
])
"""One ``<ReportHost>`` element of a ``.nessus`` file, as the XML reader yields it.
The ``cm:`` compliance fields keep their prefix and must be named with backquotes."""

NESSUS_HOSTS = T.StructType([T.StructField("file_name", S), T.StructField("file_time", TS)]
                            + NESSUS_RECORD.fields)

SCHEMAS: dict[str, T.StructType] = {
    "hosts": HOSTS, "services": SERVICES, "vulns": VULNS, "refs": REFS,
    "vulns_refs": VULNS_REFS, "web_results": WEB_RESULTS, "web_pages": WEB_PAGES,
    "dir_logs": DIR_LOGS, "rule_lines": RULE_LINES, "scanner_docs": SCANNER_DOCS,
    "nmap_hosts": NMAP_HOSTS, "nessus_hosts": NESSUS_HOSTS,
    "nmap_rescans": NMAP_HOSTS, "nessus_rescans": NESSUS_HOSTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one saved table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Inventory:
    """The five inventory tables of one snapshot."""

    hosts: DataFrame
    services: DataFrame
    vulns: DataFrame
    refs: DataFrame
    vulns_refs: DataFrame

    def replace(self, **tables: DataFrame) -> "Inventory":
        values = {k: getattr(self, k) for k in
                  ("hosts", "services", "vulns", "refs", "vulns_refs")}
        values.update(tables)
        return Inventory(**values)


def read_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    """Read the five inventory tables of a snapshot folder."""
    return Inventory(*(read_table(spark, data_dir, n)
                       for n in ("hosts", "services", "vulns", "refs", "vulns_refs")))


def write_inventory(inv: Inventory, path: str) -> str:
    """Persist an inventory as a new published snapshot: one Parquet folder
    per table, hosts sorted by id and children by host within files so that
    Parquet statistics let point lookups skip row groups."""
    from hostlens.sinks.snapshots import publish

    return publish(inv.hosts.sparkSession, path,
                   {"hosts": inv.hosts, "services": inv.services, "vulns": inv.vulns,
                    "refs": inv.refs, "vulns_refs": inv.vulns_refs},
                   sort_within={"hosts": ["id"], "services": ["host_id", "port"],
                                "vulns": ["host_id", "id"]})
