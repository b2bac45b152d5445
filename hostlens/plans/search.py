"""Search, summary and export jobs over a data folder.  Parameters that a
viewer would pass are keyword arguments with the defaults used by the
scheduled reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.functions.columns import ip_sort_key
from hostlens.operators import search as sr
from hostlens.plans.common import table
from hostlens.session import new_work_dir
from hostlens.sinks.csv import read_csv_export, write_csv

INVENTORY_TOTALS_SQL = """
SELECT (SELECT count(*) FROM hosts) AS hosts,
       (SELECT count(*) FROM services WHERE state = 'open') AS services_open,
       (SELECT count(*) FROM vulns) AS vulns
"""

OS_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, os_name ASC NULLS LAST) AS INTEGER) AS rank,
       coalesce(os_name, 'Unknown') AS os_name, count(*) AS count
FROM hosts GROUP BY os_name
ORDER BY count(*) DESC, hosts.os_name ASC NULLS LAST LIMIT 10
"""

TOP_OPEN_PORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, port, name ASC NULLS LAST) AS INTEGER)
         AS rank, port, name, count(*) AS count
FROM services WHERE state = 'open' GROUP BY port, name
ORDER BY count(*) DESC, port, name ASC NULLS LAST LIMIT 10
"""

HOST_SEARCH_SQL = """
SELECT h.*, coalesce(c.n, 0) AS service_count
FROM hosts h LEFT JOIN (SELECT host_id, count(*) AS n FROM services WHERE state = 'open'
                        GROUP BY host_id) c ON c.host_id = h.id
WHERE h.os_name = 'Microsoft Windows'
  AND (lower(h.address) LIKE '%corp%' OR coalesce(lower(h.name) LIKE '%corp%', false))
"""

FACET_VALUES_SQL = """
SELECT DISTINCT 'os_name' AS facet, os_name AS value FROM hosts WHERE os_name <> ''
UNION ALL SELECT DISTINCT 'purpose', purpose FROM hosts WHERE purpose <> ''
UNION ALL SELECT DISTINCT 'service', name FROM services WHERE name <> ''
"""

HOST_LOOKUP_SQL = "SELECT * FROM hosts WHERE address = '10.0.0.1'"

HOST_SERVICES_SQL = "SELECT * FROM services WHERE host_id = 1"

HOST_SUMMARY_SQL = """
SELECT h.id,
  (SELECT count(*) FROM services s WHERE s.host_id = h.id AND s.state = 'open') AS open_services,
  (SELECT count(*) FROM services s WHERE s.host_id = h.id) AS services,
  (SELECT count(*) FROM vulns v WHERE v.host_id = h.id) AS vulns
FROM hosts h
"""

SERVICE_SEARCH_SQL = """
SELECT s.id, s.host_id, h.address, s.port, s.proto, s.state, s.name, s.info
FROM services s JOIN hosts h ON h.id = s.host_id
WHERE s.state = 'open' AND s.proto = 'tcp' AND s.port IN (22, 80)
  AND (lower(h.address) LIKE '%ssh%' OR coalesce(lower(s.info) LIKE '%ssh%', false))
"""

DISTINCT_ENDPOINTS_SQL = f"""
WITH r AS ({SERVICE_SEARCH_SQL})
SELECT DISTINCT 'address' AS kind, address AS value FROM r
UNION SELECT DISTINCT 'port', CAST(port AS VARCHAR) FROM r
UNION SELECT DISTINCT 'endpoint', address || ':' || CAST(port AS VARCHAR) FROM r
"""

SERVICES_CSV_EXPORT_SQL = """
SELECT h.address AS Host, s.port AS Port, s.proto AS Protocol, s.name AS Service,
       s.state AS State, s.info AS Banner
FROM services s JOIN hosts h ON h.id = s.host_id
"""

HOSTS_CSV_EXPORT_SQL = """
SELECT h.address AS Address, h.name AS Hostname, h.os_name AS "OS Name",
       h.os_flavor AS "OS Flavor", h.purpose AS Purpose, h.mac AS MAC, h.info AS Info,
       h.comments AS Comments, coalesce(c.n, 0) AS "Open Services"
FROM hosts h LEFT JOIN (SELECT host_id, count(*) AS n FROM services WHERE state = 'open'
                        GROUP BY host_id) c ON c.host_id = h.id
"""

HOSTS_EXPORT_SCHEMA = T.StructType([
    T.StructField("Address", T.StringType()), T.StructField("Hostname", T.StringType()),
    T.StructField("OS Name", T.StringType()), T.StructField("OS Flavor", T.StringType()),
    T.StructField("Purpose", T.StringType()), T.StructField("MAC", T.StringType()),
    T.StructField("Info", T.StringType()), T.StructField("Comments", T.StringType()),
    T.StructField("Open Services", T.LongType())])

SERVICES_EXPORT_SCHEMA = T.StructType([
    T.StructField("Host", T.StringType()), T.StructField("Port", T.IntegerType()),
    T.StructField("Protocol", T.StringType()), T.StructField("Service", T.StringType()),
    T.StructField("State", T.StringType()), T.StructField("Banner", T.StringType())])

VULNS_EXPORT_SCHEMA = T.StructType([
    T.StructField("Host", T.StringType()), T.StructField("Hostname", T.StringType()),
    T.StructField("Port", T.IntegerType()), T.StructField("Vulnerability", T.StringType()),
    T.StructField("References", T.StringType()), T.StructField("Info", T.StringType())])


def inventory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals: hosts, open services, vulnerabilities."""
    return sr.inventory_totals(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                               table(spark, data_dir, "vulns"))


def os_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common OS names among hosts."""
    return sr.os_distribution(table(spark, data_dir, "hosts"), 10)


def top_open_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent open (port, service name) pairs."""
    return sr.top_open_ports(table(spark, data_dir, "services"), 10)


def host_search(spark: SparkSession, data_dir: str, os_name: str = "Microsoft Windows",
                purpose: str = "", search: str = "corp") -> DataFrame:
    """Hosts by OS, purpose and free text, with open-service counts."""
    return sr.search_hosts(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                           os_name, purpose, search)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter choices of the search screens."""
    return sr.facet_values(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))


def host_lookup(spark: SparkSession, data_dir: str, address: str = "10.0.0.1") -> DataFrame:
    """Every host row with one address."""
    return sr.host_by_address(table(spark, data_dir, "hosts"), address)


def host_services(spark: SparkSession, data_dir: str, host_id: int = 1) -> DataFrame:
    """All services of one host, in any state."""
    return sr.host_services(table(spark, data_dir, "services"), host_id)


def host_vulns(spark: SparkSession, data_dir: str, host_id: int = 1) -> DataFrame:
    """All findings of one host with port and references."""
    return sr.host_vulns(table(spark, data_dir, "vulns"), table(spark, data_dir, "services"),
                         table(spark, data_dir, "vulns_refs"), table(spark, data_dir, "refs"),
                         host_id)


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open services, services and findings per host."""
    return sr.host_summary(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                           table(spark, data_dir, "vulns"))


def service_search(spark: SparkSession, data_dir: str, state: str = "open", proto: str = "tcp",
                   ports: str = "22, x,80", name: str = "", search: str = "ssh") -> DataFrame:
    """Services by state, protocol, port list, name and free text."""
    return sr.search_services(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                              state, proto, ports, name, search)


def distinct_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique addresses, ports and address:port pairs of a service search."""
    return sr.distinct_values(service_search(spark, data_dir))


def vuln_ref_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finding's reference names as one list."""
    return sr.vuln_ref_lists(table(spark, data_dir, "vulns"), table(spark, data_dir, "vulns_refs"),
                             table(spark, data_dir, "refs"))


def vuln_search(spark: SparkSession, data_dir: str, search: str = "tls",
                ref: str = "cve-2019") -> DataFrame:
    """Findings by free text and reference, listing all references."""
    return sr.search_vulns(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                           table(spark, data_dir, "vulns"), table(spark, data_dir, "vulns_refs"),
                           table(spark, data_dir, "refs"), search, ref)


def host_list_page(spark: SparkSession, data_dir: str, size: int = 100,
                   number: int = 3) -> DataFrame:
    """One page of the host list in address order."""
    return sr.host_list_page(table(spark, data_dir, "hosts"), size, number)


def approx_open_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per open (port, protocol)."""
    return sr.approx_open_host_counts(table(spark, data_dir, "hosts"),
                                      table(spark, data_dir, "services"))


def services_export_rows(hosts: DataFrame, services: DataFrame) -> DataFrame:
    j = services.join(hosts.select(F.col("id").alias("host_id"), "address"), "host_id")
    return j.select(F.col("address").alias("Host"), F.col("port").alias("Port"),
                    F.col("proto").alias("Protocol"), F.col("name").alias("Service"),
                    F.col("state").alias("State"), F.col("info").alias("Banner"))


def vulns_export_rows(hosts: DataFrame, services: DataFrame, vulns: DataFrame,
                      vulns_refs: DataFrame, refs: DataFrame) -> DataFrame:
    v = vulns.join(hosts.select(F.col("id").alias("host_id"), "address",
                                F.col("name").alias("hostname")), "host_id")
    lists = sr.ref_name_lists(vulns_refs, refs).withColumnRenamed("vuln_id", "id")
    # findings about a whole host have no service: their own ids spread them over the tasks
    of_service = (F.coalesce(v["service_id"], v["id"]) == F.col("service")) & v["service_id"].isNotNull()
    j = (v.join(services.select(F.col("id").alias("service"), "port"), of_service, "left")
         .join(lists, "id", "left"))
    return j.select(F.col("address").alias("Host"), F.col("hostname").alias("Hostname"),
                    F.col("port").alias("Port"), F.col("name").alias("Vulnerability"),
                    F.col("refs").alias("References"), F.col("info").alias("Info"))


def services_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        single_file: bool = True) -> DataFrame:
    """Export services with host address to one CSV file ordered by address
    (network order) and port; returns the rows read back from the file."""
    rows = services_export_rows(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))
    path = f"{out_dir or new_work_dir(spark, 'export')}/services.csv"
    ranges = write_csv(rows, path, [ip_sort_key(F.col("Host")), F.col("Port")], single_file)
    return read_csv_export(spark, path, SERVICES_EXPORT_SCHEMA, ranges)


def vulns_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     single_file: bool = True) -> DataFrame:
    """Export findings with host, port and references to one CSV file
    ordered by address (network order) and finding name."""
    rows = vulns_export_rows(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"),
                             table(spark, data_dir, "vulns"), table(spark, data_dir, "vulns_refs"),
                             table(spark, data_dir, "refs"))
    path = f"{out_dir or new_work_dir(spark, 'export')}/vulns.csv"
    ranges = write_csv(rows, path, [ip_sort_key(F.col("Host")), F.col("Vulnerability")], single_file)
    return read_csv_export(spark, path, VULNS_EXPORT_SCHEMA, ranges)


def hosts_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     single_file: bool = True) -> DataFrame:
    """Export every host with its open-service count to one CSV file ordered
    by address (network order); returns the rows read back from the file."""
    hosts = sr.search_hosts(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"))
    rows = hosts.select(*[F.col(c).alias(n) for c, n in [
        ("address", "Address"), ("name", "Hostname"), ("os_name", "OS Name"),
        ("os_flavor", "OS Flavor"), ("purpose", "Purpose"), ("mac", "MAC"), ("info", "Info"),
        ("comments", "Comments"), ("service_count", "Open Services")]])
    path = f"{out_dir or new_work_dir(spark, 'export')}/hosts.csv"
    ranges = write_csv(rows, path, [ip_sort_key(F.col("Address")), F.col("Hostname")], single_file)
    return read_csv_export(spark, path, HOSTS_EXPORT_SCHEMA, ranges)
