"""Scanner-export analytics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import scans as sc
from hostlens.operators.imports import nessus_inventory
from hostlens.plans.common import table
from hostlens.session import new_work_dir
from hostlens.sinks.snapshots import new_snapshot_path, publish, written

_HOSTS_T = '[{"host_id":"BIGINT","hostname":"VARCHAR"}]'

SCAN_HOST_LIST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM scanner_docs WHERE doc_type = 'scan'),
e AS (
  SELECT scan_id, unnest(coalesce(j.hosts, []) || coalesce(j.comphosts, [])) AS h,
         generate_subscripts(coalesce(j.hosts, []) || coalesce(j.comphosts, []), 1) AS pos
  FROM (SELECT scan_id, json_transform(body, '{{"hosts":{_HOSTS_T},"comphosts":{_HOSTS_T}}}') AS j
        FROM d))
SELECT scan_id, h.hostname AS hostname, arg_max(h.host_id, pos) AS host_id
FROM e GROUP BY scan_id, h.hostname
"""

SCAN_HOST_VULNS_SQL = f"""
WITH s AS (SELECT DISTINCT scan_id, unnest(json_transform(body, '{{"hosts":{_HOSTS_T}}}').hosts)
                  .host_id AS host_id
           FROM (SELECT DISTINCT * FROM scanner_docs WHERE doc_type = 'scan')),
h AS (SELECT scan_id, host_id,
             unnest(json_transform(body, '{{"vulnerabilities":[{{"plugin_id":"BIGINT"}}]}}')
                    .vulnerabilities).plugin_id AS plugin_id
      FROM (SELECT DISTINCT * FROM scanner_docs WHERE doc_type = 'host'))
SELECT DISTINCT h.scan_id, h.host_id, h.plugin_id FROM h
JOIN s ON s.scan_id = h.scan_id AND s.host_id = h.host_id
"""

PLUGIN_OUTPUT_LOOKUP_SQL = f"""
WITH f AS (SELECT DISTINCT scan_id, host_id FROM ({SCAN_HOST_VULNS_SQL}) WHERE plugin_id = 41028),
o AS (SELECT DISTINCT * FROM scanner_docs WHERE doc_type = 'output' AND plugin_id = 41028),
x AS (SELECT o.scan_id, o.host_id,
             json_transform(o.body, '{{"outputs":[{{"plugin_output":"VARCHAR"}}]}}').outputs AS l
      FROM o JOIN f ON f.scan_id = o.scan_id AND f.host_id = o.host_id)
SELECT scan_id, host_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS seq,
       unnest(l).plugin_output AS output
FROM x
"""

_PLUGIN_T = '{"name":"VARCHAR","attributes":[{"attribute_name":"VARCHAR","attribute_value":"VARCHAR"}]}'

PLUGIN_CATALOG_SQL = f"""
WITH ids AS (
  SELECT DISTINCT plugin_id FROM (
    SELECT unnest(json_transform(body, '{{"vulnerabilities":[{{"plugin_id":"BIGINT"}}]}}')
                  .vulnerabilities).plugin_id AS plugin_id
    FROM scanner_docs WHERE doc_type = 'host'
    UNION ALL
    SELECT unnest(json_transform(body, '{{"compliance":[{{"plugin_id":"BIGINT"}}]}}')
                  .compliance).plugin_id
    FROM scanner_docs WHERE doc_type = 'scan') WHERE plugin_id IS NOT NULL),
p AS (
  SELECT plugin_id, max(j.name) AS name,
    max(list_filter(j.attributes, lambda a: a.attribute_name = 'fname')[-1].attribute_value) AS fname
  FROM (SELECT plugin_id, json_transform(body, '{_PLUGIN_T}') AS j
        FROM scanner_docs WHERE doc_type = 'plugin')
  WHERE j.attributes IS NOT NULL GROUP BY plugin_id)
SELECT ids.plugin_id, p.plugin_id IS NOT NULL AS found, p.name, p.fname
FROM ids LEFT JOIN p ON p.plugin_id = ids.plugin_id
"""

SCAN_SUMMARY_SQL = """
WITH d AS (SELECT scan_id, json_transform(body, '{"info":{"name":"VARCHAR","status":"VARCHAR",
    "scan_start":"BIGINT","scan_end":"BIGINT"}}').info AS i FROM scanner_docs WHERE doc_type = 'scan'),
s AS (SELECT scan_id, i FROM d QUALIFY 1 = row_number() OVER (PARTITION BY scan_id ORDER BY
    i.scan_end DESC NULLS LAST, i.scan_start DESC NULLS LAST, i.status DESC NULLS LAST, i.name DESC NULLS LAST)),
l AS (SELECT e.id AS scan_id, max(e.folder_id) AS folder_id FROM (
    SELECT unnest(json_transform(body, '{"scans":[{"id":"BIGINT","folder_id":"BIGINT"}]}').scans)
      AS e FROM scanner_docs WHERE doc_type = 'scan_list') GROUP BY e.id)
SELECT s.scan_id, i.name, i.status, l.folder_id,
  strftime(make_timestamp(i.scan_start * 1000000), '%Y/%m/%d %H:%M:%S') AS start,
  strftime(make_timestamp(i.scan_end * 1000000), '%Y/%m/%d %H:%M:%S') AS "end",
  CASE WHEN i.scan_end IS NOT NULL AND i.scan_start IS NOT NULL THEN
    CAST((i.scan_end - i.scan_start) // 60 AS VARCHAR) || ':' ||
    lpad(CAST((i.scan_end - i.scan_start) % 60 AS VARCHAR), 2, '0') END AS duration
FROM s LEFT JOIN l ON l.scan_id = s.scan_id
"""

SCAN_EXPORT_MANIFEST_SQL = """
WITH lists AS (SELECT json_transform(body, '{"scans":[{"id":"BIGINT","name":"VARCHAR",
    "folder_id":"BIGINT","status":"VARCHAR"}],"folders":[{"id":"BIGINT","name":"VARCHAR",
    "type":"VARCHAR"}]}') AS j FROM scanner_docs WHERE doc_type = 'scan_list'),
sc AS (SELECT DISTINCT unnest(j.scans, recursive := true) FROM lists),
fo AS (SELECT DISTINCT unnest(j.folders, recursive := true) FROM lists)
SELECT DISTINCT sc.id AS scan_id,
  fo.name || '/' || trim(replace(replace(sc.name || '_' || CAST(sc.id AS VARCHAR) || '.nessus',
                                         '\\', '_'), '/', '_')) AS path
FROM sc JOIN fo ON fo.id = sc.folder_id
WHERE sc.status = 'completed' AND fo.type IS DISTINCT FROM 'trash'
"""

SCAN_SEVERITY_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT scan_id, unnest(json_transform(body, '{{"hosts":{_HOSTS_T}}}').hosts)
                  .host_id AS host_id
           FROM scanner_docs WHERE doc_type = 'scan'),
h AS (SELECT DISTINCT d.* FROM scanner_docs d JOIN s ON s.scan_id = d.scan_id
        AND s.host_id = d.host_id WHERE d.doc_type = 'host'),
l AS (SELECT scan_id, host_id, json_transform(body,
        '{{"vulnerabilities":[{{"plugin_id":"BIGINT","severity":"INTEGER"}}]}}').vulnerabilities
        AS l FROM h),
v AS (SELECT scan_id, host_id,
        unnest(CASE WHEN len(coalesce(l, [])) = 0 THEN [NULL] ELSE l END) AS v FROM l)
SELECT scan_id, count(DISTINCT host_id) AS hosts,
  count(*) FILTER (WHERE v.severity = 0) AS info, count(*) FILTER (WHERE v.severity = 1) AS low,
  count(*) FILTER (WHERE v.severity = 2) AS medium, count(*) FILTER (WHERE v.severity = 3) AS high,
  count(*) FILTER (WHERE v.severity = 4) AS critical, count(DISTINCT v.plugin_id) AS plugins
FROM v GROUP BY scan_id
"""

SAVED_SCANS_IMPORT_SQL = f"""
WITH h AS (
  SELECT * FROM ({SCAN_HOST_LIST_SQL}) WHERE scan_id IN (SELECT scan_id FROM ({SCAN_EXPORT_MANIFEST_SQL}))),
v AS (
  SELECT scan_id, host_id, unnest(json_transform(body, '{{"vulnerabilities":[{{"plugin_id":"BIGINT",
    "plugin_name":"VARCHAR","severity":"INTEGER"}}]}}').vulnerabilities, recursive := true)
  FROM scanner_docs WHERE doc_type = 'host'),
one AS (
  SELECT h.scan_id, h.hostname, h.host_id, plugin_id, plugin_name, severity
  FROM h JOIN v ON v.scan_id = h.scan_id AND v.host_id = h.host_id WHERE plugin_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY h.scan_id, h.hostname, plugin_id
    ORDER BY severity DESC NULLS LAST, plugin_name DESC NULLS LAST)),
o AS (
  SELECT scan_id, host_id, plugin_id, list_sort(list(DISTINCT t)) AS outputs FROM (
    SELECT scan_id, host_id, plugin_id,
      unnest(json_transform(body, '{{"outputs":[{{"plugin_output":"VARCHAR"}}]}}').outputs).plugin_output AS t
    FROM scanner_docs WHERE doc_type = 'output') WHERE t IS NOT NULL GROUP BY ALL),
e AS (
  SELECT scan_id, max(json_transform(body, '{{"info":{{"scan_end":"BIGINT"}}}}').info.scan_end) AS t
  FROM scanner_docs WHERE doc_type = 'scan' GROUP BY scan_id)
SELECT one.scan_id, hostname, one.plugin_id, plugin_name, severity, coalesce(outputs, []), to_timestamp(e.t)
FROM one LEFT JOIN o ON o.scan_id = one.scan_id AND o.host_id = one.host_id AND o.plugin_id = one.plugin_id
LEFT JOIN e ON e.scan_id = one.scan_id
"""

SCAN_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS scans FROM ({SCAN_SUMMARY_SQL}) GROUP BY status"

RESULT_PLUGINS = [41028, 10079, 20007]


def scan_host_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts of each saved scan, one row per hostname, last id winning."""
    return sc.scan_host_list(table(spark, data_dir, "scanner_docs"))


def scan_host_vulns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scanned host id and the plugins that fired on it."""
    return sc.scan_host_vulns(table(spark, data_dir, "scanner_docs"))


def plugin_output_lookup(spark: SparkSession, data_dir: str, plugin_id: int = 41028) -> DataFrame:
    """Saved output of one plugin for every host where it fired."""
    return sc.plugin_output_lookup(table(spark, data_dir, "scanner_docs"), plugin_id)


def plugin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plugin ids used in saved scans with name and script file name."""
    return sc.plugin_catalog(table(spark, data_dir, "scanner_docs"))


def plugin_results(spark: SparkSession, data_dir: str,
                   plugin_ids: list[int] = RESULT_PLUGINS) -> DataFrame:
    """Outputs and audit trails of chosen plugins per scanned host."""
    return sc.plugin_results(table(spark, data_dir, "scanner_docs"), plugin_ids)


def compliance_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance result of every compliance host and plugin of each scan."""
    return sc.compliance_results(table(spark, data_dir, "scanner_docs"))


def scan_summary(spark: SparkSession, data_dir: str, name: str | None = None,
                 folder_id: int | None = None, status: str | None = None) -> DataFrame:
    """Saved scans with status, folder, start, end and duration."""
    return sc.scan_summary(table(spark, data_dir, "scanner_docs"), name=name, folder_id=folder_id,
                           status=status)


def scan_export_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         fmt: str = "nessus", include_trash: bool = False) -> DataFrame:
    """Plan the bulk download of completed scans and create one output
    folder per scanner folder (trash only when included)."""
    docs = table(spark, data_dir, "scanner_docs")
    manifest = sc.export_manifest(docs, fmt, include_trash)
    root = out_dir or new_work_dir(spark, "downloads")
    # the folder list is one name per scanner folder: small by nature
    folders = [r["name"] for r in sc.export_folders(docs, include_trash).collect()]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in folders:
        if ".." in name.split("/"):
            raise ValueError(f"folder {name!r} leads out of the download folder")
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
        path.getFileSystem(conf).mkdirs(path)
    return manifest.select("scan_id", "path")


def saved_scans_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the findings of completed scans from saved scanner responses, for scans that were
    never exported as files, and publish hosts, vulns and their references as inventory tables."""
    root = out_dir or new_work_dir(spark, "saved-scans")
    findings = written(sc.saved_findings(table(spark, data_dir, "scanner_docs")), new_snapshot_path(root, "findings"))
    tables = nessus_inventory(sc.saved_finding_items(findings))
    publish(spark, new_snapshot_path(root), {name: tables[name] for name in ("hosts", "vulns", "refs", "vulns_refs")},
            sort_within={"hosts": ["id"], "vulns": ["host_id", "id"]})
    return findings


def scan_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved scan: hosts, findings per severity level and distinct plugins."""
    return sc.scan_severity_summary(table(spark, data_dir, "scanner_docs"))


def scan_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of saved scans per status, e.g. how many are still running."""
    return sc.scan_status_counts(table(spark, data_dir, "scanner_docs"))
