"""Analytics over saved scanner API responses.

Each saved response is a row ``(doc_type, scan_id, host_id, plugin_id,
hostname, body)`` whose key columns are the keys the request carried and
whose ``body`` is the JSON document.  Bodies are parsed with explicit
schemas (``from_json``); exactly repeated documents count once.  What a
scanner client did one request per host becomes joins over these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.functions.columns import duration_text, epoch_to_text

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

_HOST_ENTRY = T.StructType([T.StructField("host_id", L), T.StructField("hostname", S)])
SCAN_BODY = T.StructType([
    T.StructField("info", T.StructType([
        T.StructField("name", S), T.StructField("status", S),
        T.StructField("scan_start", L), T.StructField("scan_end", L)])),
    T.StructField("hosts", T.ArrayType(_HOST_ENTRY)),
    T.StructField("comphosts", T.ArrayType(_HOST_ENTRY)),
    T.StructField("compliance", T.ArrayType(T.StructType([T.StructField("plugin_id", L)]))),
])
HOST_BODY = T.StructType([T.StructField("vulnerabilities", T.ArrayType(T.StructType([
    T.StructField("plugin_id", L), T.StructField("plugin_name", S),
    T.StructField("severity", I)])))])
PLUGIN_BODY = T.StructType([
    T.StructField("name", S),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("attribute_name", S), T.StructField("attribute_value", S)]))),
])
OUTPUT_BODY = T.StructType([T.StructField("outputs", T.ArrayType(
    T.StructType([T.StructField("plugin_output", S)])))])
TRAIL_BODY = T.StructType([T.StructField("trails", T.ArrayType(
    T.StructType([T.StructField("output", S)])))])
SCAN_LIST_BODY = T.StructType([
    T.StructField("scans", T.ArrayType(T.StructType([
        T.StructField("id", L), T.StructField("name", S), T.StructField("folder_id", L),
        T.StructField("status", S)]))),
    T.StructField("folders", T.ArrayType(T.StructType([
        T.StructField("id", L), T.StructField("name", S), T.StructField("type", S)]))),
])


def docs_of(docs: DataFrame, doc_type: str, schema: T.StructType | None = None,
            distinct: bool = True) -> DataFrame:
    """Documents of one type, with ``b`` the parsed body.  ``distinct``
    removes exactly repeated documents; callers whose result is a set or an
    aggregate that repeats cannot change pass False and skip that shuffle of
    whole documents."""
    d = docs.filter(F.col("doc_type") == doc_type)
    if distinct:
        d = d.distinct()
    if schema is None:
        return d
    return d.withColumn("b", F.from_json(F.col("body"), schema))


def _empty(col: Column, dtype: str) -> Column:
    return F.coalesce(col, F.array().cast(dtype))


def scan_host_list(docs: DataFrame) -> DataFrame:
    """Hosts of each scan: ``hosts`` then ``comphosts`` in list order, one
    row per ``(scan_id, hostname)`` with the id of the last entry."""
    scans = docs_of(docs, "scan", SCAN_BODY, distinct=False)
    t = "array<struct<host_id:bigint,hostname:string>>"
    entries = F.concat(_empty(F.col("b.hosts"), t), _empty(F.col("b.comphosts"), t))
    e = scans.select("scan_id", F.posexplode(entries).alias("pos", "h"))
    return (e.groupBy("scan_id", F.col("h.hostname").alias("hostname"))
            .agg(F.max_by(F.col("h.host_id"), F.col("pos")).alias("host_id")))


def scan_host_entries(docs: DataFrame, distinct_docs: bool = True) -> DataFrame:
    """``(scan_id, pos, host_id, hostname)`` for every ``hosts`` entry of
    every scan document (comphosts excluded), repeats kept."""
    scans = docs_of(docs, "scan", SCAN_BODY, distinct=distinct_docs)
    e = scans.select("scan_id", F.posexplode(F.col("b.hosts")).alias("pos", "h"))
    return e.select("scan_id", "pos", F.col("h.host_id").alias("host_id"),
                    F.col("h.hostname").alias("hostname"))


def scan_host_vulns(docs: DataFrame) -> DataFrame:
    """``(scan_id, host_id, plugin_id)``: each host of a scan and the plugins
    its host document lists."""
    hosts = scan_host_entries(docs, distinct_docs=False).select("scan_id", "host_id").distinct()
    hd = docs_of(docs, "host", HOST_BODY, distinct=False)
    fired = hd.select("scan_id", "host_id",
                      F.explode(F.col("b.vulnerabilities")).alias("v")) \
        .select("scan_id", "host_id", F.col("v.plugin_id").alias("plugin_id"))
    return fired.join(hosts, ["scan_id", "host_id"], "left_semi").distinct()


def plugin_output_lookup(docs: DataFrame, plugin_id: int) -> DataFrame:
    """Saved output of one plugin for every scan host where it fired:
    one row per element of the output document's list, ``seq`` from 1."""
    fired = scan_host_vulns(docs).filter(F.col("plugin_id") == plugin_id) \
        .select("scan_id", "host_id")
    out = docs_of(docs, "output", OUTPUT_BODY).filter(F.col("plugin_id") == plugin_id)
    rows = out.join(fired, ["scan_id", "host_id"], "left_semi")
    return rows.select("scan_id", "host_id",
                       F.posexplode(F.col("b.outputs")).alias("pos", "o")).select(
        "scan_id", "host_id", (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("o.plugin_output").alias("output"))


def plugin_ids_used(docs: DataFrame) -> DataFrame:
    """Distinct plugin ids of host documents and scan compliance lists."""
    from_hosts = docs_of(docs, "host", HOST_BODY, distinct=False).select(
        F.explode(F.col("b.vulnerabilities.plugin_id")).alias("plugin_id"))
    from_scans = docs_of(docs, "scan", SCAN_BODY, distinct=False).select(
        F.explode(F.col("b.compliance.plugin_id")).alias("plugin_id"))
    return from_hosts.unionByName(from_scans).filter(F.col("plugin_id").isNotNull()).distinct()


def plugin_details(docs: DataFrame) -> DataFrame:
    """``(plugin_id, name, fname)`` of plugin documents with an attribute
    list; ``fname`` is the value of the last ``fname`` attribute."""
    p = docs_of(docs, "plugin", PLUGIN_BODY, distinct=False).filter(
        F.col("b.attributes").isNotNull())
    fnames = F.filter(F.col("b.attributes"), lambda a: a["attribute_name"] == "fname")
    d = p.select("plugin_id", F.col("b.name").alias("name"),
                 F.try_element_at(fnames, F.lit(-1))["attribute_value"].alias("fname"))
    return d.groupBy("plugin_id").agg(F.max(F.struct("name", "fname")).alias("d")).select(
        "plugin_id", "d.name", "d.fname")


def plugin_catalog(docs: DataFrame) -> DataFrame:
    """Resolve used plugin ids to name and script file name; ids without a
    plugin document (with attributes) are flagged ``found = false``."""
    ids = plugin_ids_used(docs)
    det = plugin_details(docs).withColumn("found", F.lit(True))
    return ids.join(det, "plugin_id", "left").select(
        "plugin_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "name", "fname")


def plugin_results(docs: DataFrame, plugin_ids: list[int]) -> DataFrame:
    """Per scan host and chosen plugin: each output (``Success`` when it
    has no text) and each audit-trail entry, with plugin name and file.
    Plugins without a plugin document give no rows."""
    plugins = F.broadcast(plugin_details(docs).filter(F.col("plugin_id").isin(*plugin_ids)))
    hosts = scan_host_entries(docs).drop("pos")
    outputs = docs_of(docs, "output", OUTPUT_BODY).filter(F.col("plugin_id").isin(*plugin_ids))
    trails = docs_of(docs, "trail", TRAIL_BODY).filter(F.col("plugin_id").isin(*plugin_ids))
    base = ["scan_id", "host_id", "hostname", "plugin_id", "name", "fname"]
    out_rows = (outputs.select("scan_id", "host_id", "plugin_id",
                               F.col("b.outputs").alias("items"))
                .join(plugins, "plugin_id").join(hosts, ["scan_id", "host_id"])
                .select(*base, F.lit("output").alias("kind"),
                        F.posexplode("items").alias("pos", "o"))
                .select(*base, "kind", (F.col("pos") + 1).cast("int").alias("seq"),
                        F.coalesce(F.col("o.plugin_output"), F.lit("Success")).alias("text")))
    trail_rows = (trails.select("scan_id", "hostname", "plugin_id",
                                F.col("b.trails").alias("items"))
                  .join(plugins, "plugin_id").join(hosts, ["scan_id", "hostname"])
                  .select(*base, F.lit("trail").alias("kind"),
                          F.posexplode("items").alias("pos", "o"))
                  .select(*base, "kind", (F.col("pos") + 1).cast("int").alias("seq"),
                          F.col("o.output").alias("text")))
    return out_rows.unionByName(trail_rows)


def compliance_results(docs: DataFrame) -> DataFrame:
    """Every (compliance host, compliance plugin) pair of each scan with the
    saved compliance detail as compact JSON with sorted keys (NULL if no
    document).

    Compliance hosts are spread by ``(scan_id, host_id)`` before each gets its plugins, so
    the host x plugin expansion of a large scan is not left to the task that read the scan.
    """
    scans = docs_of(docs, "scan", SCAN_BODY)
    t = "array<struct<host_id:bigint,hostname:string>>"
    hosts = scans.select("scan_id", F.explode(_empty(F.col("b.comphosts"), t)).alias("h"),
                         F.col("b.compliance.plugin_id").alias("plugins")) \
        .select("scan_id", F.col("h.host_id").alias("host_id"),
                F.col("h.hostname").alias("hostname"), "plugins").repartition("scan_id", "host_id")
    detail = docs_of(docs, "compliance").select(
        "scan_id", "host_id", "plugin_id",
        F.to_json(F.expr("variant_get(try_parse_json(body), '$.detail')")).alias("detail"))
    pairs = hosts.select("scan_id", "host_id", "hostname", F.explode("plugins").alias("plugin_id"))
    return pairs.join(detail, ["scan_id", "host_id", "plugin_id"], "left").select(
        "scan_id", "host_id", "hostname", "plugin_id", "detail")


def scan_list_entries(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct scan entries and folder entries of all scan-list documents."""
    lists = docs_of(docs, "scan_list", SCAN_LIST_BODY, distinct=False)
    scans = lists.select(F.explode(F.col("b.scans")).alias("s")).select("s.*").distinct()
    folders = lists.select(F.explode(F.col("b.folders")).alias("f")).select("f.*").distinct()
    return scans, folders


def scan_infos(docs: DataFrame) -> DataFrame:
    """``(scan_id, i)``: name, status, start and end of every saved scan."""
    scans = docs_of(docs, "scan", SCAN_BODY, distinct=False).select("scan_id", F.col("b.info").alias("i"))
    # copies of a scan can differ: a finished one replaces its running copy
    newest = F.struct("i.scan_end", "i.scan_start", "i.status", "i.name")
    return scans.groupBy("scan_id").agg(F.max_by("i", newest).alias("i"))


def scan_summary(docs: DataFrame, name: str | None = None, folder_id: int | None = None,
                 status: str | None = None) -> DataFrame:
    """Saved scans with status, folder, start, end and duration in the
    console's display format (UTC), optionally filtered by exact name,
    folder id and status."""
    one = scan_infos(docs)
    entries, _ = scan_list_entries(docs)
    folder = entries.groupBy(F.col("id").alias("scan_id")).agg(
        F.max("folder_id").alias("folder_id"))
    j = one.join(folder, "scan_id", "left")
    if name:
        j = j.filter(F.col("i.name") == name)
    if folder_id is not None:
        j = j.filter(F.col("folder_id") == folder_id)
    if status:
        j = j.filter(F.col("i.status") == status)
    start, end = F.col("i.scan_start"), F.col("i.scan_end")
    return j.select("scan_id", F.col("i.name").alias("name"), F.col("i.status").alias("status"),
                    "folder_id", epoch_to_text(start).alias("start"),
                    F.when(end.isNotNull(), epoch_to_text(end)).alias("end"),
                    duration_text(start, end).alias("duration"))


def export_manifest(docs: DataFrame, fmt: str = "nessus",
                    include_trash: bool = False) -> DataFrame:
    """Target paths for downloading completed scans: ``folder/name_id.fmt``
    with slashes and backslashes in the file name replaced by '_' and outer
    white space removed; trash folders only when asked."""
    scans, folders = scan_list_entries(docs)
    f = folders.select(F.col("id").alias("folder_id"), F.col("name").alias("folder"),
                       F.col("type").alias("ftype"))
    if not include_trash:
        f = f.filter(~F.col("ftype").eqNullSafe("trash"))
    done = scans.filter(F.col("status") == "completed")
    j = done.join(f, "folder_id")
    raw = F.concat(F.col("name"), F.lit("_"), F.col("id").cast("string"), F.lit("." + fmt))
    fname = F.regexp_replace(F.translate(raw, "\\/", "__"), r"(?U)^\s+|\s+$", "")
    return j.select(F.col("id").alias("scan_id"),
                    F.concat(F.col("folder"), F.lit("/"), fname).alias("path"),
                    "folder").distinct()


def export_folders(docs: DataFrame, include_trash: bool = False) -> DataFrame:
    """Names of all scanner folders, also those without completed scans."""
    _, folders = scan_list_entries(docs)
    wanted = F.lit(include_trash) | ~F.col("type").eqNullSafe("trash")
    return folders.filter(wanted & F.col("name").isNotNull()).select("name").distinct()


def saved_findings(docs: DataFrame) -> DataFrame:
    """Findings of all completed scans outside the trash: one row per scan, address and plugin.

    An address is the host name the scanner lists.  Of several entries the most severe counts.
    ``outputs`` are the plugin's distinct texts for the host, in order.
    """
    key = ["scan_id", "host_id", "plugin_id"]
    hosts = scan_host_list(docs).join(export_manifest(docs).select("scan_id").distinct(), "scan_id", "left_semi")
    found = docs_of(docs, "host", HOST_BODY, distinct=False).select(
        "scan_id", "host_id", F.explode("b.vulnerabilities").alias("v")).select("scan_id", "host_id", "v.*") \
        .where("plugin_id is not null").groupBy(*key).agg(F.max(F.struct("severity", "plugin_name")).alias("v"))
    texts = docs_of(docs, "output", OUTPUT_BODY, distinct=False).select(
        *key, F.explode("b.outputs.plugin_output").alias("text")) \
        .groupBy(*key).agg(F.array_sort(F.collect_set("text")).alias("outputs"))
    ends = scan_infos(docs).select("scan_id", F.timestamp_seconds("i.scan_end").alias("scan_end"))
    return found.join(hosts, ["scan_id", "host_id"]).join(texts, key, "left").join(ends, "scan_id", "left").select(
        "scan_id", F.col("hostname").alias("address"), "plugin_id", "v.plugin_name", "v.severity",
        _empty(F.col("outputs"), "array<string>").alias("outputs"), "scan_end")


def saved_finding_items(findings: DataFrame) -> DataFrame:
    """Saved findings as Nessus items; they name no port, so all belong to the host."""
    unknown = F.lit(None).cast("string")
    return findings.where("address is not null").select(
        F.col("scan_id").cast("string").alias("file_name"), "scan_end", "address", unknown.alias("fqdn"),
        F.lit("Unknown").alias("os_name"), F.lit(0).alias("port"), F.lit("tcp").alias("proto"), "plugin_id", "plugin_name",
        "severity", unknown.alias("compliance_check"), F.array_join("outputs", "\n").alias("info"),
        F.array(F.concat(F.lit("NSS-"), F.col("plugin_id").cast("string"))).alias("refs"),
        unknown.alias("mac"), unknown.alias("svc_name"))


SEVERITY_LEVELS = ["info", "low", "medium", "high", "critical"]
"""Scanner severity 0..4, in order."""


def scan_severity_summary(docs: DataFrame) -> DataFrame:
    """Per scan: hosts with a host document, findings per severity level
    (0 info .. 4 critical) and distinct plugins, from the host documents
    of the scan's listed hosts.  Pre-aggregated per scan in each task."""
    hosts = scan_host_entries(docs, distinct_docs=False).select("scan_id", "host_id").distinct()
    hd = docs_of(docs, "host", HOST_BODY).join(hosts, ["scan_id", "host_id"], "left_semi")
    v = hd.select("scan_id", "host_id", F.explode_outer(F.col("b.vulnerabilities")).alias("v"))
    sev = F.col("v.severity")
    return v.groupBy("scan_id").agg(
        F.countDistinct("host_id").alias("hosts"),
        *[F.count_if(sev == i).alias(name) for i, name in enumerate(SEVERITY_LEVELS)],
        F.countDistinct("v.plugin_id").alias("plugins"))


def scan_status_counts(docs: DataFrame) -> DataFrame:
    """Number of saved scans per status (``running`` ones are still in
    progress), one scan per distinct scan id."""
    summary = scan_summary(docs)
    return summary.groupBy("status").agg(F.count("*").alias("scans"))
