"""Findings: insecure protocols, outdated services, scanner-plugin findings,
critical groups, compliance failures and data-quality checks.

Each family is evaluated in one pass over its large input: all checks of a
family are literal predicates in one projection that yields the array of
checks a row meets, which is then exploded.  Plugin catalogs are literal
lists; the plugin of a finding is the ``NSS-<id>`` reference it links to.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.patterns import like, like_all

# ---------------------------------------------------------------- catalogs

# Insecure-protocol checks: (check, service-name LIKE, port, banner LIKE,
# requires state 'open').  None means "no condition".
INSECURE_CHECKS = [
    ("P1", "%elnet%", 23, None),
    ("P2", "%elnet%", "not 23", "%elnet%"),
    ("P3", "%ftp%", 21, None),
    ("P4", "%tftp%", 69, None),
    ("P5", "%finger%", 79, None),
    ("P6", "%chargen%", 19, None),
    ("P7", "%rlogin%", 513, None),
    ("P8", "%pop%", None, None),
    ("P9", None, None, "%VNC%rotocol%"),
    ("P10", "%imap%", None, None),
    ("P11", None, None, "%SSH%rotocol%1.%"),
    ("P12", "%snmp%", None, None),
]
INSECURE_TITLES = {
    "P1": "Telnet", "P2": "Telnet on another port", "P3": "FTP", "P4": "TFTP",
    "P5": "Finger", "P6": "Chargen", "P7": "Rlogin", "P8": "POP", "P9": "VNC",
    "P10": "IMAP", "P11": "SSH protocol 1", "P12": "SNMP v1/2 with default community",
}
SSH1_LABEL = "SSHv1"
SNMP_LABEL = "SNMPv1/2"
SNMP_COMMUNITY_PLUGIN = 41028

# Outdated server software: (check, port, service-name LIKE, banner LIKE).
OUTDATED_CHECKS = [
    ("O1", 1433, None, "%SQL%Server%2016%"),
    ("O2", 1433, None, "%SQL%Server%2008%"),
    ("O3", 6666, "%tbd%", "%tbdL%tbd%tbd%"),
]
OUTDATED_TITLES = {"O1": "SQL Server 2016", "O2": "SQL Server 2008",
                   "O3": "Placeholder check"}

# Common weaknesses, as scanner plugin ids.
COMMON_PLUGINS = [10079, 41028, 26925, 54581, 42256, 10172, 35029, 35372, 10595, 12217,
                  10539, 20007, 57582, 12107, 34460, 47709, 11459, 11422, 10249, 11040,
                  19552, 11026, 40477]

# Critical remote-exploit plugins reported per service.
CRITICAL_SERVICE_PLUGINS = [63522, 44110, 26187, 77823]

# Critical groups: (label, qualifier, plugin ids).
CRITICAL_GROUPS = [
    ("MS08-067", "?", [34476, 34821, 34477]),
    ("MS06-040", "?", [22182, 22194]),
    ("MS03-026", "?", [11790, 11808]),
    ("Adobe-", "PDF", [47164, 47165, 48374, 48375]),
    ("Java-Atomic", "Windows", [57959, 64847, 66806]),
    ("Java-Atomic", "UNIX", [57956, 57961, 57991, 58084, 58130, 58148, 58179, 58605, 58606,
                             58840, 58866, 64164, 68459, 68487]),
    ("MS05-039", "?", [19402, 19408]),
]

# Unix compliance checks: every banner pattern must match one vuln's output.
COMPLIANCE_NAME = "%nix%ompliance%"
COMPLIANCE_CHECKS = [
    ("K1", ["%8.3%Account%Expiration%", "%Remote%",
            '%Password length%than equal %." : [FAILED]%']),
    ("K2", ["%8.3%Account%Expiration%", "%Remote%",
            '%Maximum Password Age less than equal 90." : [FAILED]%']),
    ("K3", ["%GEN001020%", "%3.2.1.38%", "%FAIL & root <> console%"]),
    ("K4", ["%hosts.equiv%", "%3.2.1.85%", "%hosts.equiv%[FAILED]%"]),
]
COMPLIANCE_TITLES = {"K1": "Password length", "K2": "Password age",
                     "K3": "Remote root login (unconfirmed)", "K4": "hosts.equiv trust"}
NOT_MICROSOFT = "%icrosoft%"
UNPRIVILEGED_PATTERN = "%audit check is not running as root%"
FAILED_AUTH_PLUGIN = 21745
REVIEW_OS_NAME = "Zebra Printer"


@dataclass(frozen=True)
class Findings:
    """Inventory tables that findings read."""

    hosts: DataFrame
    services: DataFrame
    vulns: DataFrame
    refs: DataFrame
    vulns_refs: DataFrame


# ------------------------------------------------------------------ helpers

def vulns_with_plugins(vulns_refs: DataFrame, refs: DataFrame,
                       plugin_ids: list[int]) -> DataFrame:
    """``(vuln_id, plugin_id)`` for each link to a ref named ``NSS-<id>`` of a
    wanted plugin.  The wanted names are literals pushed into the refs scan;
    a name repeated under several ref ids counts under each."""
    names = [f"NSS-{p}" for p in plugin_ids]
    wanted = (refs.filter(F.col("name").isin(*names))
              .select(F.col("id").alias("ref_id"),
                      F.expr("try_cast(substring(name, 5) AS BIGINT)").alias("plugin_id")))
    return vulns_refs.join(wanted, "ref_id").select("vuln_id", "plugin_id").distinct()


def _host_cols(hosts: DataFrame) -> DataFrame:
    return hosts.select(F.col("id").alias("_hid"), "address",
                        F.col("name").alias("host_name"), "os_name")


def _not_microsoft(os_name: Column) -> Column:
    return ~like(os_name, NOT_MICROSOFT)


def _array_of_hits(pairs: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(c, F.lit(k)) for k, c in pairs]), lambda x: x.isNotNull())


# ----------------------------------------------------------------- services

def snmp_community_addresses(f: Findings) -> DataFrame:
    """Addresses of hosts holding a vuln of the SNMP default-community plugin."""
    v = vulns_with_plugins(f.vulns_refs, f.refs, [SNMP_COMMUNITY_PLUGIN]) \
        .select(F.col("vuln_id").alias("id"))
    host_ids = f.vulns.join(v, "id", "left_semi").select(F.col("host_id").alias("id")).distinct()
    return f.hosts.join(host_ids, "id", "left_semi").select("address").distinct()


def insecure_protocol_hits(f: Findings, extra_host_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per (service row, check met): ``host_id, check, address,
    host_name, service, port, os_name`` plus any extra host columns.

    All checks but P12 need state ``open``; P12 also needs the host's address
    to carry the SNMP default-community finding.  Services join their host
    on ``host_id``; orphans drop.
    """
    name, port, info = F.col("name"), F.col("port"), F.col("info")
    is_open = F.col("state") == "open"
    pairs = []
    for check, name_pat, port_val, info_pat in INSECURE_CHECKS:
        cond = F.lit(True) if check == "P12" else is_open
        if name_pat:
            cond = cond & like(name, name_pat)
        if port_val == "not 23":
            cond = cond & (port != 23)
        elif port_val is not None:
            cond = cond & (port == port_val)
        if info_pat:
            cond = cond & like(info, info_pat)
        pairs.append((check, F.coalesce(cond, F.lit(False))))
    # only the few services that meet a check are shuffled to their hosts
    met = f.services.select("host_id", "name", "port", F.explode(_array_of_hits(pairs)).alias("check"))
    snmp = snmp_community_addresses(f).withColumn("_snmp", F.lit(True))
    hosts = f.hosts.join(snmp, "address", "left").select(
        F.col("id").alias("host_id"), "address", F.col("name").alias("host_name"), "os_name", "_snmp",
        *extra_host_cols)
    hits = met.join(hosts, "host_id").filter((F.col("check") != "P12") | F.col("_snmp"))
    service = (F.when(F.col("check") == "P11", F.lit(SSH1_LABEL))
               .when(F.col("check") == "P12", F.lit(SNMP_LABEL)).otherwise(F.col("name")))
    return hits.select("host_id", "check", "address", "host_name", service.alias("service"),
                       "port", "os_name", *extra_host_cols)


def insecure_protocols(f: Findings, extra_host_cols: tuple[str, ...] = ()) -> DataFrame:
    """Services exposing insecure protocols, one row per distinct
    ``(check, address, host_name, service, port, os_name)`` (plus extras).
    One service may appear under several checks."""
    return insecure_protocol_hits(f, extra_host_cols).drop("host_id").distinct()


def outdated_services(f: Findings) -> DataFrame:
    """Open services running outdated server software (checks O1-O3)."""
    name, port, info = F.col("name"), F.col("port"), F.col("info")
    pairs = []
    for check, port_val, name_pat, info_pat in OUTDATED_CHECKS:
        cond = port == port_val
        if name_pat:
            cond = cond & like(name, name_pat)
        cond = cond & like(info, info_pat)
        pairs.append((check, F.coalesce(cond, F.lit(False))))
    s = f.services.filter((F.col("state") == "open")
                          & F.col("port").isin(*{c[1] for c in OUTDATED_CHECKS}))
    hits = s.select("host_id", "port", "name", "info",
                    F.explode(_array_of_hits(pairs)).alias("check"))
    joined = hits.join(_host_cols(f.hosts), hits["host_id"] == F.col("_hid"))
    return joined.select("check", "address", "port", "host_name",
                         F.col("name").alias("service"), "os_name", "info").distinct()


# ------------------------------------------------------------------ plugins

def plugin_findings_tagged(f: Findings, plugin_ids: list[int]) -> DataFrame:
    """Per-service plugin findings for several plugins at once:
    ``(plugin_id, address, host_name, service, port, os_name)``, distinct per
    plugin.  Vulns without a service, or whose host or service is missing,
    drop out; the service's own host is not checked."""
    hits = vulns_with_plugins(f.vulns_refs, f.refs, plugin_ids)
    v = f.vulns.filter(F.col("service_id").isNotNull()) \
        .select(F.col("id").alias("vuln_id"), "host_id", "service_id")
    vp = v.join(hits, "vuln_id")
    svc = f.services.select(F.col("id").alias("service_id"), F.col("name").alias("service"),
                            "port")
    out = (vp.join(_host_cols(f.hosts), vp["host_id"] == F.col("_hid"))
           .join(svc, "service_id"))
    return out.select(F.col("plugin_id").cast("long").alias("plugin_id"), "address",
                      "host_name", "service", "port", "os_name").distinct()


def plugin_findings(f: Findings, plugin_id: int = 10079) -> DataFrame:
    """Services on which one plugin reported a finding."""
    return plugin_findings_tagged(f, [plugin_id]).drop("plugin_id").distinct()


def common_findings(f: Findings) -> DataFrame:
    return plugin_findings_tagged(f, COMMON_PLUGINS)


def critical_service_findings(f: Findings) -> DataFrame:
    return plugin_findings_tagged(f, CRITICAL_SERVICE_PLUGINS)


def critical_group_catalog(spark: SparkSession) -> DataFrame:
    """``(label, qualifier, plugin_id)`` rows of the critical groups."""
    rows = [(label, qual, pid) for label, qual, ids in CRITICAL_GROUPS for pid in ids]
    return spark.createDataFrame(rows, "label string, qualifier string, plugin_id long")


def critical_host_hits(f: Findings) -> DataFrame:
    """``(host_id, label, qualifier)`` for hosts with a plugin of a group;
    no service is needed."""
    spark = f.vulns.sparkSession
    plugins = sorted({p for _, _, ids in CRITICAL_GROUPS for p in ids})
    hits = vulns_with_plugins(f.vulns_refs, f.refs, plugins)
    catalog = F.broadcast(critical_group_catalog(spark))
    v = f.vulns.select(F.col("id").alias("vuln_id"), "host_id")
    return (v.join(hits, "vuln_id").join(catalog, "plugin_id")
            .select("host_id", "label", "qualifier").distinct())


def critical_host_findings(f: Findings) -> DataFrame:
    """Hosts having any plugin of a critical group, labelled by group."""
    hits = critical_host_hits(f)
    return (hits.join(_host_cols(f.hosts), hits["host_id"] == F.col("_hid"))
            .select("address", "host_name", "label", "qualifier", "os_name").distinct())


# --------------------------------------------------------------- compliance

def compliance_findings(f: Findings) -> DataFrame:
    """Non-Windows hosts failing Unix compliance checks K1-K4: one single
    compliance vuln must match every pattern of a check."""
    v = f.vulns.filter(like(F.col("name"), COMPLIANCE_NAME))
    hits = v.select("host_id", F.explode(_failed_checks()).alias("check")).distinct()
    hosts = _host_cols(f.hosts).filter(_not_microsoft(F.col("os_name")))
    return (hits.join(hosts, hits["host_id"] == F.col("_hid"))
            .select("check", "address", "host_name", "os_name").distinct())


def unprivileged_scans(f: Findings) -> DataFrame:
    """Non-Windows hosts whose authenticated scan ran without root rights."""
    ids = f.vulns.filter(like(F.col("info"), UNPRIVILEGED_PATTERN)) \
        .select(F.col("host_id").alias("_hid")).distinct()
    hosts = _host_cols(f.hosts).filter(_not_microsoft(F.col("os_name")))
    return hosts.join(ids, "_hid", "left_semi") \
        .select("address", "host_name", "os_name").distinct()


def hosts_for_plugin(f: Findings, plugin_id: int = 41028) -> DataFrame:
    """Every host on which a plugin fired, host-level findings included:
    ``(address, host_name, os_name, vuln_name)``."""
    hits = vulns_with_plugins(f.vulns_refs, f.refs, [plugin_id]).select("vuln_id")
    v = f.vulns.select(F.col("id").alias("vuln_id"), "host_id",
                       F.col("name").alias("vuln_name")).join(hits, "vuln_id", "left_semi")
    return (v.join(_host_cols(f.hosts), v["host_id"] == F.col("_hid"))
            .select("address", "host_name", "os_name", "vuln_name").distinct())


def failed_authentication(f: Findings) -> DataFrame:
    """Hosts where the scanner could not log in: ``(address, os_name, vuln_name)``."""
    return hosts_for_plugin(f, FAILED_AUTH_PLUGIN).select(
        "address", "os_name", "vuln_name").distinct()


# ------------------------------------------------------------- data quality

def duplicate_macs(hosts: DataFrame) -> DataFrame:
    """Host rows sharing a MAC with another row.  NULL and ``' '`` are not
    candidates; ``''`` is a value like any other.  MACs compare as exact
    text.  Repeats are kept."""
    cand = hosts.filter(F.col("mac").isNotNull() & (F.col("mac") != " "))
    dup = cand.groupBy("mac").count().filter(F.col("count") > 1).select("mac")
    return cand.join(dup, "mac", "left_semi").select("address", "name", "mac")


def unknown_host_banners(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Banners of hosts still marked ``Unknown``; ``' '`` banners included,
    ``''`` and NULL excluded."""
    h = hosts.filter(F.col("os_name") == "Unknown").select(F.col("id").alias("host_id"),
                                                          "address")
    s = services.filter(F.col("info") != "")
    return s.join(h, "host_id").select(F.col("id").alias("service_id"), "address", "port",
                                       F.col("name").alias("service"), "info")


def devices_for_review(hosts: DataFrame, os_name: str = REVIEW_OS_NAME) -> DataFrame:
    """Hosts of one device class due a factory-password review (selection
    only: nothing is contacted)."""
    return hosts.filter(F.col("os_name") == os_name).select("id", "address")


# ----------------------------------------------------------------- summary

def canonical_plugin_links(f: Findings) -> DataFrame:
    """``(vuln_id, plugin_id)`` for every link to a ref named ``NSS-P`` where
    ``P`` is a plugin id written in canonical decimal form."""
    suffix = F.substr(F.col("name"), F.lit(5))
    pid = suffix.try_cast("bigint")
    refs = (f.refs.filter(F.col("name").startswith("NSS-"))
            .select(F.col("id").alias("ref_id"), pid.alias("plugin_id"), suffix.alias("_s"))
            .filter(F.col("plugin_id").cast("string") == F.col("_s")))
    return f.vulns_refs.join(refs.drop("_s"), "ref_id").select("vuln_id", "plugin_id")


def host_exposure_summary(f: Findings) -> DataFrame:
    """One exposure line per host row: open services, distinct insecure
    checks hit, findings, distinct plugins and critical groups.  Every
    count is pre-aggregated per host id before the join, and 0 when nothing
    applies."""
    open_s = (f.services.filter(F.col("state") == "open").groupBy("host_id")
              .agg(F.count("*").alias("open_services")))
    checks = (insecure_protocol_hits(f).groupBy("host_id")
              .agg(F.countDistinct("check").alias("insecure_checks")))
    vul = f.vulns.groupBy("host_id").agg(F.count("*").alias("vulns"))
    plg = (f.vulns.select(F.col("id").alias("vuln_id"), "host_id")
           .join(canonical_plugin_links(f), "vuln_id")
           .groupBy("host_id").agg(F.countDistinct("plugin_id").alias("plugins")))
    grp = (critical_host_hits(f).groupBy("host_id")
           .agg(F.countDistinct("label", "qualifier").alias("critical_groups")))
    out = f.hosts.select("id", "address", "os_name")
    counts = ["open_services", "insecure_checks", "vulns", "plugins", "critical_groups"]
    for part in (open_s, checks, vul, plg, grp):
        out = out.join(part.withColumnRenamed("host_id", "id"), "id", "left")
    return out.select("id", "address", "os_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


# ------------------------------------------------------------------ report

REPORT_COLUMNS = ["section", "check", "title", "address", "host_name", "os_name", "port",
                  "service", "detail"]


def _report_rows(df: DataFrame, section: str, check: Column, title: Column,
                 **cols: Column) -> DataFrame:
    base = {c: F.lit(None).cast("int" if c == "port" else "string") for c in REPORT_COLUMNS}
    base.update(section=F.lit(section), check=check, title=title)
    base.update(cols)
    return df.select(*[base[c].alias(c) for c in REPORT_COLUMNS])


def _title(mapping: dict[str, str], col: str) -> Column:
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items()
                                                  for x in kv]), F.col(col)), F.lit(None))


def _failed_checks() -> Column:
    return _array_of_hits([(k, F.coalesce(like_all(F.col("info"), pats), F.lit(False))) for k, pats in COMPLIANCE_CHECKS])


def reported(f: Findings) -> Findings:
    """The vulns and links that some family of the report reads, found in one pass over each table.

    The families give the same rows on this small extract as on all findings.  Plugin output
    stays only where a family looks into it.
    """
    plugins = {SNMP_COMMUNITY_PLUGIN, FAILED_AUTH_PLUGIN, *COMMON_PLUGINS, *CRITICAL_SERVICE_PLUGINS,
               *(p for _, _, ids in CRITICAL_GROUPS for p in ids)}
    refs = f.refs.filter(F.col("name").isin(*(f"NSS-{p}" for p in sorted(plugins))))
    links = f.vulns_refs.join(refs.select(F.col("id").alias("ref_id")), "ref_id").select("vuln_id", "ref_id").distinct()
    told = F.coalesce((like(F.col("name"), COMPLIANCE_NAME) & (F.size(_failed_checks()) > 0))
                      | like(F.col("info"), UNPRIVILEGED_PATTERN), F.lit(False))
    linked = links.select(F.col("vuln_id").alias("id"), F.lit(True).alias("_linked")).distinct()
    vulns = f.vulns.withColumn("_told", told).withColumn("info", F.when(F.col("_told"), F.col("info"))) \
        .join(linked, "id", "left").where("_told or _linked").select(*f.vulns.columns)
    return replace(f, vulns=vulns, refs=refs, vulns_refs=links)


def findings_report(f: Findings) -> DataFrame:
    """Every finding family as one table ``(section, check, title, address,
    host_name, os_name, port, service, detail)``.  Each family keeps its own
    rows (repeats included); columns a family lacks are NULL."""
    c, a = F.col, F.col("address")
    parts = [
        _report_rows(insecure_protocols(f), "service", c("check"), _title(INSECURE_TITLES, "check"),
                     address=a, host_name=c("host_name"), os_name=c("os_name"), port=c("port"),
                     service=c("service")),
        _report_rows(outdated_services(f), "service", c("check"), _title(OUTDATED_TITLES, "check"),
                     address=a, host_name=c("host_name"), os_name=c("os_name"), port=c("port"),
                     service=c("service"), detail=c("info")),
        _report_rows(common_findings(f), "plugin", c("plugin_id").cast("string"),
                     F.lit("Common weakness"), address=a, host_name=c("host_name"),
                     os_name=c("os_name"), port=c("port"), service=c("service")),
        _report_rows(critical_service_findings(f), "plugin", c("plugin_id").cast("string"),
                     F.lit("Critical remote exploit"), address=a, host_name=c("host_name"),
                     os_name=c("os_name"), port=c("port"), service=c("service")),
        _report_rows(critical_host_findings(f), "plugin", c("label"),
                     F.concat(F.lit("Critical group "), c("label")), address=a,
                     host_name=c("host_name"), os_name=c("os_name"), detail=c("qualifier")),
        _report_rows(compliance_findings(f), "compliance", c("check"),
                     _title(COMPLIANCE_TITLES, "check"), address=a, host_name=c("host_name"),
                     os_name=c("os_name")),
        _report_rows(unprivileged_scans(f), "quality", F.lit("unprivileged"),
                     F.lit("Authenticated scan without root"), address=a,
                     host_name=c("host_name"), os_name=c("os_name")),
        _report_rows(failed_authentication(f), "quality", F.lit("failed_auth"),
                     F.lit("Scanner login failed"), address=a, os_name=c("os_name"),
                     detail=c("vuln_name")),
        _report_rows(duplicate_macs(f.hosts), "quality", F.lit("duplicate_mac"),
                     F.lit("MAC shared by several hosts"), address=a, host_name=c("name"),
                     detail=c("mac")),
        _report_rows(unknown_host_banners(f.hosts, f.services), "quality", F.lit("unknown_host"),
                     F.lit("Banner of an unidentified host"), address=a, port=c("port"),
                     service=c("service"), detail=c("info")),
        _report_rows(devices_for_review(f.hosts), "quality", F.lit("review"),
                     F.lit("Factory password review"), address=a),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
