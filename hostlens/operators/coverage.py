"""Coverage gaps: what the next scanning pass still has to do.

These jobs return target lists as tables; nothing is scanned here.
Services join hosts on ``host_id`` (orphan services drop) and addresses
compare as exact text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import ascii_lower
from hostlens.functions.patterns import like

BASELINE_PORTS = (22, 80, 443, 445)
SMB_PORTS = (137, 139, 445)
WEB_PORTS = (80, 443, 8000, 8080, 8443)
SMB_PORT = 445
NETBIOS_PORT = 137


def _with_address(services: DataFrame, hosts: DataFrame) -> DataFrame:
    return services.join(hosts.select(F.col("id").alias("host_id"), "address"), "host_id")


def port_backlog(hosts: DataFrame, services: DataFrame,
                 baseline: tuple[int, ...] = BASELINE_PORTS) -> DataFrame:
    """Unidentified addresses still needing a full port scan: some host row
    has ``info`` NULL and ``os_name LIKE '%Unknown%'``, and no host row of
    the address has a service on a port above 1 outside the baseline.
    Hosts without services qualify."""
    cand = (hosts.filter(F.col("info").isNull() & like(F.col("os_name"), "%Unknown%"))
            .select("address").distinct())
    beyond = services.filter((F.col("port") > 1) & ~F.col("port").isin(*baseline)) \
        .select(F.col("host_id").alias("id")).distinct()
    known = hosts.join(beyond, "id", "left_semi").select("address")
    return cand.join(known, "address", "left_anti")


def smb_backlog(services: DataFrame) -> DataFrame:
    """Hosts whose SMB or NetBIOS ports still wait for a banner (``''``)."""
    return _pending_smb(services).select("host_id").distinct()


def _pending_smb(services: DataFrame) -> DataFrame:
    return services.filter(F.col("port").isin(*SMB_PORTS) & (F.col("info") == ""))


def _pending_tcp(hosts: DataFrame, services: DataFrame) -> DataFrame:
    pending = services.filter((F.col("proto") == "tcp") & (F.col("info") == ""))
    return _with_address(pending.select("host_id", "port"), hosts)


def banner_backlog_hosts(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Addresses with at least one TCP service whose banner is pending."""
    return _pending_tcp(hosts, services).select("address").distinct()


def banner_backlog_ports(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """For each address with pending TCP banners, its distinct pending ports
    (ascending) as an array and as a comma-joined list.  Ports are
    de-duplicated per address before grouping, so a list never holds more
    than the distinct port numbers."""
    pairs = _pending_tcp(hosts, services).select("address", "port").distinct()
    grouped = pairs.groupBy("address").agg(F.array_sort(F.collect_list("port")).alias("ports"))
    return grouped.select("address", "ports",
                          F.array_join(F.col("ports").cast("array<string>"), ",")
                          .alias("port_list"))


def banner_progress(services: DataFrame) -> DataFrame:
    """Banner grabbing progress over TCP services: ``done`` (asked, no
    answer: ``' '``), ``todo`` (pending: ``''``) and ``pct`` = done / (done +
    todo) * 100 rounded half up to 2 places, NULL when nothing counts."""
    tcp = services.filter(F.col("proto") == "tcp")
    agg = tcp.agg(F.count_if(F.col("info") == " ").alias("done"),
                  F.count_if(F.col("info") == "").alias("todo"))
    total = F.col("done") + F.col("todo")
    # whole numbers round once; a decimal quotient would be rounded twice
    pct = F.expr("(20000 * done + done + todo) div nullif(2 * (done + todo), 0)") / 100
    return agg.select(F.col("done").cast("long"), F.col("todo").cast("long"),
                      F.when(total > 0, pct).alias("pct"))


def probe_endpoints(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """``address:port`` targets for the web (open), SMB (any state) and
    NetBIOS (open) probing passes; the protocol is not tested."""
    s = services.filter(F.col("port").isin(*WEB_PORTS, SMB_PORT, NETBIOS_PORT))
    is_open = F.col("state") == "open"
    target = F.filter(F.array(
        F.when(F.col("port").isin(*WEB_PORTS) & is_open, F.lit("web")),
        F.when(F.col("port") == SMB_PORT, F.lit("smb")),
        F.when((F.col("port") == NETBIOS_PORT) & is_open, F.lit("netbios"))),
        lambda t: t.isNotNull())
    j = _with_address(s.select("host_id", "port", target.alias("targets")), hosts)
    return (j.select(F.explode("targets").alias("target"),
                     F.concat_ws(":", "address", F.col("port").cast("string")).alias("endpoint"))
            .distinct())


def web_endpoints(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct ``(address, port)`` of open web services."""
    s = services.filter(F.col("port").isin(*WEB_PORTS) & (F.col("state") == "open"))
    return _with_address(s.select("host_id", "port"), hosts).select("address", "port").distinct()


def url_cover_keys(results: DataFrame, *keep: str) -> DataFrame:
    """Endpoints ``(key_address, key_port)`` each probe URL covers, as lower-case text, with the
    columns ``keep`` of its row.

    The authority is the text after ``://`` up to the next '/'.  A bracketed
    IPv6 host matches the bare address.  An authority that is the address
    alone covers port 80 under ``http`` and port 443 under ``https``.
    The parsing is staged in successive projections so each step is
    computed once per row.
    """
    url = F.col("url")
    sep = F.instr(url, "://")
    step1 = results.filter(sep > 0).select(
        F.lower(F.substring(url, F.lit(1), sep - 1)).alias("scheme"),
        F.substr(url, sep + 3).alias("rest"), *keep)
    step2 = step1.select(*keep, "scheme", ascii_lower(F.substring_index("rest", "/", 1)).alias("auth")).distinct()
    auth = F.col("auth")
    close = F.instr(auth, "]")
    step3 = step2.select(
        *keep,
        F.when(F.col("scheme") == "http", "80").when(F.col("scheme") == "https", "443").alias("usual"),
        "auth", (auth.startswith("[") & (close > 0)).alias("br"),
        F.substring(auth, F.lit(2), close - 2).alias("inner"), F.substr(auth, close + 1).alias("after"),
        F.substring_index(auth, ":", -1).alias("port"))
    br, inner, after, port = (F.col(c) for c in ("br", "inner", "after", "port"))
    before_port = F.substring(auth, F.lit(1), F.char_length(auth) - F.char_length(port) - 1)
    given = (F.when(br & after.startswith(":"), F.struct(inner.alias("a"), F.substr(after, F.lit(2)).alias("p")))
             .when(~br & auth.contains(":"), F.struct(before_port.alias("a"), port.alias("p"))))
    alone = F.when(br & (after == ""), inner).when(~br, auth)
    keys = F.filter(F.array(given, F.struct(alone.alias("a"), F.col("usual").alias("p"))),
                    lambda k: k["a"].isNotNull() & k["p"].isNotNull())
    return step3.select(*keep, F.explode(keys).alias("k")).select(
        *keep, F.col("k.a").alias("key_address"), F.col("k.p").alias("key_port")).distinct()


def web_probe_gaps(hosts: DataFrame, services: DataFrame, results: DataFrame) -> DataFrame:
    """Open web endpoints without any probe result yet, so probing can resume."""
    ep = web_endpoints(hosts, services).withColumns(
        {"key_address": ascii_lower(F.col("address")), "key_port": F.col("port").cast("string")})
    return ep.join(url_cover_keys(results), ["key_address", "key_port"], "left_anti").select("address", "port")


def scan_tasks(hosts: DataFrame, services: DataFrame, probed: DataFrame, not_found: DataFrame) -> DataFrame:
    """Everything the next scan round has to do, one row per task: ``phase``, ``address``, ``port``, ``url``.

    Phases: ``ports`` (full port scan of an address), ``windows`` and ``banners`` (ports that wait
    for a banner), ``web`` (endpoints without a probe) and ``directories`` (URLs in ``not_found``,
    to be searched).  ``probed`` holds every web probe made.  Values a phase does not need are NULL.
    """
    phases = {"ports": port_backlog(hosts, services),
              "windows": _with_address(_pending_smb(services).select("host_id", "port"), hosts).select("address", "port"),
              "banners": _pending_tcp(hosts, services).select("address", "port"),
              "web": web_probe_gaps(hosts, services, probed),
              "directories": not_found.select("url")}
    columns = {"address": "string", "port": "int", "url": "string"}
    parts = [df.distinct().select(F.lit(phase).alias("phase"), *(
        (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in columns.items()))
        for phase, df in phases.items()]
    return reduce(DataFrame.unionByName, parts)


def web_surface(hosts: DataFrame, services: DataFrame, cleaned: DataFrame, probed: DataFrame,
                discovered: DataFrame) -> DataFrame:
    """Per open web endpoint: what its front page answered, how many live URLs it has, and how
    many discovered URLs wait for a probe.

    ``cleaned`` holds the probe results that count, ``probed`` every probe ever made and
    ``discovered`` the URLs found by directory guessing.  The front page is the URL with nothing or
    ``/`` after its authority; of several codes the smallest is shown.  Live URLs have a code
    other than 404.  Each URL shrinks to one row before an endpoint's URLs are counted.
    """
    code, url = F.col("response_code"), F.col("url")
    waiting = discovered.select("url").distinct().join(probed.select("url").distinct(), "url", "left_anti")
    path = F.substr(url, F.instr(url, "://") + 3)
    front = F.substr(path, F.char_length(F.substring_index(path, "/", 1)) + 1).isin("", "/")
    urls = cleaned.groupBy("url").agg(
        F.min(F.when(front, code)).alias("front_code"), F.max(F.coalesce(code != 404, F.lit(False)).cast("long")).alias("live"),
        F.lit(0).cast("long").alias("unprobed"))
    urls = urls.unionByName(waiting.select("url", F.lit(None).cast("int").alias("front_code"), F.lit(0).cast("long").alias("live"),
                                           F.lit(1).cast("long").alias("unprobed")))
    endpoints = web_endpoints(hosts, services).withColumns(
        {"key_address": ascii_lower(F.col("address")), "key_port": F.col("port").cast("string")})
    covered = url_cover_keys(urls, *urls.columns).groupBy("key_address", "key_port").agg(
        F.min("front_code").alias("front_code"), F.sum("live").alias("live_urls"), F.sum("unprobed").alias("unprobed_urls"))
    return endpoints.join(covered, ["key_address", "key_port"], "left").select(
        "address", "port", "front_code", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("live_urls", "unprobed_urls")))


def stale_hosts(hosts: DataFrame, newest, days: int = 30) -> DataFrame:
    """Hosts not seen for more than ``days`` days before ``newest`` (the
    newest inventory time): candidates for a rescan or for retirement."""
    age = F.floor((F.lit(newest).cast("timestamp").cast("long")
                   - F.col("updated_at").cast("long")) / 86400).cast("long")
    return (hosts.filter(F.col("updated_at") < F.lit(newest).cast("timestamp")
                         - F.expr(f"INTERVAL {int(days)} DAYS"))
            .select("id", "address", "updated_at", age.alias("days_since")))
