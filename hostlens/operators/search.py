"""Inventory search, summaries and viewer queries.

Search arguments become Column predicates: an absent or empty filter is
ignored and the rest are ANDed.  Free-text search is a case-insensitive
"contains" where ``%`` and ``_`` in the term act as wildcards.  Per-host
counts are aggregated per child table before joining the hosts, so a hot
host is combined map-side instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions.columns import ip_sort_key, port_list

_ESCAPES = "\\!#~^\u0001\u0002"


def icontains(col: Column, term: str) -> Column:
    """``lower(col) LIKE '%' || lower(term) || '%'`` (Unicode lower-casing);
    ``%`` and ``_`` in the term stay wildcards.  NULL never matches."""
    esc = next(c for c in _ESCAPES if c not in term)
    pattern = F.concat(F.lit("%"), F.lower(F.lit(term)), F.lit("%"))
    return F.coalesce(F.like(F.lower(col), pattern, F.lit(esc)), F.lit(False))


# ------------------------------------------------------------------ counts

def inventory_totals(hosts: DataFrame, services: DataFrame, vulns: DataFrame) -> DataFrame:
    """Dashboard totals: host rows, open service rows, vuln rows.  One pass
    per table feeding a single global sum (partial sums per task)."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    parts = (hosts.select(one.alias("h"), zero.alias("s"), zero.alias("v"))
             .unionByName(services.select(zero.alias("h"),
                                          F.when(F.col("state") == "open", one)
                                          .otherwise(zero).alias("s"), zero.alias("v")))
             .unionByName(vulns.select(zero.alias("h"), zero.alias("s"), one.alias("v"))))
    return parts.agg(F.coalesce(F.sum("h"), zero).alias("hosts"),
                     F.coalesce(F.sum("s"), zero).alias("services_open"),
                     F.coalesce(F.sum("v"), zero).alias("vulns"))


def _top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Top-k by ``order`` with a 1-based rank; planned as a take-ordered
    top-k, so only k rows per partition reach the final merge."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def os_distribution(hosts: DataFrame, k: int = 10) -> DataFrame:
    """The k most common raw OS names (NULL, '' and 'Unknown' are separate
    groups); NULL is shown as 'Unknown'.  Ties go by name, NULL last."""
    g = hosts.groupBy("os_name").agg(F.count("*").alias("count"))
    top = _top(g, [F.col("count").desc(), F.col("os_name").asc_nulls_last()], k)
    return top.select("rank", F.coalesce(F.col("os_name"), F.lit("Unknown")).alias("os_name"),
                      F.col("count").cast("long"))


def top_open_ports(services: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent open ``(port, name)`` pairs."""
    g = (services.filter(F.col("state") == "open").groupBy("port", "name")
         .agg(F.count("*").alias("count")))
    top = _top(g, [F.col("count").desc(), F.col("port").asc(), F.col("name").asc_nulls_last()], k)
    return top.select("rank", "port", "name", F.col("count").cast("long"))


def open_service_counts(services: DataFrame) -> DataFrame:
    return (services.filter(F.col("state") == "open").groupBy("host_id")
            .agg(F.count("*").alias("n")))


def host_summary(hosts: DataFrame, services: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per host row: open services, all services and findings (0 if none)."""
    s = services.groupBy("host_id").agg(F.count_if(F.col("state") == "open").alias("open_services"),
                                        F.count("*").alias("services"))
    v = vulns.groupBy("host_id").agg(F.count("*").alias("vulns"))
    out = (hosts.select("id")
           .join(s.withColumnRenamed("host_id", "id"), "id", "left")
           .join(v.withColumnRenamed("host_id", "id"), "id", "left"))
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("open_services", "services", "vulns")])


# ------------------------------------------------------------------ search

def search_hosts(hosts: DataFrame, services: DataFrame, os_name: str | None = None,
                 purpose: str | None = None, search: str | None = None) -> DataFrame:
    """Hosts by exact OS name and purpose and free text on address or name,
    each with its open-service count (0 if none)."""
    h = hosts
    if os_name:
        h = h.filter(F.col("os_name") == os_name)
    if purpose:
        h = h.filter(F.col("purpose") == purpose)
    if search:
        h = h.filter(icontains(F.col("address"), search) | icontains(F.col("name"), search))
    counts = open_service_counts(services).withColumnRenamed("host_id", "id")
    return h.join(counts, "id", "left").select(
        *hosts.columns, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("service_count"))


def facet_values(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Filter choices: distinct non-NULL, non-empty OS names, purposes and
    service names."""
    def facet(df: DataFrame, col: str, label: str) -> DataFrame:
        return (df.select(F.col(col).alias("value"))
                .filter(F.col("value").isNotNull() & (F.col("value") != ""))
                .distinct().select(F.lit(label).alias("facet"), "value"))
    return (facet(hosts, "os_name", "os_name").unionByName(facet(hosts, "purpose", "purpose"))
            .unionByName(facet(services, "name", "service")))


def host_by_address(hosts: DataFrame, address: str) -> DataFrame:
    """Point lookup: every host row with exactly this address."""
    return hosts.filter(F.col("address") == address)


def host_by_id(hosts: DataFrame, host_id: int) -> DataFrame:
    return hosts.filter(F.col("id") == host_id)


def host_services(services: DataFrame, host_id: int) -> DataFrame:
    """All services of one host in any state (order by port to display)."""
    return services.filter(F.col("host_id") == host_id)


def ref_name_lists(vulns_refs: DataFrame, refs: DataFrame) -> DataFrame:
    """``(vuln_id, refs)`` for vulns with at least one resolvable link: ref
    names sorted (binary order) and joined by ', '; a repeated link repeats
    its name; links to missing refs are ignored."""
    names = vulns_refs.join(refs.select(F.col("id").alias("ref_id"), "name"), "ref_id") \
        .select("vuln_id", "name")
    return names.groupBy("vuln_id").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("refs"))


def vuln_ref_lists(vulns: DataFrame, vulns_refs: DataFrame, refs: DataFrame) -> DataFrame:
    """``(vuln_id, refs)`` for every vuln; NULL when no name remains."""
    return vulns.select(F.col("id").alias("vuln_id")).join(
        ref_name_lists(vulns_refs, refs), "vuln_id", "left")


def host_vulns(vulns: DataFrame, services: DataFrame, vulns_refs: DataFrame, refs: DataFrame,
               host_id: int) -> DataFrame:
    """Findings of one host with their port (if any) and references."""
    v = vulns.filter(F.col("host_id") == host_id)
    svc = services.select(F.col("id").alias("service_id"), "port")
    ids = v.select(F.col("id").alias("vuln_id"))
    link = vulns_refs.join(ids, "vuln_id", "left_semi")
    lists = ref_name_lists(link, refs).withColumnRenamed("vuln_id", "id")
    return (v.join(svc, "service_id", "left")
            .join(lists, "id", "left")
            .select("id", "name", "info", "service_id", "port", "refs"))


def search_services(hosts: DataFrame, services: DataFrame, state: str | None = None,
                    proto: str | None = None, ports: str | None = None,
                    name: str | None = None, search: str | None = None) -> DataFrame:
    """Services with their host address, filtered by exact state, protocol
    and name, a port list (all-digit items; no item drops the filter) and
    free text on address or banner."""
    s = services
    if state:
        s = s.filter(F.col("state") == state)
    if proto:
        s = s.filter(F.col("proto") == proto)
    plist = port_list(ports)
    if plist:
        s = s.filter(F.col("port").isin(*plist))
    if name:
        s = s.filter(F.col("name") == name)
    j = s.join(hosts.select(F.col("id").alias("host_id"), "address"), "host_id")
    if search:
        j = j.filter(icontains(F.col("address"), search) | icontains(F.col("info"), search))
    return j.select("id", "host_id", "address", "port", "proto", "state", "name", "info")


def distinct_values(rows: DataFrame) -> DataFrame:
    """Unique addresses, ports and ``address:port`` pairs of a service
    result, as ``(kind, value)`` rows."""
    pairs = rows.select("address", F.col("port").cast("string").alias("port")).distinct()
    exploded = pairs.select(F.explode(F.array(
        F.struct(F.lit("address").alias("kind"), F.col("address").alias("value")),
        F.struct(F.lit("port").alias("kind"), F.col("port").alias("value")),
        F.struct(F.lit("endpoint").alias("kind"),
                 F.concat_ws(":", "address", "port").alias("value")))).alias("kv"))
    return exploded.select("kv.kind", "kv.value").distinct()


def search_vulns(hosts: DataFrame, services: DataFrame, vulns: DataFrame,
                 vulns_refs: DataFrame, refs: DataFrame, search: str | None = None,
                 ref: str | None = None) -> DataFrame:
    """Findings by free text on name, address or output and by reference
    name; each hit lists all of its references."""
    v = vulns.join(hosts.select(F.col("id").alias("host_id"), "address",
                                F.col("name").alias("hostname")), "host_id")
    if search:
        v = v.filter(icontains(F.col("name"), search) | icontains(F.col("address"), search)
                     | icontains(F.col("info"), search))
    if ref:
        hit_refs = refs.filter(icontains(F.col("name"), ref)).select(F.col("id").alias("ref_id"))
        linked = vulns_refs.join(hit_refs, "ref_id", "left_semi").select(
            F.col("vuln_id").alias("id"))
        v = v.join(linked, "id", "left_semi")
    svc = services.select(F.col("id").alias("service_id"), "port")
    lists = ref_name_lists(vulns_refs, refs).withColumnRenamed("vuln_id", "id")
    return (v.join(svc, "service_id", "left").join(lists, "id", "left")
            .select("id", "address", "hostname", "port", "name", "info", "refs"))


# ------------------------------------------------------------------ paging

def page(df: DataFrame, order: list[Column], size: int = 100, number: int = 1) -> DataFrame:
    """One page of a sorted result with its 1-based ``position``.  Planned as
    a bounded top-k (``number * size`` rows per partition) with an offset,
    not a global sort.  ``order`` must make the order total."""
    start = (number - 1) * size
    keyed = df.select("*", *[c.alias(f"_page{i}") for i, c in enumerate(order)])
    keys = [f"_page{i}" for i in range(len(order))]
    rows = keyed.orderBy(*keys).offset(start).limit(size)
    pos = F.row_number().over(Window.orderBy(*keys)) + F.lit(start)
    return rows.select(pos.cast("long").alias("position"), *df.columns)


# -------------------------------------------------------------- host order

def host_list_page(hosts: DataFrame, size: int = 100, number: int = 1) -> DataFrame:
    """One page of hosts in network-address order (IPv4 numerically, then
    IPv6, then other text; ties by id).  Planned as a bounded top-k with an
    offset, not a global sort."""
    return page(hosts.select("id", "address", "name", "os_name"),
                [ip_sort_key(F.col("address")), F.col("id")], size, number)


# ----------------------------------------------------------- approximation

EXACT_BELOW = 1000
"""Groups whose sketch estimate is below this are recounted exactly."""

SKETCH_LG_K = 14
"""HLL sketch size: 2^14 buckets, about 0.8% relative standard error, so the
5% tolerance is more than six standard errors."""


def approx_open_host_counts(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Estimated distinct host addresses per open ``(port, proto)``.

    A mergeable HyperLogLog sketch per group (partial sketches are built in
    each task and unioned after the shuffle) gives the estimate; groups whose
    estimate is below ``EXACT_BELOW`` are recounted exactly, so small counts
    are exact while large ones cost one sketch.  The recount only shuffles
    rows of small groups.
    """
    open_s = services.filter(F.col("state") == "open").select("host_id", "port", "proto")
    rows = open_s.join(hosts.select(F.col("id").alias("host_id"), "address"), "host_id") \
        .select("port", "proto", "address")
    est = rows.groupBy("port", "proto").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", SKETCH_LG_K)).alias("approx"))
    small = est.filter(F.col("approx") < EXACT_BELOW).select("port", "proto")
    exact = (rows.join(small, ["port", "proto"], "left_semi").distinct()
             .groupBy("port", "proto").agg(F.count("*").alias("exact")))
    out = est.join(exact, ["port", "proto"], "left")
    return out.select("port", "proto",
                      F.coalesce(F.col("exact"), F.col("approx")).cast("double")
                      .alias("hosts_est"))
