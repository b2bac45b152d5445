"""Ordered rule-based device fingerprinting.

Two rule families identify devices:

* **banner rules** match a single service of a host (port, service name and
  a LIKE pattern on the banner, all on the same service row);
* **web rules** match saved page sources (a basic regex on any one line),
  the host address coming from the page's file name.

Matching is one scan of the large input whatever the number of rules: every
rule is compiled to a literal predicate and a projection returns the array
of matching rule ids, which is exploded and de-duplicated with map-side
partial aggregation.  Applying the rules is an ordered fold, evaluated per
host with the higher-order ``aggregate`` function over the host's matched
rules sorted by ``rule_id``.  The fold is neither first-match nor
last-match: each rule sees the result of the earlier ones, because guards
(``prev_os_name`` or ``only_unknown``) test the *current* OS name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import extract_ipv4
from hostlens.functions.patterns import grep_line_regex, like

BANNER_PROVENANCE = "banner-rule"
WEB_PROVENANCE = "web-rule"


def _banner_condition(svc: DataFrame, rule: dict) -> Column:
    conds = []
    if rule["port"] is not None:
        conds.append(svc["port"] == F.lit(rule["port"]))
    if rule["service_name"] not in ("", "%"):
        conds.append(svc["name"] == F.lit(rule["service_name"]))
    if rule["info_pattern"] not in ("", "%"):
        conds.append(like(svc["info"], rule["info_pattern"]))
    cond = F.lit(True)
    for c in conds:
        cond = cond & c
    return F.coalesce(cond, F.lit(False))


def _matched_ids(conditions: list[tuple[int, Column]]) -> Column:
    if not conditions:
        return F.array().cast("array<int>")
    return F.filter(F.array(*[F.when(c, F.lit(rid)) for rid, c in conditions]),
                    lambda x: x.isNotNull())


def match_banner_rules(services: DataFrame, rules: list[dict]) -> DataFrame:
    """``(host_id, rule_id)`` for every host with one service row meeting all
    conditions of a rule.  Empty or ``%`` fields drop their condition; a
    NULL service value fails any condition applied to it.  State and
    protocol are not tested.  Repeated service rows change nothing."""
    conds = [(r["rule_id"], _banner_condition(services, r)) for r in rules]
    return (services.select("host_id", F.explode(_matched_ids(conds)).alias("rule_id"))
            .distinct())


def match_web_rules(pages: DataFrame, rules: list[dict]) -> DataFrame:
    """``(address, rule_id)``: a page matches a rule when one of its lines
    holds a match of the rule's basic regex (case-insensitive); each dotted
    quad of the page's file name is an address of the page."""
    conds = [(r["rule_id"], F.coalesce(pages["body"].rlike(grep_line_regex(r["grep_pattern"])),
                                       F.lit(False))) for r in rules]
    per_page = (pages.select(extract_ipv4(F.col("file_name")).alias("addresses"),
                             _matched_ids(conds).alias("rule_ids"))
                .filter((F.size("addresses") > 0) & (F.size("rule_ids") > 0)))
    return (per_page.select(F.explode("addresses").alias("address"), "rule_ids")
            .select("address", F.explode("rule_ids").alias("rule_id"))
            .distinct())


def _rule_array(rules: list[dict], fields: list[str]) -> Column:
    return F.array(*[F.struct(F.lit(r["rule_id"]).alias("rule_id"),
                              *[F.lit(r[f]).cast("string").alias(f) for f in fields])
                     for r in sorted(rules, key=lambda r: r["rule_id"])])


def _fold(matched_ids: Column, rules: list[dict], fields: list[str], start: Column,
          fires, update) -> Column:
    """Fold the rules a host matched, in rule order, starting from its values."""
    if not rules:
        return start
    chosen = F.filter(_rule_array(rules, fields),
                      lambda r: F.coalesce(F.array_contains(matched_ids, r["rule_id"]),
                                           F.lit(False)))
    return F.aggregate(chosen, start,
                       lambda acc, r: F.when(fires(acc, r), update(acc, r)).otherwise(acc))


def _add_rule(acc: Column, rule: Column) -> Column:
    return F.concat(acc["fired"], F.array(rule["rule_id"]))


def _keep_or_set(acc_value: Column, rule_value: Column) -> Column:
    return F.when(rule_value != "", rule_value).otherwise(acc_value)


def _trace(matched: Column, fired: Column) -> Column:
    return F.struct(F.coalesce(matched, F.array().cast("array<int>")).alias("matched"), fired.alias("fired"))


def apply_banner_rules(hosts: DataFrame, matches: DataFrame, rules: list[dict],
                       trace: str | None = None) -> DataFrame:
    """Apply ordered banner rules to every host row.

    A rule fires when the host matched it and its ``prev_os_name`` is empty
    or equals the host's current ``os_name`` (NULL equals nothing).  Firing
    sets ``os_name``, sets ``comments`` to ``banner-rule`` and sets
    ``os_flavor`` / ``purpose`` when the rule gives them.  Other columns and
    hosts with no firing rule are unchanged.  ``trace`` names a further column
    with the ids of the rules that ``matched`` and, in order, those that ``fired``.
    """
    per_host = (matches.groupBy("host_id")
                .agg(F.collect_set("rule_id").alias("_rules"))
                .withColumnRenamed("host_id", "_hid"))
    joined = hosts.join(per_host, hosts["id"] == per_host["_hid"], "left")
    start = F.struct(F.col("os_name").alias("os_name"), F.col("os_flavor").alias("os_flavor"),
                     F.col("purpose").alias("purpose"), F.col("comments").alias("comments"),
                     F.array().cast("array<int>").alias("fired"))
    fields = ["os_name", "os_flavor", "purpose", "prev_os_name"]

    def fires(acc, r):
        return (r["prev_os_name"] == "") | F.coalesce(acc["os_name"] == r["prev_os_name"],
                                                      F.lit(False))

    def update(acc, r):
        return F.named_struct(
            F.lit("os_name"), r["os_name"],
            F.lit("os_flavor"), _keep_or_set(acc["os_flavor"], r["os_flavor"]),
            F.lit("purpose"), _keep_or_set(acc["purpose"], r["purpose"]),
            F.lit("comments"), F.lit(BANNER_PROVENANCE),
            F.lit("fired"), _add_rule(acc, r))

    folded = _fold(F.col("_rules"), rules, fields, start, fires, update)
    out = joined.withColumn("_fp", F.when(F.col("_rules").isNull(), start).otherwise(folded))
    return out.select(*[F.col(f"_fp.{c}").alias(c)
                        if c in ("os_name", "os_flavor", "purpose", "comments") else F.col(c)
                        for c in hosts.columns],
                      *([_trace(F.col("_rules"), F.col("_fp.fired")).alias(trace)] if trace else []))


def apply_web_rules(hosts: DataFrame, matches: DataFrame, rules: list[dict],
                    trace: str | None = None) -> DataFrame:
    """Apply ordered web rules to every host row whose address matched.

    A rule fires when ``only_unknown`` is false or the current ``os_name``
    is exactly ``Unknown``.  Firing sets ``os_name``, sets ``comments`` to
    ``web-rule`` and sets ``os_flavor``, ``info`` and ``purpose`` when the
    rule gives them.  ``trace`` is as in :func:`apply_banner_rules`.
    """
    per_addr = (matches.groupBy("address")
                .agg(F.collect_set("rule_id").alias("_rules"))
                .withColumnRenamed("address", "_addr"))
    joined = hosts.join(per_addr, hosts["address"] == per_addr["_addr"], "left")
    cols = ["os_name", "os_flavor", "purpose", "info", "comments"]
    start = F.struct(*[F.col(c).alias(c) for c in cols], F.array().cast("array<int>").alias("fired"))
    rules = [dict(r, only_unknown="1" if r["only_unknown"] else "0") for r in rules]
    fields = ["os_name", "os_flavor", "purpose", "info", "only_unknown"]

    def fires(acc, r):
        return (r["only_unknown"] == "0") | F.coalesce(acc["os_name"] == "Unknown", F.lit(False))

    def update(acc, r):
        return F.named_struct(
            F.lit("os_name"), r["os_name"],
            F.lit("os_flavor"), _keep_or_set(acc["os_flavor"], r["os_flavor"]),
            F.lit("purpose"), _keep_or_set(acc["purpose"], r["purpose"]),
            F.lit("info"), _keep_or_set(acc["info"], r["info"]),
            F.lit("comments"), F.lit(WEB_PROVENANCE),
            F.lit("fired"), _add_rule(acc, r))

    folded = _fold(F.col("_rules"), rules, fields, start, fires, update)
    out = joined.withColumn("_fp", F.when(F.col("_rules").isNull(), start).otherwise(folded))
    return out.select(*[F.col(f"_fp.{c}").alias(c) if c in cols else F.col(c)
                        for c in hosts.columns],
                      *([_trace(F.col("_rules"), F.col("_fp.fired")).alias(trace)] if trace else []))
