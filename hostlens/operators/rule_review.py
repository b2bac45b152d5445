"""Reviewing rule packs: which rules identify hosts, and which new ones would."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.operators.cleaning import live_hosts, mark_discovered, prune_services
from hostlens.operators.fingerprint import (apply_banner_rules, apply_web_rules, match_banner_rules,
                                            match_web_rules)


def rule_coverage(hosts: DataFrame, services: DataFrame, pages: DataFrame, banner_rules: list[dict],
                  web_rules: list[dict]) -> DataFrame:
    """Per rule, the hosts that match it in a refresh, those it identifies (no later rule
    fired) and those where a later rule overrode it.  Rules without a match count 0."""
    alive = mark_discovered(live_hosts(hosts, services))
    by_banner = apply_banner_rules(alive, match_banner_rules(prune_services(services), banner_rules),
                                   banner_rules, trace="banner")
    traced = apply_web_rules(by_banner, match_web_rules(pages, web_rules), web_rules, trace="web")

    def of_pack(pack: str, part: str) -> Column:
        return F.transform(F.col(f"{pack}.{part}"), lambda r: F.struct(F.lit(pack).alias("pack"), r.alias("rule_id")))

    def rules(part: str) -> Column:
        return F.concat(of_pack("banner", part), of_pack("web", part))

    per_rule = traced.select(rules("matched").alias("matched"), rules("fired").alias("fired")) \
        .select(F.explode("matched").alias("rule"), "fired") \
        .select("rule.pack", "rule.rule_id", F.array_contains("fired", F.col("rule")).alias("fired"),
                F.coalesce(F.try_element_at("fired", F.lit(-1)) == F.col("rule"), F.lit(False)).alias("last")) \
        .groupBy("pack", "rule_id").agg(
            F.count(F.lit(1)).alias("matched_hosts"), F.count_if("last").alias("identified_hosts"),
            F.count_if(F.col("fired") & ~F.col("last")).alias("overridden_hosts"))
    catalog = hosts.sparkSession.createDataFrame(
        [(pack, r["rule_id"], r["os_name"]) for pack, loaded in (("banner", banner_rules), ("web", web_rules))
         for r in loaded], "pack string, rule_id int, os_name string")
    return catalog.join(per_rule, ["pack", "rule_id"], "left").select(
        "pack", "rule_id", "os_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                        ("matched_hosts", "identified_hosts", "overridden_hosts")])


def rule_candidates(hosts: DataFrame, services: DataFrame) -> DataFrame:
    """Banner patterns of hosts that are still ``Unknown``, with the number of such hosts.

    Runs of digits and of characters that cannot stand in a rule file (commas, single
    quotes, line breaks) become ``%``, so versions of one product share a pattern.
    """
    unknown = hosts.where("os_name = 'Unknown'").select(F.col("id").alias("host_id"))
    pattern = F.regexp_replace("info", r"[0-9.,'\r\n]+", "%")
    banners = services.where("info is not null and info not in ('', ' ')").select(
        "host_id", "port", F.col("name").alias("service"), pattern.alias("info_pattern"))
    return banners.where(~F.col("info_pattern").rlike(r"\A%+\z")).distinct().join(unknown, "host_id") \
        .groupBy("port", "service", "info_pattern").agg(F.count(F.lit(1)).alias("hosts"))
