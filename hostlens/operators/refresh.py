"""The inventory refresh: prune, mark, fingerprint - in that order.

1. drop host rows whose address is dead (from the tables as given);
2. drop closed and filtered services;
3. mark every surviving host as discovered;
4. apply the banner rules, matching against the services left by step 2;
5. apply the web page rules to the result of step 4 (skipped without pages).

Children of pruned hosts stay in place.  The refresh is a pure function of
its inputs; :func:`hostlens.plans.cleaning.inventory_refresh` persists it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hostlens.operators.cleaning import live_hosts, mark_discovered, prune_services
from hostlens.operators.fingerprint import (apply_banner_rules, apply_web_rules,
                                            match_banner_rules, match_web_rules)


@dataclass(frozen=True)
class Refreshed:
    hosts: DataFrame
    services: DataFrame


def refresh(hosts: DataFrame, services: DataFrame, banner_rules: list[dict],
            web_rules: list[dict] | None = None, pages: DataFrame | None = None) -> Refreshed:
    """Run the refresh steps; ``web_rules``/``pages`` of None skip step 5."""
    alive = live_hosts(hosts, services)
    kept = prune_services(services)
    marked = mark_discovered(alive)
    by_banner = apply_banner_rules(marked, match_banner_rules(kept, banner_rules),
                                   banner_rules)
    out = by_banner
    if web_rules is not None and pages is not None:
        out = apply_web_rules(by_banner, match_web_rules(pages, web_rules), web_rules)
    return Refreshed(hosts=out, services=kept)
