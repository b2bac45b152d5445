"""The inventory refresh and the live-insecure-devices answer against a
plain Python model of the refresh steps."""

from __future__ import annotations

import re
import tempfile

import pytest

import models
from compare import rows_of_spark
from conftest import data_root, duck
from hostlens.plans import cleaning, findings
from hostlens.plans.findings import insecure_hits_sql
from hostlens.sources.rules import load_rule_file
from hostlens.sources.tables import read_table


def _model_refresh(spark, d, with_web=True):
    hosts = [r.asDict() for r in read_table(spark, d, "hosts").collect()]
    services = [r.asDict() for r in read_table(spark, d, "services").collect()]
    lines = read_table(spark, d, "rule_lines")
    live_addr = {h["address"] for h in hosts if h["comments"] not in (None, "")}
    by_id = {}
    for h in hosts:
        by_id.setdefault(h["id"], []).append(h)
    for s in services:
        if s["state"] in ("open", "closed"):
            live_addr |= {h["address"] for h in by_id.get(s["host_id"], [])}
    alive = [dict(h, comments="discovery") for h in hosts if h["address"] in live_addr]
    kept = [s for s in services if s["state"] not in ("closed", "filtered")]
    banner = load_rule_file(lines, "banner", "os_rules.csv")
    state = models.banner_fold(alive, models.banner_matches(kept, banner), banner)
    if with_web:
        web = load_rule_file(lines, "web", "web_rules.csv")
        matched = set()
        for p in read_table(spark, d, "web_pages").collect():
            addrs = re.findall(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", p.file_name)
            for r in web:
                if models.bre_search(r["grep_pattern"], p.body):
                    matched |= {(a, r["rule_id"]) for a in addrs}
        state = models.web_fold(list(state.values()), matched, web)
    return state, kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inventory_refresh_matches_model(spark, folder):
    d = str(data_root() / folder)
    want, _ = _model_refresh(spark, d)
    got = cleaning.inventory_refresh(spark, d, out_dir=tempfile.mkdtemp(prefix="refresh-"))
    assert {r.id: r.asDict() for r in got.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_insecure_devices_matches_model(spark, folder):
    import pandas as pd

    d = str(data_root() / folder)
    state, kept = _model_refresh(spark, d, with_web=False)
    con = duck(d)
    con.register("rh", pd.DataFrame(list(state.values())))
    con.register("rs", pd.DataFrame(kept))
    sql = f"""
      SELECT DISTINCT i."check", i.address, i.host_name, i.service, i.port, i.os_name,
             h.os_flavor, h.purpose
      FROM ({insecure_hits_sql("rh", "rs")}) i JOIN rh h ON h.id = i.host_id"""
    want = rows_of_spark_like(con.execute(sql).fetchall())
    got = rows_of_spark(findings.live_insecure_devices(spark, d))
    assert got == want


def rows_of_spark_like(rows):
    from collections import Counter
    return Counter(tuple(None if (isinstance(x, float) and x != x) else x for x in r)
                   for r in rows)
