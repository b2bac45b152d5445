"""Ordered fingerprinting against the sequential model, plus hand cases."""

from __future__ import annotations

import pytest

import models
from conftest import data_root
from hostlens.operators import fingerprint as fp
from hostlens.sources.rules import load_rule_file
from hostlens.sources.tables import HOSTS, SERVICES, WEB_PAGES, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_banner_rules_match_sequential_model(spark, folder):
    d = str(data_root() / folder)
    hosts, services = read_table(spark, d, "hosts"), read_table(spark, d, "services")
    rules = load_rule_file(read_table(spark, d, "rule_lines"), "banner", "os_rules.csv")
    svc_rows = [r.asDict() for r in services.collect()]
    want_matches = models.banner_matches(svc_rows, rules)
    matches = fp.match_banner_rules(services, rules)
    assert {tuple(r) for r in matches.collect()} == want_matches
    want = models.banner_fold([r.asDict() for r in hosts.collect()], want_matches, rules)
    got = {r.id: r.asDict() for r in fp.apply_banner_rules(hosts, matches, rules).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_web_rules_match_sequential_model(spark, folder):
    d = str(data_root() / folder)
    hosts, pages = read_table(spark, d, "hosts"), read_table(spark, d, "web_pages")
    rules = load_rule_file(read_table(spark, d, "rule_lines"), "web", "web_rules.csv")
    import re
    want_matches = set()
    for p in pages.collect():
        addrs = re.findall(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", p.file_name)
        for r in rules:
            if models.bre_search(r["grep_pattern"], p.body):
                want_matches |= {(a, r["rule_id"]) for a in addrs}
    matches = fp.match_web_rules(pages, rules)
    assert {tuple(r) for r in matches.collect()} == want_matches
    want = models.web_fold([r.asDict() for r in hosts.collect()], want_matches, rules)
    got = {r.id: r.asDict() for r in fp.apply_web_rules(hosts, matches, rules).collect()}
    assert got == want


def _rule(rule_id, os_name, flavor="", port=None, name="", info="", purpose="", prev=""):
    return dict(rule_id=rule_id, os_name=os_name, os_flavor=flavor, port=port, service_name=name,
                info_pattern=info, purpose=purpose, prev_os_name=prev)


def _host(i, os_name, flavor=None):
    return (i, f"10.0.0.{i}", None, None, os_name, flavor, None, None, None, None)


def _svc(i, host, port, name, info):
    return (i, host, port, "tcp", "open", name, info, None)


def test_banner_fold_hand_cases(spark):
    # made-up hosts, banners and rules for the test
    hosts = spark.createDataFrame([
        _host(1, "Unknown"), _host(2, "Unknown"), _host(3, None), _host(4, "Unknown")], HOSTS)
    services = spark.createDataFrame([
        # host 1: port matches on one service, banner on another -> no match
        _svc(1, 1, 22, "ssh", "plain"), _svc(2, 1, 80, "http", "AcmeSSH"),
        # host 2: two guarded rules match, the first wins
        _svc(3, 2, 22, "ssh", "AcmeSSH Ubuntu"),
        # host 3: NULL os_name never meets a guard
        _svc(4, 3, 22, "ssh", "AcmeSSH"),
        # host 4: guarded match with a flavor, then an unguarded one without
        _svc(5, 4, 443, "https", "Flavored Vendor"),
    ], SERVICES)
    rules = [_rule(2, "Acme", "Edge", 22, "ssh", "%AcmeSSH%", "router", "Unknown"),
             _rule(3, "Ubuntu", "", None, "", "%Ubuntu%", "server", "Unknown"),
             _rule(4, "Vendor", "F1", None, "", "%Flavored%", "", "Unknown"),
             _rule(5, "Vendor Two", "", 443, "", "%Vendor%", "", "")]
    out = {r.id: r for r in fp.apply_banner_rules(
        hosts, fp.match_banner_rules(services, rules), rules).collect()}
    assert out[1].os_name == "Unknown" and out[1].comments is None
    assert (out[2].os_name, out[2].os_flavor, out[2].purpose) == ("Acme", "Edge", "router")
    assert out[3].os_name is None
    assert (out[4].os_name, out[4].os_flavor, out[4].comments) == ("Vendor Two", "F1",
                                                                  "banner-rule")


def test_like_treats_backslash_and_brackets_literally(spark):
    hosts = spark.createDataFrame([_host(1, "Unknown")], HOSTS)
    services = spark.createDataFrame([_svc(1, 1, 1, "x", r"a\b [x]")], SERVICES)
    rules = [_rule(2, "Lit", info=r"%\b [x]%"), _rule(3, "Wild", info="a_b%"),
             _rule(4, "Miss", info="a_c%")]
    got = {tuple(r) for r in fp.match_banner_rules(services, rules).collect()}
    assert got == {(1, 2), (1, 3)}


def test_web_marker_case_and_line_split(spark):
    pages = spark.createDataFrame([
        ("http.10.0.0.1.80.txt", "<html>\n<TITLE>acme cam</title>"),
        ("http.10.0.0.2.80.txt", "<title>Acme\nCam</title>"),
        ("notes.txt", "<title>Acme Cam"),
        ("https.10.0.0.3.443.txt", "x ab+c y"),
    ], WEB_PAGES)
    rules = [dict(rule_id=2, os_name="Cam", os_flavor="", grep_pattern="<title>Acme Cam",
                  info="", purpose="", only_unknown=True),
             dict(rule_id=3, os_name="Plus", os_flavor="", grep_pattern="ab+c",
                  info="", purpose="", only_unknown=False),
             dict(rule_id=4, os_name="Dot", os_flavor="", grep_pattern="^x.ab",
                  info="", purpose="", only_unknown=False)]
    got = {tuple(r) for r in fp.match_web_rules(pages, rules).collect()}
    assert got == {("10.0.0.1", 2), ("10.0.0.3", 3), ("10.0.0.3", 4)}
