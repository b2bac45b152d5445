"""Rule reviews on small made-up hosts, banners and pages."""

from __future__ import annotations
from hostlens.operators.rule_review import rule_candidates, rule_coverage
from hostlens.plans import cleaning
from hostlens.sources.tables import HOSTS, SERVICES


def _host(number: int, os_name: str = "Unknown") -> tuple:
    return (number, f"10.0.0.{number}", None, None, os_name, None, None, None, None, None)


def _service(number: int, host: int, info: str | None, name: str | None = "ssh", state: str = "open") -> tuple:
    return (number, host, 22, "tcp", state, name, info, None)


def test_coverage_counts_matches_last_and_overridden_rules(spark):
    hosts = spark.createDataFrame([_host(1), _host(2), _host(3, "Router"), _host(4)], HOSTS)
    services = spark.createDataFrame([
        _service(1, 1, "Alpha 1"), _service(2, 1, "Alpha 1"), _service(3, 2, "Alpha 2"),
        _service(4, 3, "Alpha 3"), _service(5, 4, "Alpha 4", state="filtered")], SERVICES)
    pages = spark.createDataFrame([("http.10.0.0.2.80.txt", "<title>Beta")], "file_name string, body string")
    blank = {"os_flavor": "", "purpose": ""}
    banner = [{"rule_id": n, "os_name": name, "port": None, "service_name": "", "info_pattern": pattern,
               "prev_os_name": "Unknown"} | blank for n, name, pattern in ((2, "A", "Alpha%"), (3, "C", "Gamma%"))]
    web = [{"rule_id": 2, "os_name": "B", "grep_pattern": "<title>Beta", "info": "", "only_unknown": False} | blank]
    got = {tuple(r) for r in rule_coverage(hosts, services, pages, banner, web).collect()}
    assert got == {("banner", 2, "A", 3, 1, 1), ("banner", 3, "C", 0, 0, 0), ("web", 2, "B", 1, 1, 0)}


def test_candidates_fold_versions_and_skip_known_hosts(spark):
    hosts = spark.createDataFrame([_host(1), _host(2), _host(3, "Linux")], HOSTS)
    services = spark.createDataFrame([
        _service(1, 1, "Delta 1.2, b"), _service(2, 2, "Delta 10 b"), _service(3, 2, "Delta 11 b"),
        _service(4, 3, "Delta 3 b"), _service(5, 1, "4.5"), _service(6, 1, " "), _service(7, 1, None),
        _service(8, 2, "it's\nnew", None)], SERVICES)
    got = {tuple(r) for r in rule_candidates(hosts, services).collect()}
    assert got == {(22, "ssh", "Delta % b", 2), (22, None, "it%s%new", 1)}


def test_default_packs_identify_common_servers(spark, tmp_path):
    hosts = spark.createDataFrame([_host(1), _host(2)], HOSTS)
    services = spark.createDataFrame([_service(1, 1, "OpenSSH 8.2p1 Ubuntu 4"), _service(2, 2, "other")], SERVICES)
    for name, rows in (("hosts", hosts), ("services", services)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([("http.10.0.0.2.80.txt", "<title>pfSense - Login</title>")],
                          "file_name string, body string").write.parquet(str(tmp_path / "web_pages.parquet"))
    got = {r["address"]: (r["os_name"], r["os_flavor"]) for r in
           cleaning.default_pack_refresh(spark, str(tmp_path)).collect()}
    assert got == {"10.0.0.1": ("Linux", "Ubuntu"), "10.0.0.2": ("pfSense", None)}
