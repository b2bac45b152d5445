"""Search and summary checks that SQL cannot state exactly."""

from __future__ import annotations

import ipaddress

from conftest import data_root, duck
from hostlens.operators import search as ops
from hostlens.plans import search


def test_approx_counts_are_close_and_exact_when_small(spark):
    d = str(data_root() / "sf0.1")
    got = {(r.port, r.proto): r.hosts_est for r in search.approx_open_host_counts(spark, d)
           .collect()}
    exact = dict(((p, pr), n) for p, pr, n in duck(d).execute(
        "SELECT s.port, s.proto, count(DISTINCT h.address) FROM services s "
        "JOIN hosts h ON h.id = s.host_id WHERE s.state = 'open' GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def _key(a):
    try:
        ip = ipaddress.ip_address(a)
        if ip.version == 4 and all(p.isdigit() for p in a.split(".")):
            return (0, int(ip), b"")
        if ip.version == 6:
            return (1, int(ip), b"")
    except ValueError:
        pass
    return (2, 0, a.encode())


def test_host_list_page_follows_address_order(spark):
    d = str(data_root() / "sf0.1")
    got = [tuple(r) for r in search.host_list_page(spark, d, 100, 3).collect()]
    rows = duck(d).execute("SELECT id, address, name, os_name FROM hosts").fetchall()
    rows.sort(key=lambda r: (_key(r[1]), r[0]))
    want = [(i + 201, *r) for i, r in enumerate(rows[200:300])]
    assert sorted(got) == want


def test_sketch_path_for_large_groups(spark):
    from hostlens.operators.search import approx_open_host_counts
    from hostlens.sources.tables import HOSTS, SERVICES
    # a made-up inventory for the test: one port open on 5000 hosts
    n = 5000
    hosts = spark.createDataFrame(
        [(i, f"10.{i // 65536}.{i // 256 % 256}.{i % 256}", None, None, None, None, None,
          None, None, None) for i in range(n)], HOSTS)
    services = spark.createDataFrame(
        [(i, i, 80, "tcp", "open", "http", "", None) for i in range(n)]
        + [(n + i, i, 22, "tcp", "open", "ssh", "", None) for i in range(42)], SERVICES)
    got = {(r.port, r.proto): r.hosts_est for r in approx_open_host_counts(hosts, services)
           .collect()}
    assert got[(22, "tcp")] == 42
    assert abs(got[(80, "tcp")] - n) <= 0.05 * n


def test_vuln_search_finds_hits_and_lists_all_their_references(spark):
    # made-up findings: a hit by name, one by address, a near miss by text and one by reference
    hosts = spark.createDataFrame([(1, "10.0.0.1", "a"), (2, "10.0.0.2", None)], "id long, address string, name string")
    services = spark.createDataFrame([(7, 1, 443)], "id long, host_id long, port int")
    vulns = spark.createDataFrame(
        [(1, 1, 7, "Weak TLS cipher", None), (2, 2, None, "Other", "uses tls 1.0"), (3, 1, None, "T L S", ""),
         (4, 1, 7, "TLS old", "x")], "id long, host_id long, service_id long, name string, info string")
    refs = spark.createDataFrame([(1, "CVE-2019-1"), (2, "BID-5"), (3, "CVE-2018-1")], "id long, name string")
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1), (4, 3)], "vuln_id long, ref_id long")
    got = ops.search_vulns(hosts, services, vulns, links, refs, "tls", "cve-2019").collect()
    assert sorted(map(tuple, got)) == [
        (1, "10.0.0.1", "a", 443, "Weak TLS cipher", None, "BID-5, CVE-2019-1"),
        (2, "10.0.0.2", None, None, "Other", "uses tls 1.0", "CVE-2019-1")]
    lists = {tuple(r) for r in ops.vuln_ref_lists(vulns.where("id < 3"), links, refs).collect()}
    assert lists == {(1, "BID-5, CVE-2019-1"), (2, "CVE-2019-1")}
    one = ops.host_vulns(vulns, services, links, refs, 2).collect()
    assert [tuple(r) for r in one] == [(2, "Other", "uses tls 1.0", None, None, "CVE-2019-1")]


def test_banner_progress_rounds_once(spark):
    from pyspark.sql import functions as F

    from hostlens.operators.coverage import banner_progress
    # 3 of 20,001 is 0.014999 percent
    rows = spark.range(20_001).select(F.lit("tcp").alias("proto"), F.when(F.col("id") < 3, " ").otherwise("").alias("info"))
    assert banner_progress(rows).first()["pct"] == 0.01
    assert banner_progress(rows.limit(0)).first()["pct"] is None
