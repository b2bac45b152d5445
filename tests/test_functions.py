"""Column expressions against plain Python models."""

from __future__ import annotations

import ipaddress
import random

from pyspark.sql import functions as F

from hostlens.functions.columns import (epoch_to_text, duration_text, ip_sort_key, port_list,
                                        url_ancestors)


def _py_key(a: str):
    try:
        ip = ipaddress.ip_address(a)
        if ip.version == 4 and a.count(".") == 3 and all(p.isdigit() for p in a.split(".")):
            return (0, int(ip), "")
        if ip.version == 6:
            return (1, int(ip), "")
    except ValueError:
        pass
    return (2, 0, a.encode())


def test_ip_sort_key_orders_like_network_addresses(spark):
    # made-up addresses for the test
    rnd = random.Random(7)
    addrs = ["10.0.0.9", "10.0.0.10", "9.255.255.255", "fd00::1", "fd00:0:0::2", "::1",
             "::", "fd00:4e1:7::c5", "::ffff:10.0.0.1", "256.1.1.1", "host.example", "",
             "10.0.0", "FD00::A", "1:2:3:4:5:6:7:8", "1::2::3", "zzz", "10.0.0.1/32"]
    addrs += [".".join(str(rnd.randint(0, 255)) for _ in range(4)) for _ in range(200)]
    addrs += [f"fd{rnd.randint(0, 255):02x}::{rnd.randint(0, 65535):x}" for _ in range(50)]
    df = spark.createDataFrame([(a,) for a in addrs], "address string")
    got = [r.address for r in df.orderBy(ip_sort_key(F.col("address")), "address").collect()]
    want = sorted(addrs, key=lambda a: (_py_key(a), a))
    assert [_py_key(a) for a in got] == [_py_key(a) for a in want]


def test_port_list():
    assert port_list("22, x,80") == [22, 80]
    assert port_list("x") == []
    assert port_list("") == []
    assert port_list(" 443 ,8443,,") == [443, 8443]


def test_url_ancestors(spark):
    df = spark.createDataFrame([("HTTP://A/b/C",)], "url string")
    got = df.select(url_ancestors(F.col("url"))).first()[0]
    assert got == ["http:", "http:/", "http://a", "http://a/b"]


def test_time_rendering_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0, 4504), (1772012161, None)], "s long, d long")
        rows = df.select(epoch_to_text(F.col("s")).alias("t"),
                         duration_text(F.lit(0), F.col("d")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].t == "1970/01/01 00:00:00" and rows[0].d == "75:04"
    assert rows[1].t == "2026/02/25 09:36:01" and rows[1].d is None


def test_basic_regex_translation():
    import re

    from hostlens.functions.patterns import bre_to_java

    cases = [("a.b", "axb", True), ("a+b", "a+b", True), ("a+b", "aab", False),
             ("(x)", "(x)", True), ("a{2}", "a{2}", True), ("a|b", "a|b", True),
             ("*star", "*star", True), ("ab**c", "abbbc", True), ("^ab", "xab", False),
             ("ab$", "ab", True), ("a$b", "a$b", True), ("[0-9]x", "5x", True),
             ("[^a]b", "\nb", False), ("a\\.b", "axb", False), ("a\\.b", "a.b", True),
             ("[[:digit:]]x", "5x", True), ("[[:digit:]]x", "dx", False), ("[^[:alpha:]_]b", "_b", False),
             ("a\\{2\\}b", "aab", True), ("^a\\{2\\}b", "ab", False), ("a\\{1,\\}b", "b", False),
             ("\\(a\\)\\1b", "aab", True), ("^\\(a\\)\\1b", "ab", False), ("\\(ab\\)*c", "ababc", True),
             ("\\(^a\\)b", "xab", False), ("[]x]y", "]y", True), ("[[.-.]]a", "-a", True)]
    for pattern, text, want in cases:
        assert (re.search(bre_to_java(pattern), text) is not None) == want, pattern


def test_display_rendering(spark):
    from hostlens.functions.columns import display
    df = spark.createDataFrame([(None,), ("",), ("short",), ("x" * 120,)], "v string")
    got = [r[0] for r in df.select(display(F.col("v"), "-", 100)).collect()]
    assert got == ["-", "-", "short", "x" * 100 + "..."]
    plain = [r[0] for r in df.select(display(F.col("v"), "Unknown", 80, ellipsis=False))
             .collect()]
    assert plain == ["Unknown", "Unknown", "short", "x" * 80]
