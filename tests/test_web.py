"""Web result cleaning edge cases, checked against a brute-force model."""

from __future__ import annotations

from collections import Counter

from hostlens.operators import web as wb
from hostlens.sources.tables import DIR_LOGS, WEB_RESULTS


def _lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def _under(url, base):
    return _lower(url).startswith(_lower(base) + "/")


def _brute_clean(rows):
    first = [r for r in rows if r[2] == 1 and r[1] != 400]
    bases = {r[0] for r in first if r[1] == 404}
    s3 = first + [r for r in rows if r[2] == 2]
    s4 = [r for r in s3 if not (r[1] == 404 and any(_under(r[0], b) for b in bases))]
    return [r for r in s4 if not (r[1] == 404 and any(
        c[1] is not None and c[1] != 404 and _under(c[0], r[0]) for c in s4))]


ROWS = [
    ("http://a", 404, 1), ("http://a/x", 200, 2), ("http://b", 404, 1), ("http://bb/x", 200, 2),
    ("http://c", 404, 1), ("HTTP://C/deep", 404, 2), ("http://c/deep/more", 404, 2),
    ("http://d", 400, 1), ("http://d/x", 400, 2), ("http://e", 404, 1), ("http://e/y", 400, 2),
    ("http://f%", 404, 1), ("http://fx/y", 200, 2), ("http://g", None, 1),
    ("http://g/ü", 404, 2), ("http:", 404, 1), ("http://h/z", 404, 2),
    ("http://a", 404, 1), ("http://ÄB", 404, 1), ("http://äb/x", 200, 2),
]


def test_cleaning_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, WEB_RESULTS)
    got = Counter(tuple(r) for r in wb.clean_web_results(df).collect())
    assert got == Counter(_brute_clean(ROWS))


def test_superseded_example(spark):
    df = spark.createDataFrame([("http://a", 404, 1), ("http://a/x", 200, 1),
                                ("http://b", 404, 1), ("http://bb/x", 200, 1)], WEB_RESULTS)
    got = {r.url for r in wb.drop_superseded_not_found(df).collect()}
    assert got == {"http://a/x", "http://b", "http://bb/x"}


def test_scheme_level_base_is_exact(spark):
    df = spark.createDataFrame([("http:", 404, 1), ("http://x/y", 404, 2),
                                ("https://x", 404, 2)], WEB_RESULTS)
    bases = wb.not_found_bases(df)
    got = {r.url for r in wb.drop_not_found_children(df, bases).collect()}
    assert got == {"http:", "https://x"}


def test_discovered_urls(spark):
    # made-up directory-guessing log lines for the test
    logs = spark.createDataFrame([
        ("a.log", 1, "+ http://h/admin (CODE:200|SIZE:10)"), ("a.log", 2, "==> DIRECTORY: x"),
        ("a.log", 3, "+"), ("a.log", 4, "+  http://h/two"), ("a.log", 5, " + no")], DIR_LOGS)
    got = sorted(tuple(r) for r in wb.discovered_urls(logs).collect())
    assert got == [("a.log", 1, "http://h/admin"), ("a.log", 3, "+"), ("a.log", 4, "")]
