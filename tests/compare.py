"""Result comparison: multisets of rows, with values normalised so that
Spark and DuckDB results can be compared exactly."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, label: str = "") -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        extra = [repr(x)[:300] for x in list((got - want).items())[:5]]
        missing = [repr(x)[:300] for x in list((want - got).items())[:5]]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}")
