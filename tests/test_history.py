"""Consecutive state changes against a brute-force model, with a hot key
spread over several slices."""

from __future__ import annotations

import datetime as dt
import random

from hostlens.operators.history import consecutive_pairs


def test_pairs_match_brute_force_with_hot_key(spark):
    # made-up observations for the test, a third of them on one port
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        key = ("10.0.0.1", 22, "tcp") if i % 3 else (f"10.0.0.{rnd.randint(2, 40)}", 80, "tcp")
        state = rnd.choice(["open", "closed", None])
        rows.append((*key, state, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i // 2),
                     f"f{rnd.randint(0, 3)}"))
    df = spark.createDataFrame(rows, "address string, port int, proto string, state string, "
                                     "t timestamp, f string")
    got = consecutive_pairs(df, ["address", "port", "proto"], ["t", "f", "state"], "state",
                            slice_seconds=14_400)
    got = sorted(map(tuple, got.collect()), key=repr)
    want = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[:3], []).append(r)
    for key, obs in by_key.items():
        obs.sort(key=lambda r: (r[4], r[5], (r[3] is not None, r[3] or "")))
        for a, b in zip(obs, obs[1:]):
            if a[3] != b[3]:
                want.append((*key, a[3], b[3], a[4], b[4]))
    assert got == sorted(want, key=repr)
