"""A host holding a third of all findings: the join to hosts is split by
adaptive execution, and results are unchanged.  Findings without a service:
the merge spreads them over its tasks."""

from __future__ import annotations

from collections import Counter
from hostlens.plans.search import vulns_export_rows
from hostlens.sources.tables import HOSTS, REFS, SERVICES, VULNS, VULNS_REFS

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_host_join_is_split_and_exact(spark):
    # a made-up inventory for the test: host 1 holds a third of the findings
    n = 6000
    hosts = [(i, f"10.0.{i // 256}.{i % 256}", f"h{i}", None, None, None, None, None, None,
              None) for i in range(1, 401)]
    vulns = [(v, 1 if v % 3 == 0 else 1 + v % 400, None, f"plugin {v % 7}", f"out {v}", None)
             for v in range(n)]
    refs = [(1, "NSS-1"), (2, "CVE-2020-1")]
    links = [(v, 1 + v % 2) for v in range(n)]
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        df = vulns_export_rows(spark.createDataFrame(hosts, HOSTS),
                               spark.createDataFrame([], SERVICES),
                               spark.createDataFrame(vulns, VULNS),
                               spark.createDataFrame(links, VULNS_REFS),
                               spark.createDataFrame(refs, REFS))
        got = Counter(map(tuple, df.collect()))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isSkewJoin=true" in plan or "skew=true" in plan
    by_id = {h[0]: h for h in hosts}
    names = {1: "NSS-1", 2: "CVE-2020-1"}
    want = Counter((by_id[h][1], by_id[h][2], None, name, names[1 + v % 2], info)
                   for v, h, _, name, info, _ in vulns)
    assert got == want
