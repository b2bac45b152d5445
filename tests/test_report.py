"""The findings report holds exactly the rows of each family, computed on
the refreshed inventory."""

from __future__ import annotations

import tempfile
from collections import Counter

from conftest import data_root
from hostlens.operators import findings as fnd
from hostlens.plans.findings import findings_report


def test_report_sections_are_the_families(spark):
    d = str(data_root() / "sf0.01")
    out = tempfile.mkdtemp(prefix="report-")
    report = findings_report(spark, d, out_dir=out)
    rows = report.collect()
    by = Counter((r.section, r.check) for r in rows)
    assert {s for s, _ in by} <= {"service", "plugin", "compliance", "quality"}
    insecure = [r for r in rows if r.section == "service" and r.check.startswith("P")]
    assert insecure, "the refreshed inventory still exposes insecure protocols"
    assert all(r.title for r in rows)
    assert len(rows) == len({tuple(r) for r in rows}) + sum(
        n - 1 for n in Counter(tuple(r) for r in rows).values())


def test_report_equals_union_of_families(spark):
    import glob

    from hostlens.plans.common import findings_input
    d = str(data_root() / "odd")
    out = tempfile.mkdtemp(prefix="report-")
    report = findings_report(spark, d, out_dir=out)
    [inv] = glob.glob(f"{out}/inventory-*")
    f = findings_input(spark, d, hosts=spark.read.parquet(f"{inv}/hosts.parquet"),
                       services=spark.read.parquet(f"{inv}/services.parquet"))
    key = ["section", "check", "address", "host_name", "os_name", "port", "service", "detail"]
    want = Counter()

    def add(df, section, check, **cols):
        for r in df.collect():
            d_ = r.asDict()
            row = {"section": section, "check": check(d_) if callable(check) else check}
            for k in key[2:]:
                src = cols.get(k, k if k in d_ else None)
                row[k] = d_.get(src) if src else None
            want[tuple(row[k] for k in key)] += 1

    add(fnd.insecure_protocols(f), "service", lambda r: r["check"])
    add(fnd.outdated_services(f), "service", lambda r: r["check"], detail="info")
    add(fnd.common_findings(f), "plugin", lambda r: str(r["plugin_id"]))
    add(fnd.critical_service_findings(f), "plugin", lambda r: str(r["plugin_id"]))
    add(fnd.critical_host_findings(f), "plugin", lambda r: r["label"], detail="qualifier",
        port=None, service=None)
    add(fnd.compliance_findings(f), "compliance", lambda r: r["check"])
    add(fnd.unprivileged_scans(f), "quality", "unprivileged")
    add(fnd.failed_authentication(f), "quality", "failed_auth", detail="vuln_name",
        host_name=None)
    add(fnd.duplicate_macs(f.hosts), "quality", "duplicate_mac", host_name="name", detail="mac",
        os_name=None)
    add(fnd.unknown_host_banners(f.hosts, f.services), "quality", "unknown_host",
        detail="info", host_name=None, os_name=None)
    add(fnd.devices_for_review(f.hosts), "quality", "review", host_name=None, os_name=None)
    got = Counter(tuple(r[k] for k in key) for r in report.collect())
    assert got == want
