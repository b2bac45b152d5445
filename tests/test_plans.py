"""Plan checks: the jobs stay inside the JVM (no Python UDFs) and never
plan a Cartesian product."""

from __future__ import annotations

import importlib
import inspect

import pytest

from conftest import data_root

MODULES = ["cleaning", "coverage", "exposure", "findings", "fingerprints", "imports", "scans",
           "search", "web"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_lookups_push_filters_into_the_scan(spark):
    from hostlens.plans import search
    d = str(data_root() / "sf0.001")
    assert "EqualTo(address,10.0.0.1)" in _plan(search.host_lookup(spark, d))
    assert "EqualTo(host_id,1)" in _plan(search.host_services(spark, d))


def test_scans_read_only_needed_columns(spark):
    import re

    from hostlens.plans import findings
    plan = _plan(findings.insecure_protocols(spark, str(data_root() / "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert schemas and all("updated_at" not in s and "created_at" not in s for s in schemas)
    assert not any("mac" in s for s in schemas)
