"""Odd input that jobs must survive, and job arguments; all rows are made up for the tests."""

from __future__ import annotations

import json

import pytest

from hostlens.__main__ import job_arguments
from hostlens.operators.coverage import web_probe_gaps
from hostlens.plans.findings import hosts_for_plugin
from hostlens.plans.scans import plugin_results, scan_export_manifest
from hostlens.sources.files import read_pages
from hostlens.sources.rules import banner_rule_errors


def test_probe_gaps_compare_address_and_port_apart(spark):
    hosts = spark.createDataFrame([(1, "fd00::1"), (2, "10.0.0.1"), (3, "FD00::2")], "id long, address string")
    services = spark.createDataFrame(
        [(1, 80, "open"), (1, 443, "open"), (2, 80, "open"), (2, 8080, "open"), (3, 8443, "open")],
        "host_id long, port int, state string")
    results = spark.createDataFrame(
        [("http://[fd00::1:80]/",), ("https://[fd00::1]/x",), ("HTTP://10.0.0.1",), ("https://10.0.0.1:80/",),
         ("http://[fd00::2]:8443",), (None,)], "url string")
    got = web_probe_gaps(hosts, services, results).collect()
    assert sorted(map(tuple, got)) == [("10.0.0.1", 8080), ("fd00::1", 80)]


def test_every_scanner_folder_gets_a_download_folder(spark, tmp_path):
    body = {"scans": [{"id": 7, "name": "a/b", "folder_id": 1, "status": "completed"}],
            "folders": [{"id": 1, "name": "Branch/Offices", "type": "custom"},
                        {"id": 2, "name": "Empty", "type": "main"}, {"id": 3, "name": "Trash", "type": "trash"}]}
    docs = spark.createDataFrame([("scan_list", None, None, None, None, json.dumps(body))],
                                 "doc_type string, scan_id long, host_id long, plugin_id long, "
                                 "hostname string, body string")
    docs.write.parquet(str(tmp_path / "data" / "scanner_docs.parquet"))
    rows = scan_export_manifest(spark, str(tmp_path / "data"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [(7, "Branch/Offices/a_b_7.nessus")]
    assert sorted(str(p.relative_to(tmp_path / "out")) for p in (tmp_path / "out").rglob("*")) == [
        "Branch", "Branch/Offices", "Empty"]


def test_malformed_page_bytes_are_replaced(spark, tmp_path):
    (tmp_path / "page.html").write_bytes("caf\u00e9 ".encode("latin-1") + "\u00e9".encode())
    assert read_pages(spark, str(tmp_path)).first()["body"] == "caf\ufffd \u00e9"


def test_port_beyond_all_numbers_is_an_error(spark):
    lines = spark.createDataFrame(
        [("banner", "r.csv", 1, "os,flavor,port,service,info,purpose,prev"),
         ("banner", "r.csv", 2, "Made-up OS,,99999999999,,x,,"), ("banner", "r.csv", 3, "Made-up OS,,80,,x,,")],
        "pack string, file_name string, line_no int, line string")
    assert [tuple(r) for r in banner_rule_errors(lines).collect()] == [("r.csv", 2, "bad_port")]


def test_job_arguments_take_the_declared_types():
    assert job_arguments(hosts_for_plugin, ["plugin_id=10079"]) == {"plugin_id": 10079}
    assert job_arguments(plugin_results, ["plugin_ids=1,2"]) == {"plugin_ids": [1, 2]}
    with pytest.raises(ValueError, match="plugin_id"):
        job_arguments(hosts_for_plugin, ["other=1"])
