"""Scanner-document analytics: hand-made documents and brute-force checks."""

from __future__ import annotations

import json

from conftest import data_root
from hostlens.operators import scans as sc
from hostlens.sources.tables import SCANNER_DOCS, read_table


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCANNER_DOCS)


def test_scan_host_list_last_id_wins(spark):
    # made-up saved responses for the test
    body = {"hosts": [{"host_id": 1, "hostname": "h1"}, {"host_id": 1, "hostname": "h1"},
                      {"host_id": 2, "hostname": "h2"}],
            "comphosts": [{"host_id": 3, "hostname": "h1"}]}
    docs = _docs(spark, [("scan", 7, None, None, None, json.dumps(body)),
                         ("scan", 8, None, None, None, json.dumps({"hosts": []}))])
    got = sorted(map(tuple, sc.scan_host_list(docs).collect()))
    assert got == [(7, "h1", 3), (7, "h2", 2)]


def test_compliance_results_pairs_and_sorted_detail(spark):
    # made-up saved responses for the test
    scan = {"hosts": [], "comphosts": [{"host_id": 1, "hostname": "a"},
                                       {"host_id": 2, "hostname": "b"}],
            "compliance": [{"plugin_id": 5}, {"plugin_id": 6}]}
    detail = {"detail": {"z": 1, "a": {"y": [1, 2], "b": "x"}}}
    docs = _docs(spark, [("scan", 1, None, None, None, json.dumps(scan)),
                         ("compliance", 1, 1, 5, None, json.dumps(detail)),
                         ("compliance", 1, 1, 5, None, json.dumps(detail))])
    got = sorted(map(tuple, sc.compliance_results(docs).collect()), key=repr)
    assert got == sorted([(1, 1, "a", 5, '{"a":{"b":"x","y":[1,2]},"z":1}'),
                          (1, 1, "a", 6, None), (1, 2, "b", 5, None), (1, 2, "b", 6, None)],
                         key=repr)


def test_plugin_results_match_brute_force(spark):
    d = str(data_root() / "odd")
    docs = read_table(spark, d, "scanner_docs")
    plugins = [41028, 10079, 20007]
    got = sorted(map(tuple, sc.plugin_results(docs, plugins).collect()), key=repr)
    rows = {tuple(r) for r in docs.collect()}
    parsed = [(r[0], r[1], r[2], r[3], r[4], json.loads(r[5])) for r in rows]
    details = {}
    for t, _, _, pid, _, b in parsed:
        if t == "plugin" and pid in plugins and b.get("attributes") is not None:
            fn = [a["attribute_value"] for a in b["attributes"] if a["attribute_name"] == "fname"]
            details[pid] = (b.get("name"), fn[-1] if fn else None)
    want = []
    for t, scan_id, _, _, _, b in parsed:
        if t != "scan":
            continue
        for h in b.get("hosts") or []:
            for pid, (name, fname) in details.items():
                for t2, s2, h2, p2, hn2, b2 in parsed:
                    if t2 == "output" and (s2, h2, p2) == (scan_id, h["host_id"], pid):
                        for i, o in enumerate(b2.get("outputs") or []):
                            text = o.get("plugin_output")
                            want.append((scan_id, h["host_id"], h["hostname"], pid, name, fname,
                                         "output", i + 1, "Success" if text is None else text))
                    if t2 == "trail" and (s2, hn2, p2) == (scan_id, h["hostname"], pid):
                        for i, o in enumerate(b2.get("trails") or []):
                            want.append((scan_id, h["host_id"], h["hostname"], pid, name, fname,
                                         "trail", i + 1, o.get("output")))
    assert got == sorted(want, key=repr)


def test_export_manifest_names(spark):
    # made-up scan list for the test
    body = {"folders": [{"id": 1, "name": "A/B", "type": "custom"},
                        {"id": 2, "name": "Trash", "type": "trash"}],
            "scans": [{"id": 1, "name": " x/y\\z ", "folder_id": 1, "status": "completed"},
                      {"id": 2, "name": "t", "folder_id": 2, "status": "completed"},
                      {"id": 3, "name": "r", "folder_id": 1, "status": "running"},
                      {"id": 4, "name": "n", "folder_id": 9, "status": "completed"}]}
    docs = _docs(spark, [("scan_list", None, None, None, None, json.dumps(body))])
    got = sorted((r.scan_id, r.path) for r in sc.export_manifest(docs).collect())
    assert got == [(1, "A/B/x_y_z _1.nessus")]
    with_trash = sorted(r.scan_id for r in sc.export_manifest(docs, include_trash=True).collect())
    assert with_trash == [1, 2]


def test_scan_summary_filters(spark):
    # made-up saved scans for the test
    docs = _docs(spark, [
        ("scan", 1, None, None, None, json.dumps({"info": {"name": "a", "status": "running",
                                                           "scan_start": 0, "scan_end": None}})),
        ("scan", 2, None, None, None, json.dumps({"info": {"name": "b", "status": "completed",
                                                           "scan_start": 0, "scan_end": 65}})),
        ("scan_list", None, None, None, None, json.dumps(
            {"scans": [{"id": 1, "folder_id": 3}, {"id": 2, "folder_id": 4}], "folders": []}))])
    assert [r.scan_id for r in sc.scan_summary(docs, status="running").collect()] == [1]
    assert [r.scan_id for r in sc.scan_summary(docs, folder_id=4).collect()] == [2]
    assert [(r.duration, r.end) for r in sc.scan_summary(docs, name="b").collect()] == [
        ("1:05", "1970/01/01 00:01:05")]
    counts = {r.status: r.scans for r in sc.scan_status_counts(docs).collect()}
    assert counts == {"running": 1, "completed": 1}


def test_finished_scan_replaces_its_running_copy(spark):
    # made-up copies of one saved scan, the running one with the larger name
    infos = [{"name": "z", "status": "running", "scan_start": 0, "scan_end": None},
             {"name": "a", "status": "completed", "scan_start": 0, "scan_end": 60}]
    docs = _docs(spark, [("scan", 1, None, None, None, json.dumps({"info": i})) for i in infos])
    assert [(r.name, r.status) for r in sc.scan_summary(docs).collect()] == [("a", "completed")]
