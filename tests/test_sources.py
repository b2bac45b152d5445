"""Readers for raw XML scan files, in batch and as a stream of arriving
files.  The scan files are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from hostlens.sources.nmap import nmap_observations, read_nmap_xml
from hostlens.sources.tables import HOSTS, SERVICES
from hostlens.streaming import inbox as ib

NMAP_1 = """<?xml version="1.0"?>
<nmaprun scanner="nmap">
<host starttime="1772012161" endtime="1772012376"><status state="up" reason="syn-ack"/>
<address addr="10.0.0.47" addrtype="ipv4"/><address addr="58:5D:82:E3:7A:F4" addrtype="mac"/>
<hostnames><hostname name="ren.corp.example" type="PTR"/></hostnames>
<ports><port protocol="tcp" portid="22"><state state="open" reason="syn-ack"/>
<service name="ssh" product="OpenSSH" version="7.4" extrainfo="protocol 2.0"/></port></ports>
<os><osmatch name="Linux" accuracy="90"/><osmatch name="Solaris" accuracy="95"/></os>
</host>
<host starttime="1" endtime="2"><status state="down"/><address addr="10.0.0.48" addrtype="ipv4"/></host>
</nmaprun>"""

NMAP_2 = """<?xml version="1.0"?>
<nmaprun><host starttime="1772099000" endtime="1772099100"><status state="up"/>
<address addr="10.0.0.47" addrtype="ipv4"/>
<ports><port protocol="tcp" portid="22"><state state="closed"/><service name="ssh"/></port>
<port protocol="tcp" portid="80"><state state="open"/></port></ports></host></nmaprun>"""

NESSUS = """<?xml version="1.0"?>
<NessusClientData_v2><Report name="r">
<ReportHost name="10.0.0.61"><HostProperties><tag name="host-ip">10.0.0.61</tag>
<tag name="HOST_END">1772874889</tag><tag name="operating-system">Linux</tag></HostProperties>
<ReportItem port="0" protocol="tcp" svc_name="general" pluginID="10079" pluginName="Anon"
 severity="1"><description>d</description><plugin_output>out</plugin_output></ReportItem>
<ReportItem port="22" protocol="tcp" svc_name="ssh" pluginID="21745" pluginName="Auth"
 severity="2"><description>desc</description><cve>CVE-1</cve><cve>CVE-2</cve>
<cm:compliance-check-name>chk</cm:compliance-check-name></ReportItem>
</ReportHost></Report></NessusClientData_v2>"""


def _write(path, text, mtime=None):
    with open(path, "w") as f:
        f.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))


def test_nmap_xml_observations(spark):
    d = tempfile.mkdtemp(prefix="nmap-")
    _write(f"{d}/scan1.xml", NMAP_1)
    rows = {r.address: r for r in nmap_observations(read_nmap_xml(spark, f"{d}/scan1.xml"))
            .collect()}
    up = rows["10.0.0.47"]
    assert (up.mac, up.hostname, up.os_name, up.port, up.state, up.info) == (
        "58:5D:82:E3:7A:F4", "ren.corp.example", "Solaris", 22, "open",
        "OpenSSH 7.4 protocol 2.0")
    down = rows["10.0.0.48"]
    assert (down.os_name, down.port, down.info, down.host_state) == ("Unknown", None, None,
                                                                     "down")


def test_nmap_xml_inbox_stream_with_restart_and_late_file(spark):
    root = tempfile.mkdtemp(prefix="inbox-")
    paths = ib.StreamPaths(inbox=f"{root}/in", state=f"{root}/state",
                           checkpoint=f"{root}/cp", archive=f"{root}/done")
    os.makedirs(paths.inbox)
    hosts = spark.createDataFrame([], HOSTS)
    services = spark.createDataFrame([], SERVICES)
    _write(f"{paths.inbox}/b.xml", NMAP_2, 1_700_000_000)
    ib.nmap_inbox(spark, paths, hosts, services, fmt="xml")
    # the older scan arrives late and must not override the newer one
    _write(f"{paths.inbox}/a.xml", NMAP_1, 1_700_000_100)
    ib.nmap_inbox(spark, paths, hosts, services, fmt="xml")
    ib.nmap_inbox(spark, paths, hosts, services, fmt="xml")
    got = {(r.address, r.port): (r.state, r.info) for r in
           ib.nmap_current_services(spark, paths.state, hosts, services).collect()}
    assert got == {("10.0.0.47", 22): ("closed", "OpenSSH 7.4 protocol 2.0"),
                   ("10.0.0.47", 80): ("open", "")}
    snaps = [n for n in os.listdir(paths.state) if n.startswith("snapshot-")]
    assert len(snaps) == 2
    # files of committed batches move to the archive (the newest one moves
    # when the next batch commits); none is processed twice
    archived = [f for _, _, files in os.walk(paths.archive) for f in files]
    assert "b.xml" in archived and "b.xml" not in os.listdir(paths.inbox)

    # a new checkpoint counts its batches from 0 again; its files are merged all the same
    fresh = ib.StreamPaths(inbox=f"{root}/in2", state=paths.state, checkpoint=f"{root}/cp2")
    os.makedirs(fresh.inbox)
    _write(f"{fresh.inbox}/c.xml", NMAP_1.replace("10.0.0.47", "10.0.0.99"), 1_700_000_200)
    ib.nmap_inbox(spark, fresh, hosts, services, fmt="xml")
    now = {r.address for r in ib.nmap_current_services(spark, paths.state, hosts, services).collect()}
    assert now == {"10.0.0.47", "10.0.0.99"}


@pytest.mark.parametrize("table", ["nmap_hosts", "nessus_hosts"])
def test_a_batch_writes_only_the_parts_of_its_addresses(spark, tmp_path, table):
    from conftest import data_root
    from hostlens.sinks.parts import manifest_of, read_parts
    from hostlens.sinks.snapshots import latest_published
    from hostlens.sources.tables import read_table

    paths = ib.StreamPaths(*(str(tmp_path / x) for x in ("in", "state", "checkpoint")))
    records = read_table(spark, str(data_root() / "odd"), table)
    few = records.orderBy("file_time", F.xxhash64(*records.columns)).limit(3)
    empty = spark.createDataFrame([], HOSTS), spark.createDataFrame([], SERVICES)
    name, run, current = {
        "nmap_hosts": ("summaries", lambda p: ib.nmap_inbox(spark, p, *empty, fmt="parquet"),
                       lambda p: ib.nmap_current_services(spark, p.state, *empty)),
        "nessus_hosts": ("findings", lambda p: ib.nessus_inbox(spark, p, fmt="parquet"),
                         lambda p: ib.nessus_current_findings(spark, p.state))}[table]
    files = []
    for delivery in (records, few, few.limit(0)):
        delivery.write.mode("append").parquet(paths.inbox)
        run(paths)
        files.append(set(read_parts(spark, latest_published(spark, paths.state), name).inputFiles()))
    parts = manifest_of(spark, latest_published(spark, paths.state))[name]["parts"]
    rewritten = {p for p, snapshot in parts.items() if not snapshot.endswith("-000000000000")}
    assert 0 < len(rewritten) <= 3 < len(parts)
    assert {f.split("part=")[1].split("/")[0] for f in files[1] - files[0]} == rewritten
    assert files[2] == files[1]

    # repeated records and an empty delivery leave the state of a single batch
    whole = ib.StreamPaths(*(str(tmp_path / "whole" / x) for x in ("in", "state", "checkpoint")))
    records.write.parquet(whole.inbox)
    run(whole)
    assert sorted(map(str, current(paths).collect())) == sorted(map(str, current(whole).collect()))


def test_read_pages_and_missing_folder(spark, tmp_path):
    from hostlens.sources.files import read_pages
    # made-up saved page sources for the test
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "http.10.0.0.5.80.txt").write_text("<title>Cam</title>\nline")
    (tmp_path / "empty").mkdir()
    got = [tuple(r) for r in read_pages(spark, str(tmp_path / "pages")).collect()]
    assert got == [("http.10.0.0.5.80.txt", "<title>Cam</title>\nline")]
    assert read_pages(spark, str(tmp_path / "empty")).count() == 0
    assert read_pages(spark, str(tmp_path / "absent")).count() == 0


def test_read_web_results_and_scanner_docs(spark, tmp_path):
    import json

    from hostlens.sources.files import read_scanner_docs, read_web_results
    (tmp_path / "r.csv").write_text('url,response_code,phase\nhttp://a,404,1\n"http://b,x",,2\n')
    got = sorted(map(tuple, read_web_results(spark, str(tmp_path / "r.csv"), "csv").collect()))
    assert got == [("http://a", 404, 1), ("http://b,x", None, 2)]
    doc = {"doc_type": "host", "scan_id": 1, "host_id": 2, "plugin_id": None,
           "hostname": "h", "body": json.dumps({"vulnerabilities": []})}
    (tmp_path / "docs.json").write_text(json.dumps(doc) + "\n")
    rows = read_scanner_docs(spark, str(tmp_path / "docs.json")).collect()
    assert [(r.doc_type, r.scan_id, r.host_id, r.body) for r in rows] == [
        ("host", 1, 2, '{"vulnerabilities": []}')]


def test_generic_page(spark):
    from hostlens.operators.search import page
    df = spark.createDataFrame([(i, f"n{i % 7}") for i in range(50)], "id int, name string")
    got = [tuple(r) for r in page(df, [F.col("name"), F.col("id")], 10, 2).collect()]
    want = sorted(((i, f"n{i % 7}") for i in range(50)), key=lambda r: (r[1], r[0]))[10:20]
    assert got == [(k + 11, *r) for k, r in enumerate(want)]
