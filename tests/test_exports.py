"""CSV exports round-trip exactly and keep the requested order."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from hostlens.functions.columns import ip_sort_key
from hostlens.plans import search
from hostlens.sinks.csv import read_csv_export, write_csv
from hostlens.sources.tables import HOSTS, REFS, SERVICES, VULNS, VULNS_REFS, read_table


def test_services_export_round_trip_and_order(spark):
    d = str(data_root() / "odd")
    out = tempfile.mkdtemp(prefix="export-")
    back = search.services_csv_export(spark, d, out_dir=out)
    rows = search.services_export_rows(read_table(spark, d, "hosts"),
                                       read_table(spark, d, "services"))
    assert sorted(map(tuple, back.collect()), key=repr) == \
        sorted(map(tuple, rows.collect()), key=repr)
    files = glob.glob(f"{out}/services.csv/part-*")
    assert len(files) == 1
    in_file = read_csv_export(spark, files[0], search.SERVICES_EXPORT_SCHEMA).collect()
    keyed = spark.createDataFrame(in_file, search.SERVICES_EXPORT_SCHEMA) \
        .select(ip_sort_key(F.col("Host")).alias("k"), "Port").collect()
    pairs = [(tuple(r.k), r.Port) for r in keyed]
    assert pairs == sorted(pairs)


def test_blank_null_and_newlines_survive(spark):
    df = spark.createDataFrame([("a", None), ("b", ""), ("c", " "), ("d", 'x,"y"\nz\r\n')],
                               "k string, v string")
    out = tempfile.mkdtemp(prefix="export-") + "/t.csv"
    write_csv(df, out, [F.col("k")])
    back = read_csv_export(spark, out, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_hosts_export_round_trip_and_order(spark):
    d = str(data_root() / "odd")
    out = tempfile.mkdtemp(prefix="export-")
    back = search.hosts_csv_export(spark, d, out_dir=out)
    hosts = read_table(spark, d, "hosts")
    assert back.count() == hosts.count()
    assert sorted(r.Address for r in back.collect()) == sorted(
        r.address for r in hosts.collect())
    [part] = glob.glob(f"{out}/hosts.csv/part-*")
    rows = read_csv_export(spark, part, search.HOSTS_EXPORT_SCHEMA)
    keys = [tuple(r.k) for r in rows.select(ip_sort_key(F.col("Address")).alias("k")).collect()]
    assert keys == sorted(keys)


def test_many_tasks_share_one_file(spark):
    """Rows with equal keys and line breaks stay whole, in order and in one file."""
    # made-up values
    df = spark.range(50_000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).cast("int").alias("k"),
        F.concat(F.lit('a "quoted"\n\nline,\r\n'), "id").alias("text"),
        F.when(F.col("id") % 3 == 0, "").when(F.col("id") % 3 == 1, " ").alias("blank"))
    out = tempfile.mkdtemp(prefix="export-") + "/t.csv"
    ranges = write_csv(df, out, [F.col("k")])
    back = read_csv_export(spark, out, df.schema, ranges)
    assert back.rdd.getNumPartitions() == 4
    assert max(back.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 25_000
    rows = [tuple(r) for r in back.collect()]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert sorted(rows, key=repr) == sorted(map(tuple, df.collect()), key=repr)
    [file] = glob.glob(f"{out}/[!_]*")
    # the plain reader finds one header line and the same rows
    assert [tuple(r) for r in read_csv_export(spark, file, df.schema).collect()] == rows


def test_findings_export_reads_back_in_parallel(spark):
    # a made-up inventory for the test: every third finding has no service
    n = 30_000
    tables = {
        "hosts": spark.createDataFrame([(i, f"10.0.0.{i}", f"h{i}", *[None] * 7) for i in range(1, 101)], HOSTS),
        "services": spark.createDataFrame([(i, i, 22, "tcp", "open", "ssh", "", None) for i in range(1, 101)], SERVICES),
        "vulns": spark.createDataFrame([(v, 1 + v % 100, 1 + v % 100 if v % 3 else None, f"plugin {v % 7}", f"out\n{v}", None)
                                        for v in range(n)], VULNS),
        "vulns_refs": spark.createDataFrame([(v, 1) for v in range(0, n, 2)], VULNS_REFS),
        "refs": spark.createDataFrame([(1, "NSS-1")], REFS)}
    d = tempfile.mkdtemp(prefix="export-")
    for name, rows in tables.items():
        rows.write.parquet(f"{d}/{name}.parquet")
    back = search.vulns_csv_export(spark, d, out_dir=f"{d}/out")
    assert back.rdd.getNumPartitions() > 1
    assert len(glob.glob(f"{d}/out/vulns.csv/part-*")) == 1
    want = [(f"10.0.0.{1 + v % 100}", f"h{1 + v % 100}", 22 if v % 3 else None, f"plugin {v % 7}",
             None if v % 2 else "NSS-1", f"out\n{v}") for v in range(n)]
    got = [tuple(r) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    keys = [(int(r[0].split(".")[3]), r[3]) for r in got]
    assert keys == sorted(keys)


def test_exports_without_rows_and_into_existing_folders(spark):
    df = spark.createDataFrame([], "k int, v string")
    out = tempfile.mkdtemp(prefix="export-") + "/t.csv"
    assert read_csv_export(spark, out, df.schema, write_csv(df, out, [F.col("k")])).count() == 0
    [file] = glob.glob(f"{out}/part-*")
    with open(file) as f:
        assert f.read() == "k,v\n"
    with pytest.raises(FileExistsError):
        write_csv(df, out, [F.col("k")])
