"""Incremental ingestion of scan results as files arrive.

Each job is a Structured Streaming file source (``readStream``) with a
checkpoint, so a restart neither loses nor repeats a file, processed files
can be archived (``cleanSource``; Spark moves a batch's files once the next
batch commits), and every micro-batch is folded into the current state with
``foreachBatch``:

* the state is a folder of snapshots; a batch writes the next snapshot in
  sequence, notes stream and batch in it and marks it published last, so a replayed
  batch changes nothing, a new checkpoint goes on from the newest snapshot and readers
  never see a partial one;
* the fold is associative and idempotent (see :mod:`hostlens.operators.merge`),
  so replays, re-delivered files, late files and any batch split give the
  same final state as a single batch job over all inputs;
* the Nmap and Nessus states are split by address (:mod:`hostlens.sinks.parts`): a batch reads
  and writes only the parts of its own addresses, and only keys present in the batch are
  re-aggregated (``fold_batch``).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.operators import merge as mg
from hostlens.operators.cleaning import prune_services
from hostlens.operators.imports import nessus_inventory
from hostlens.operators.web import clean_web_results
from hostlens.sinks.parts import part_of, read_parts, touched_parts, write_parts
from hostlens.sinks.snapshots import (holds_batch, latest_published, mark_batch, mark_published,
                                      next_in_sequence)
from hostlens.sources.nessus import nessus_items
from hostlens.sources.nmap import nmap_observations
from hostlens.sources.tables import NESSUS_HOSTS, NMAP_HOSTS, NESSUS_RECORD, NMAP_RECORD


MAX_FILES = 1_000
"""Files taken into one batch."""


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream reads and keeps its progress and state."""

    inbox: str
    state: str
    checkpoint: str
    archive: str | None = None


def _file_stream(spark: SparkSession, paths: StreamPaths, fmt: str, row_tag: str | None,
                 parsed_schema: T.StructType, record_schema: T.StructType,
                 max_files: int) -> DataFrame:
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    if paths.archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", paths.archive)
    if fmt == "xml":
        raw = (reader.format("xml").option("rowTag", row_tag)
               .option("ignoreSurroundingSpaces", False).schema(record_schema).load(paths.inbox))
        return raw.select(F.col("_metadata.file_name").alias("file_name"),
                          F.col("_metadata.file_modification_time").alias("file_time"),
                          *[F.col(f"`{c}`") for c in record_schema.fieldNames()])
    # already-parsed records, one file per scan file, carrying file_name/file_time
    return reader.format(fmt).schema(parsed_schema).load(paths.inbox)


def _batch_name(spark: SparkSession, paths: StreamPaths, batch_id: int) -> str:
    """Unique over all checkpoints: batch ids alone start at 0 again with each new one."""
    metadata = spark.read.text(f"{paths.checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{json.loads(metadata)['id']}-{batch_id}"


def _run(stream: DataFrame, paths: StreamPaths, fold, once: bool = True):
    writer = (stream.writeStream.foreachBatch(fold)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _address_part() -> Column:
    return part_of(F.xxhash64("address"))


def _fold_state(spark: SparkSession, prev: str | None, target: str, table: str, incoming: DataFrame,
                key: list[str], combine: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Fold a batch into the parts of the state that hold its addresses; returns these parts."""
    incoming, path = combine(incoming), f"{target}/incoming.parquet"
    incoming.write.mode("overwrite").parquet(path)
    incoming = spark.read.schema(incoming.schema).parquet(path)
    touched = touched_parts(incoming.select(_address_part().alias("part")))
    if prev is not None:
        incoming = mg.fold_batch(read_parts(spark, prev, table, touched), incoming, key, combine)
    write_parts(spark, prev, target, table, incoming.withColumn("part", _address_part()), touched)
    return touched


# -------------------------------------------------------------------- Nmap

def nmap_inbox(spark: SparkSession, paths: StreamPaths, hosts: DataFrame, services: DataFrame,
               fmt: str = "xml", max_files: int = MAX_FILES, once: bool = True):
    """Ingest Nmap result files as they arrive, merging each batch into the
    inventory state that starts from ``hosts``/``services``.

    After each batch the state folder holds a published snapshot with the
    merged observation summaries (never pruned) and a separate refreshed
    view of current services without closed and filtered ones.  Returns the
    streaming query.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        prev = latest_published(spark, paths.state)
        batch_name = _batch_name(spark, paths, batch_id)
        if holds_batch(spark, prev, batch_name):  # replayed after a stop
            return
        target = next_in_sequence(prev, paths.state)
        obs = nmap_observations(batch, distinct_records=False)
        incoming = mg.to_summaries(mg.scan_port_observations(obs))
        if prev is None:
            incoming = incoming.unionByName(mg.to_summaries(mg.inventory_service_observations(hosts, services)))
        touched = _fold_state(spark, prev, target, "summaries", incoming, mg.SERVICE_KEY, mg.combine_summaries)
        # the refreshed view drops closed and filtered services; the merged
        # summaries themselves stay unpruned
        view = prune_services(mg.current_services(read_parts(spark, target, "summaries", touched)))
        write_parts(spark, prev, target, "services_view", view.withColumn("part", _address_part()), touched)
        mark_batch(spark, target, batch_name)
        mark_published(spark, target)

    stream = _file_stream(spark, paths, fmt, "host", NMAP_HOSTS, NMAP_RECORD, max_files)
    return _run(stream, paths, fold, once)


def nmap_current_services(spark: SparkSession, state: str, hosts: DataFrame,
                          services: DataFrame) -> DataFrame:
    """The current merged services of the newest published Nmap state; the
    initial inventory when no file has been merged yet."""
    path = latest_published(spark, state)
    if path is None:
        return mg.current_services(mg.combine_summaries(
            mg.to_summaries(mg.inventory_service_observations(hosts, services))))
    return mg.current_services(read_parts(spark, path, "summaries"))


# ------------------------------------------------------------------ Nessus

FINDING_KEY = ["address", "port", "proto", "plugin_id", "compliance_check"]


def _finding_order(scan_end, file_name, info, severity, plugin_name):
    """Newest item first: larger scan end (NULL oldest), larger file name,
    longer info, then *smaller* info; remaining ties go to the larger
    severity, then the larger plugin name.  "Smaller info" is encoded by
    inverting the hex digits of the UTF-8 bytes (strings of equal length
    never stand in a prefix relation), so a plain maximum picks the newest
    item and partial aggregation stays possible."""
    inverted = F.translate(F.hex(F.encode(info, "UTF-8")), "0123456789ABCDEF",
                           "FEDCBA9876543210")
    return F.struct(scan_end.alias("t"), file_name.alias("f"),
                    F.length(info).alias("n"), inverted.alias("inv"),
                    severity.alias("sev"), plugin_name.alias("pn"))


def finding_summaries(items: DataFrame) -> DataFrame:
    """One summary row per Nessus item (see :func:`combine_findings`)."""
    okey = _finding_order(F.col("scan_end"), F.col("file_name"), F.col("info"),
                          F.col("severity"), F.col("plugin_name"))
    return items.select(*FINDING_KEY, okey.alias("okey"),
                        F.struct("plugin_name", "severity", "info", "refs").alias("v"),
                        F.col("scan_end").alias("last_seen"))


def combine_findings(summaries: DataFrame) -> DataFrame:
    """One current finding per ``(address, port, proto, plugin_id,
    compliance_check)``; a NULL compliance check is a key of its own."""
    return summaries.groupBy(*FINDING_KEY).agg(
        F.max("okey").alias("okey"), F.max_by("v", "okey").alias("v"),
        F.max("last_seen").alias("last_seen"))


def current_findings(summaries: DataFrame) -> DataFrame:
    return summaries.select(*FINDING_KEY, F.col("v.plugin_name").alias("plugin_name"),
                            F.col("v.severity").alias("severity"),
                            F.col("v.info").alias("info"), "last_seen")


def nessus_inbox(spark: SparkSession, paths: StreamPaths, fmt: str = "xml",
                 max_files: int = MAX_FILES, once: bool = True):
    """Ingest Nessus result files as they arrive into a current findings
    table; each batch publishes findings, vulns and vulns_refs snapshots."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        prev = latest_published(spark, paths.state)
        batch_name = _batch_name(spark, paths, batch_id)
        if holds_batch(spark, prev, batch_name):  # replayed after a stop
            return
        target = next_in_sequence(prev, paths.state)
        incoming = finding_summaries(nessus_items(batch, distinct_records=False))
        touched = _fold_state(spark, prev, target, "findings", incoming, FINDING_KEY, combine_findings)
        state = read_parts(spark, target, "findings", touched)
        items = state.select(*FINDING_KEY, F.col("okey.t").alias("scan_end"),
                             F.col("okey.f").alias("file_name"), "v.plugin_name", "v.info",
                             "v.refs", F.lit(None).cast("string").alias("fqdn"),
                             F.lit(None).cast("string").alias("mac"),
                             F.lit("Unknown").alias("os_name"),
                             F.lit(None).cast("string").alias("svc_name"))
        inv = nessus_inventory(items)
        # a host's id is the hash of its address
        vulns = inv["vulns"].withColumn("part", part_of(F.col("host_id")))
        write_parts(spark, prev, target, "vulns", vulns, touched)
        links = inv["vulns_refs"].join(vulns.select(F.col("id").alias("vuln_id"), "part"), "vuln_id")
        write_parts(spark, prev, target, "vulns_refs", links, touched)
        mark_batch(spark, target, batch_name)
        mark_published(spark, target)

    stream = _file_stream(spark, paths, fmt, "ReportHost", NESSUS_HOSTS, NESSUS_RECORD,
                          max_files)
    return _run(stream, paths, fold, once)


def nessus_current_findings(spark: SparkSession, state: str) -> DataFrame:
    """The current findings of the newest published Nessus state (empty
    before the first file)."""
    path = latest_published(spark, state)
    if path is None:
        empty = spark.createDataFrame([], NESSUS_HOSTS)
        return current_findings(combine_findings(finding_summaries(nessus_items(empty))))
    return current_findings(read_parts(spark, path, "findings"))


# ------------------------------------------------------------- web results

WEB_RESULT_FILES = T.StructType([T.StructField("url", T.StringType()),
                                 T.StructField("response_code", T.IntegerType()),
                                 T.StructField("phase", T.IntegerType())])


def web_results_inbox(spark: SparkSession, paths: StreamPaths, fmt: str = "parquet",
                      max_files: int = MAX_FILES, once: bool = True):
    """Keep the cleaned web results current while probe results arrive.

    Raw rows are kept per source file (a re-delivered file replaces its own
    rows), and after each batch the whole cleaning is re-run and published
    as a complete new snapshot, since a late row can remove rows published
    earlier.
    """
    raw_dir = f"{paths.state.rstrip('/')}/raw"

    def fold(batch: DataFrame, batch_id: int) -> None:
        target = next_in_sequence(latest_published(spark, paths.state), paths.state)
        (batch.withColumn("_src", F.col("_metadata.file_name"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_src").parquet(raw_dir))
        rows = spark.read.schema(WEB_RESULT_FILES).parquet(raw_dir)
        clean_web_results(rows).write.mode("overwrite").parquet(f"{target}/web_results.parquet")
        mark_published(spark, target)

    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    if paths.archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", paths.archive)
    stream = reader.format(fmt).schema(WEB_RESULT_FILES).load(paths.inbox) \
        .select("url", "response_code", "phase", "_metadata")
    return _run(stream, paths, fold, once)


def web_results_current(spark: SparkSession, state: str) -> DataFrame:
    """The newest published cleaned web results (empty before the first file)."""
    path = latest_published(spark, state)
    if path is None:
        return spark.createDataFrame([], WEB_RESULT_FILES)
    return spark.read.schema(WEB_RESULT_FILES).parquet(f"{path}/web_results.parquet")
