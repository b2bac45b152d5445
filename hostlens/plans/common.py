"""Shared plumbing for the end-to-end jobs: reading a data folder's tables
and its rule packs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators.findings import Findings
from hostlens.sources.rules import (BANNER_RULES_FILE, WEB_RULES_FILE, load_rule_file)
from hostlens.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def findings_input(spark: SparkSession, data_dir: str, hosts: DataFrame | None = None,
                   services: DataFrame | None = None) -> Findings:
    return Findings(
        hosts=hosts if hosts is not None else table(spark, data_dir, "hosts"),
        services=services if services is not None else table(spark, data_dir, "services"),
        vulns=table(spark, data_dir, "vulns"),
        refs=table(spark, data_dir, "refs"),
        vulns_refs=table(spark, data_dir, "vulns_refs"),
    )


def banner_pack(spark: SparkSession, data_dir: str, file_name: str = BANNER_RULES_FILE,
                strict: bool = True) -> list[dict]:
    """The banner rule file, validated and ordered.  ``strict`` raises on any
    validation error (jobs that change the inventory); otherwise a file with
    errors loads no rules."""
    return load_rule_file(table(spark, data_dir, "rule_lines"), "banner", file_name, strict)


def web_pack(spark: SparkSession, data_dir: str, file_name: str = WEB_RULES_FILE,
             strict: bool = True) -> list[dict]:
    """The web rule file, validated and ordered (see :func:`banner_pack`)."""
    return load_rule_file(table(spark, data_dir, "rule_lines"), "web", file_name, strict)
