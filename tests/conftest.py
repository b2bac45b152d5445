"""Shared fixtures: one local Spark session, the test data folders and a
DuckDB connection with every table registered as a view."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from hostlens.session import local_session

TABLES = ["hosts", "services", "vulns", "refs", "vulns_refs", "web_results", "web_pages",
          "dir_logs", "rule_lines", "scanner_docs", "nmap_hosts", "nmap_rescans", "nessus_hosts", "nessus_rescans"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = local_session("hostlens-tests", cores=4,
                      extra={"spark.sql.shuffle.partitions": "4",
                             "spark.default.parallelism": "4"})
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(data_root() / "odd")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
