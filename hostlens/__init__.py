"""hostlens: network asset and vulnerability analytics on Apache Spark.

The library turns existing scan results (Nmap and Nessus records, saved
scanner API responses, web probe results, saved page sources and directory
guessing logs) into an inventory of hosts, services and findings, cleans and
merges it, identifies devices with ordered rule packs, and reports insecure
protocols, outdated services, known vulnerabilities, compliance failures and
coverage gaps.  Every job is a Spark DataFrame or Structured Streaming plan;
nothing here ever contacts a scanned host.

Layout:

* ``hostlens.functions`` - column expressions (address ordering, LIKE and
  basic-regex compilation, URL ancestors, port lists, time formats).
* ``hostlens.sources`` - readers with explicit schemas: inventory tables,
  Nmap and Nessus records, scanner JSON documents, rule files, logs.
* ``hostlens.operators`` - pure DataFrame -> DataFrame operators: cleaning,
  fingerprinting, findings, coverage, web-result cleaning, search, merge,
  scanner-export analytics.
* ``hostlens.plans`` - end-to-end jobs taking ``(spark, data_dir)``.
* ``hostlens.streaming`` - incremental inbox ingestion.
* ``hostlens.sinks`` - CSV exports and snapshot publication.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
