"""End-to-end jobs: each ``job(spark, data_dir)`` reads the tables it needs
from a data folder and returns a lazy DataFrame.  Modules group jobs by
area: cleaning, fingerprints, findings, coverage, web, search, imports,
scans and exposure.  Reference SQL for DuckDB sits beside many jobs as
``<JOB>_SQL`` constants."""
