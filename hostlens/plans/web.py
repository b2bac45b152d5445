"""Web probe result jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import web as wb
from hostlens.operators.coverage import web_surface
from hostlens.plans.common import table
from hostlens.session import new_work_dir
from hostlens.sinks.snapshots import new_snapshot_path, publish, read_snapshot_table

DROP_PROTOCOL_MISMATCH_SQL = """
SELECT * FROM web_results WHERE response_code IS DISTINCT FROM 400
"""

NOT_FOUND_BASES_SQL = """
SELECT DISTINCT url FROM web_results WHERE phase = 1 AND response_code = 404
"""

# ASCII-only lower-casing on both sides; starts_with keeps % and _ literal
_LOW = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DROP_NOT_FOUND_CHILDREN_SQL = """
SELECT r.* FROM web_results r
WHERE NOT (coalesce(r.response_code = 404, false) AND EXISTS (
  SELECT 1 FROM ({bases}) b
  WHERE starts_with({r}, {b} || '/')))
""".replace("{b}", _LOW.format("b.url")).replace("{r}", _LOW.format("r.url")).replace(
    "{bases}", NOT_FOUND_BASES_SQL)

SUPERSEDED_NOT_FOUND_SQL = """
SELECT r.* FROM web_results r
WHERE NOT (coalesce(r.response_code = 404, false) AND EXISTS (
  SELECT 1 FROM web_results c
  WHERE c.response_code IS NOT NULL AND c.response_code <> 404
    AND starts_with({c}, {r} || '/')))
""".replace("{c}", _LOW.format("c.url")).replace("{r}", _LOW.format("r.url"))

WEB_RESULTS_CLEANING_SQL = """
WITH s1 AS (SELECT * FROM web_results WHERE phase = 1 AND response_code IS DISTINCT FROM 400),
bases AS (SELECT DISTINCT url FROM s1 WHERE response_code = 404),
s3 AS (SELECT * FROM s1 UNION ALL SELECT * FROM web_results WHERE phase = 2),
s4 AS (SELECT r.* FROM s3 r WHERE NOT (coalesce(r.response_code = 404, false) AND EXISTS (
  SELECT 1 FROM bases b WHERE starts_with({r}, {b} || '/'))))
SELECT r.* FROM s4 r WHERE NOT (coalesce(r.response_code = 404, false) AND EXISTS (
  SELECT 1 FROM s4 c WHERE c.response_code IS NOT NULL AND c.response_code <> 404
    AND starts_with({c}, {r} || '/')))
""".replace("{c}", _LOW.format("c.url")).replace("{r}", _LOW.format("r.url")).replace(
    "{b}", _LOW.format("b.url"))

DISCOVERED_URLS_SQL = """
SELECT file_name, line_no,
  CASE WHEN strpos(line, ' ') = 0 THEN line ELSE string_split(line, ' ')[2] END AS url
FROM dir_logs WHERE starts_with(line, '+')
"""


WEB_SURFACE_REPORT_SQL = f"""
WITH ep AS (
  SELECT DISTINCT h.address, s.port, {_LOW.format("h.address")} AS a, CAST(s.port AS VARCHAR) AS p
  FROM services s JOIN hosts h ON h.id = s.host_id
  WHERE s.port IN (80, 443, 8000, 8080, 8443) AND s.state = 'open'),
rows AS (
  SELECT url, response_code AS code, 'result' AS kind FROM ({WEB_RESULTS_CLEANING_SQL})
  UNION SELECT url, NULL, 'found' FROM ({DISCOVERED_URLS_SQL}) WHERE url NOT IN (SELECT url FROM web_results)),
u AS (
  SELECT url, code, kind, lower(regexp_extract(url, '^(.*?)://', 1)) AS scheme,
    {_LOW.format("regexp_extract(url, '^.*?://([^/]*)', 1, 's')")} AS auth,
    regexp_extract(url, '^.*?://[^/]*(.*)$', 1, 's') IN ('', '/') AS front
  FROM rows WHERE strpos(url, '://') > 0),
c AS (
  SELECT ep.address, ep.port, u.* FROM ep JOIN u ON
    u.auth IN (a || ':' || p, '[' || a || ']:' || p)
    OR (u.auth IN (a, '[' || a || ']') AND (scheme, p) IN (('http', '80'), ('https', '443'))))
SELECT ep.address, ep.port, min(code) FILTER (WHERE front AND kind = 'result') AS front_code,
  count(DISTINCT url) FILTER (WHERE kind = 'result' AND code <> 404) AS live_urls,
  count(DISTINCT url) FILTER (WHERE kind = 'found') AS unprobed_urls
FROM ep LEFT JOIN c ON c.address = ep.address AND c.port = ep.port GROUP BY ep.address, ep.port
"""


def drop_protocol_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web probe results without scheme/port mismatches (status 400)."""
    return wb.drop_protocol_mismatch(table(spark, data_dir, "web_results"))


def not_found_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base URLs of the first probe that answered 404."""
    return wb.not_found_bases(table(spark, data_dir, "web_results"))


def discovered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs found by directory guessing, from saved log lines."""
    return wb.discovered_urls(table(spark, data_dir, "dir_logs"))


def drop_not_found_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results without 404s lying under a 404 base."""
    results = table(spark, data_dir, "web_results")
    return wb.drop_not_found_children(results, wb.not_found_bases(results))


def superseded_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results without 404s superseded by content found under them."""
    return wb.drop_superseded_not_found(table(spark, data_dir, "web_results"))


def web_results_cleaning(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Clean the probe results end to end and publish them as a new table."""
    cleaned = wb.clean_web_results(table(spark, data_dir, "web_results"))
    root = out_dir or new_work_dir(spark, "web_results")
    path = publish(spark, new_snapshot_path(root), {"web_results": cleaned})
    return read_snapshot_table(spark, path, "web_results")


def web_surface_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open web endpoint: front page code, live URLs, and discovered URLs not yet probed."""
    results = table(spark, data_dir, "web_results")
    return web_surface(table(spark, data_dir, "hosts"), table(spark, data_dir, "services"), wb.clean_web_results(results),
                       results, wb.discovered_urls(table(spark, data_dir, "dir_logs")))
