"""Web probe result cleaning.

Probe results are ``(url, response_code, phase)`` rows: phase 1 probes base
URLs, phase 2 probes paths discovered under them.  Cleaning drops scheme
and port mismatches (400), drops 404 results under a base that itself
answered 404, and drops 404 results superseded by real content found under
them.  "URL lies under base" is ``lower(url)`` starting with
``lower(base) || '/'`` (ASCII case only; ``%`` and ``_`` are ordinary), and is
evaluated as an equi-join between a base and the exploded prefixes of a URL
(:func:`hostlens.functions.columns.url_ancestors`), never as a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import ascii_lower, is_scheme_prefix, url_ancestors

SCHEME_SALT = 32
"""Number of salt buckets for scheme-level prefix keys, which every URL of a
scheme shares."""


def drop_protocol_mismatch(results: DataFrame) -> DataFrame:
    """Drop results with status 400; NULL codes stay, repeats stay."""
    return results.filter(~F.col("response_code").eqNullSafe(400))


def not_found_bases(results: DataFrame) -> DataFrame:
    """Distinct URLs of the first probe (phase 1) that answered 404."""
    return (results.filter((F.col("phase") == 1) & (F.col("response_code") == 404))
            .select("url").distinct())


def _urls_under(urls: DataFrame, bases: DataFrame) -> DataFrame:
    """Distinct ``url`` values of ``urls`` lying under some base of ``bases``.

    The join key is (prefix, salt): ordinary prefixes use salt 0; scheme
    level prefixes are spread over ``SCHEME_SALT`` buckets on the URL side
    and the (rare) bases equal to such a prefix are replicated over all
    buckets, so the join stays exact without a hot key.
    """
    exploded = (urls.select("url").distinct()
                .select("url", F.explode(url_ancestors(F.col("url"))).alias("k")))
    salt = F.when(is_scheme_prefix(F.col("k")),
                  F.pmod(F.xxhash64("url"), F.lit(SCHEME_SALT))).otherwise(F.lit(0))
    left = exploded.withColumn("salt", salt.cast("int"))
    keys = bases.select(ascii_lower(F.col("url")).alias("k")).distinct()
    right = keys.select("k", F.explode(F.when(
        is_scheme_prefix(F.col("k")), F.sequence(F.lit(0), F.lit(SCHEME_SALT - 1)))
        .otherwise(F.array(F.lit(0)))).alias("salt"))
    return left.join(right, ["k", "salt"], "left_semi").select("url").distinct()


def drop_not_found_children(results: DataFrame, bases: DataFrame) -> DataFrame:
    """Drop 404 rows whose URL lies under a base; a base itself stays."""
    nf = results.filter(F.col("response_code") == 404)
    hit = _urls_under(nf, bases).withColumn("_under", F.lit(True))
    out = results.join(hit, "url", "left")
    return out.filter(~(F.col("response_code").eqNullSafe(404)
                        & F.coalesce(F.col("_under"), F.lit(False)))) \
        .select(*results.columns)


def drop_superseded_not_found(results: DataFrame) -> DataFrame:
    """Drop a 404 row when some row with a non-NULL, non-404 code lies under
    its URL.  Ancestors of the content rows are de-duplicated before the
    join, so a prefix shared by many URLs is one join key row."""
    content = results.filter(F.col("response_code").isNotNull()
                             & (F.col("response_code") != 404))
    ancestors = (content.select(F.explode(url_ancestors(F.col("url"))).alias("_k"))
                 .distinct().withColumn("_sup", F.lit(True)))
    keyed = results.withColumn("_k", ascii_lower(F.col("url")))
    out = keyed.join(ancestors, "_k", "left")
    return out.filter(~(F.col("response_code").eqNullSafe(404)
                        & F.coalesce(F.col("_sup"), F.lit(False)))) \
        .select(*results.columns)


def clean_web_results(results: DataFrame) -> DataFrame:
    """End-to-end cleaning: phase 1 without 400s; bases are its 404 URLs;
    append every phase 2 row (their 400s stay); drop 404 children of a base;
    then drop 404 rows superseded by content found under them."""
    first = drop_protocol_mismatch(results.filter(F.col("phase") == 1))
    bases = first.filter(F.col("response_code") == 404).select("url").distinct()
    merged = first.unionByName(results.filter(F.col("phase") == 2))
    return drop_superseded_not_found(drop_not_found_children(merged, bases))


def discovered_urls(log_lines: DataFrame) -> DataFrame:
    """URLs found by directory guessing: the second space-separated field of
    every log line starting with '+' (the whole line if it has no space)."""
    line = F.col("line")
    url = F.when(F.instr(line, " ") == 0, line).otherwise(F.get(F.split(line, " ", -1), 1))
    return log_lines.filter(line.startswith("+")).select("file_name", "line_no",
                                                         url.alias("url"))
