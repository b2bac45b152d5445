"""Choosing URLs to crawl: fixed rules first, character language models for the rest.

Rules allow or block hosts and paths.  The URLs they decide train two variable-order Markov
models over bytes, one for allowed and one for blocked URLs.  Each model predicts the next
byte from the last 0 to ``ORDER`` bytes, longer contexts resting on shorter ones where they
were seen too rarely.  A URL that no rule fits is allowed if the difference of its log
likelihoods, divided by its length, reaches a threshold.  The threshold is the one that
best separates the URLs with known verdicts, each scored by a model that has not seen it.

Counts are exact and cover all URLs.  They stay in tables that grow with the input: each
distinct sequence of a byte and the ``ORDER`` bytes before it is scored once by joins, and
URLs are joined to the scores of their sequences.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read_table, staged

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
"""Verdict by host and path; a rule fits its host and all subdomains."""
ORDER = 5
STRENGTH = 2.0
"""How many observations a context needs to weigh as much as the next shorter one."""
_CHUNK = 2_000


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return (F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, group, known, url) to (row, group, known, seq) for each byte of a URL and for its end.

    ``seq`` holds the byte, lowest, and the ``ORDER`` bytes before it as one number.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, _CHUNK):
            batch = whole.slice(start, _CHUNK)
            texts = [b"\x02" * ORDER + (u or "").encode() + b"\x03" for u in batch.column("url").to_pylist()]
            data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
            row = np.repeat(np.arange(len(texts)), [len(t) - ORDER for t in texts])
            at = np.arange(len(row)) + ORDER * (row + 1)
            seq = np.zeros(len(row), np.int64)
            for back in range(ORDER, -1, -1):
                seq = seq << 8 | data[at - back]
            yield batch.drop_columns(["url"]).take(pa.array(row)).append_column("seq", pa.array(seq))


def _gains(sequences: DataFrame) -> DataFrame:
    """For each distinct ``seq``, the difference of its log likelihoods as an allowed and a blocked URL's.

    ``gain`` uses all known URLs, ``gain_0`` and ``gain_1`` those outside of half 0 and 1.
    """
    groups = [f"n{g}" for g in range(4)]  # blocked and allowed URLs of one half, then of the other
    counts = staged(sequences.where("known").groupBy("seq").agg(
        *(F.count_if(F.col("grp") == g).alias(n) for g, n in enumerate(groups))), "url-counts")
    models = {"b": (0, 2), "a": (1, 3), "b0": (2,), "a0": (3,), "b1": (0,), "a1": (1,)}
    out = sequences.select("seq").distinct().withColumns({m: F.lit(1 / 257) for m in models})
    for order in range(ORDER + 1):
        tail = F.col("seq").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        for prefix, key, bytes_read in (("seen", F.shiftright(tail, 8), order), ("with", tail, order + 1)):
            sums = counts.groupBy(key.alias(f"_{prefix}")).agg(*(F.sum(n).alias(f"{prefix}_{n}") for n in groups))
            # no more than 65,536 rows for two bytes
            sums = F.broadcast(sums) if bytes_read <= 2 else sums
            out = out.withColumn("_key", key).join(sums, F.col("_key") == F.col(f"_{prefix}"), "left") \
                .drop("_key", f"_{prefix}")

        def total(prefix: str, parts: tuple[int, ...]) -> Column:
            return sum((F.coalesce(F.col(f"{prefix}_n{g}"), F.lit(0)) for g in parts), F.lit(0))

        out = out.select("seq", *(((total("with", parts) + STRENGTH * F.col(m)) / (total("seen", parts) + STRENGTH))
                                  .alias(m) for m, parts in models.items()))
    return out.select("seq", *(F.log(F.col(f"a{x}") / F.col(f"b{x}")).alias(name)
                               for x, name in (("", "gain"), ("0", "gain_0"), ("1", "gain_1"))))


def _threshold(scored: DataFrame) -> float:
    """The score that best separates allowed from blocked URLs, both kinds weighing the same."""
    bins = scored.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) * 500)
                          .cast("int").alias("bin")).agg(
        F.sum(F.col("grp") % 2).alias("allowed"), F.sum(1 - F.col("grp") % 2).alias("blocked"))
    rows = sorted(bins.collect())
    allowed, blocked = sum(r["allowed"] for r in rows), sum(r["blocked"] for r in rows)
    if not allowed or not blocked:
        return 0.0
    right, best = 1.0, (1.0, 0.0, 0.0)  # everything is allowed
    for row, after in zip(rows, [*rows[1:], None], strict=True):
        right += row["blocked"] / blocked - row["allowed"] / allowed
        middle = (row["bin"] + (after["bin"] if after else row["bin"] + 1)) / 1000
        best = max(best, (right, -abs(middle), middle))
    return best[2]


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``.  ``score`` is positive where the URL looks more
    like allowed ones; it decides only where ``rule`` is null.  A null URL counts as an empty
    one.  Unless the rules give examples of both verdicts, what they leave open is allowed.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    # copies of a URL fall into the same half
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    judged = staged(judged.withColumn("grp", (2 * half + F.coalesce(allowed, F.lit(False)).cast("int")).cast("int"))
                    .withColumn("_row", F.monotonically_increasing_id()), "urls")
    sequences = staged(judged.select("_row", "grp", F.col("rule").isNotNull().alias("known"), "url").mapInArrow(
        _sequences, "_row long, grp int, known boolean, seq long"), "url-sequences")
    own_half = F.when(F.col("grp") < 2, F.col("gain_0")).otherwise(F.col("gain_1"))
    # rounded, so that the order of addition does not show
    scores = staged(sequences.join(_gains(sequences), "seq").groupBy("_row", "grp", "known").agg(
        F.round(F.avg("gain"), 9).alias("score"), F.round(F.avg(own_half), 9).alias("crossed")), "url-scores")
    threshold = _threshold(scores.where("known").select("grp", F.col("crossed").alias("score")))
    scored = judged.join(scores.select("_row", "score"), "_row")
    by_rule = F.when(F.col("rule").isNotNull(), F.when(F.col("grp") % 2 == 1, "allow").otherwise("block"))
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
