"""Changes between consecutive observations, robust to hot keys.

A plain ``lag`` window partitioned by the key sends every observation of a
key to one task, which a key holding a large share of the rows cannot
afford.  Instead time is cut into slices, the ``lag`` runs per ``(key,
slice)``, and the first row of each slice is paired with the last row of the
key's previous slice through a small per-slice summary, whose window per key
holds at most one row per slice.  A row's slice depends on its own time only,
so it is the same however often Spark computes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, keys: list[str], order: list[str], value: str,
                      slice_seconds: int = 86_400) -> DataFrame:
    """Pairs of consecutive rows per key (ordered by ``order``, a timestamp first) whose
    ``value`` differs, NULL being a value of its own.  Returns the keys,
    ``before_<value>``, ``after_<value>`` and ``before_<order[0]>``,
    ``after_<order[0]>``."""
    ordered = F.struct(*[F.col(c) for c in order])
    t0 = order[0]
    sliced = df.withColumns({"_slice": F.floor(F.col(t0).cast("long") / slice_seconds), "_o": ordered})
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    inner = sliced.select(*keys, "_slice",
                          F.lag(value).over(w).alias("before"),
                          F.col(value).alias("after"),
                          F.lag(t0).over(w).alias("before_t"),
                          F.col(t0).alias("after_t"),
                          F.row_number().over(w).alias("_rn"))
    within = inner.filter(F.col("_rn") > 1).drop("_rn", "_slice")

    edge = sliced.groupBy(*keys, "_slice").agg(
        F.min_by(F.struct(F.col(value).alias("v"), F.col(t0).alias("t")), "_o").alias("first"),
        F.max_by(F.struct(F.col(value).alias("v"), F.col(t0).alias("t")), "_o").alias("last"))
    wk = Window.partitionBy(*keys).orderBy("_slice")
    across = (edge.select(*keys, F.lag("last").over(wk).alias("prev"), "first")
              .filter(F.col("prev").isNotNull())
              .select(*keys, F.col("prev.v").alias("before"), F.col("first.v").alias("after"),
                      F.col("prev.t").alias("before_t"), F.col("first.t").alias("after_t")))
    pairs = within.unionByName(across)
    return pairs.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *keys, F.col("before").alias(f"before_{value}"), F.col("after").alias(f"after_{value}"),
        F.col("before_t").alias(f"before_{t0}"), F.col("after_t").alias(f"after_{t0}"))


def service_churn(obs: DataFrame) -> DataFrame:
    """Ports opened and closed between the two latest scans of each address.

    A scan of an address is one ``(scan_end, file_name)``; its open ports are
    the ``(port, proto)`` entries with state ``open``.  ``opened``: open in
    the latest scan but not in the one before; ``closed``: the reverse.
    Addresses scanned once give no rows.  Spark keeps only two scans per address
    before the window's shuffle, so a much-scanned address does not load one task.
    """
    o = obs.filter(F.col("address").isNotNull() & F.col("scan_end").isNotNull()) \
        .withColumn("s", F.struct("scan_end", "file_name"))
    newest = F.row_number().over(Window.partitionBy("address").orderBy(F.desc("s")))
    pair = (o.select("address", "s").distinct().withColumn("_n", newest).filter("_n <= 2")
            .groupBy("address").agg(F.max("s").alias("last"), F.min("s").alias("prev"))
            .filter("last <> prev"))
    ports = (o.filter(F.col("state") == "open").join(pair, "address")
             .groupBy("address", "port", "proto", "prev", "last")
             .agg(F.bool_or(F.col("s") == F.col("last")).alias("after"),
                  F.bool_or(F.col("s") == F.col("prev")).alias("before")))
    return ports.filter("before <> after").select(
        "address", "port", "proto", F.when(F.col("after"), "opened").otherwise("closed").alias("change"),
        F.col("prev.scan_end").alias("before_time"), F.col("last.scan_end").alias("after_time"))
