"""Mixing document sources to target weights by entropy balancing.

Each document gets a rate: how many times the mix should hold it.  Among all rates that
give every source its target number of words, those closest to the prior rates (in
relative entropy, measured per word and bounded by ``max_copies``) have the form

    rate = c / (1 + (c / prior - 1) * exp(-tilt)),   c = max_copies

with one tilt per source.  The tilt is the coordinate of a smooth convex dual and is
found by Newton steps, for all sources in parallel, over word counts that Spark has
summed by source and prior.  With equal priors every document of a source has the same
rate, so the mix keeps each source's own blend of lengths and topics.

Rates are rounded to whole copies so that a source's words still meet its target: each
document draws a fixed pseudo-random number from its id, and those with the smallest
numbers get the extra copy until the words suffice.  Only one narrow slice of a source is
ever ordered, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
NEWTON_STEPS = 60
SLICES = 4096
FILL_PASSES = 2


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words per source: ``_source``, ``_source_size``, ``_target``.

    ``sizes`` has ``_source`` and ``_size``.  Sources in code point order (null last)
    weigh 1, 2, 3, 1, 2, 3, ... and share all words by weight.  No target exceeds
    ``max_copies`` times the source's own words; what one cannot take is shared among the
    others by weight.  That is the same as one level L for all sources with
    target = min(cap, L * weight), which sorting by cap / weight finds in one pass.
    """
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    by_name = Window.orderBy(F.col("_source").isNull(), F.col("_source"))
    weighed = totals.select(
        "_source", "_source_size",
        ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double").alias("_weight"),
        (F.col("_source_size") * max_copies).cast("double").alias("_cap"))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").isNull(), "_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("_source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onwards))
    fits = weighed.withColumn("_level", level).withColumn(
        "_level", F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level")))
    return fits.select("_source", "_source_size", F.least(
        "_cap", F.col("_weight") * F.first("_level", ignorenulls=True).over(every)).alias("_target"))


def _rate(prior: Column, tilt: Column, cap: int) -> Column:
    return F.lit(float(cap)) / (1 + (cap / prior - 1) * F.exp(-tilt))


def solve_tilts(cells: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Newton's method on the dual, one coordinate per source.

    ``cells`` has ``_source``, ``_target`` and ``_cells``, an array of (prior, words).
    Steps are clipped, as the dual flattens far from its minimum.
    """
    def newton(tilt: Column, _: Column) -> Column:
        taken = F.aggregate("_cells", F.lit(0.0), lambda total, cell:
                            total + cell["words"] * _rate(cell["prior"], tilt, max_copies))
        slope = F.aggregate("_cells", F.lit(0.0), lambda total, cell: total + cell["words"]
                            * _rate(cell["prior"], tilt, max_copies)
                            * (1 - _rate(cell["prior"], tilt, max_copies) / max_copies))
        step = (F.col("_target") - taken) / F.greatest(slope, F.lit(1e-9))
        return tilt + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step))

    return cells.withColumn("_tilt", F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), newton))


def mix_copies(docs: DataFrame, max_copies: int = MAX_COPIES,
               prior: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per input row:
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its source) and
    ``copies`` (0 to ``max_copies``).  A null text has no words; null is a source of its
    own.  Documents without words get no copy.  ``prior`` is the rate a document would
    have without targets (above 0, below ``max_copies``; default 1), rounded to
    sixteenths of a doubling.  Rows that share a ``doc_id`` and a size are treated alike.
    An empty table gives an empty result.
    """
    prior = F.lit(0) if prior is None else F.round(F.log2(prior) * 16).cast("int")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / float(1 << 53)
    sizes = staged(docs.select(
        "doc_id", F.col("source").alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        prior.alias("_prior"), draw.alias("_draw")), "mix-sizes")

    targets = staged(source_targets(sizes, max_copies), "mix-targets")
    cells = (sizes.groupBy("_source", "_prior").agg(F.sum("_size").alias("_words"))
             .groupBy("_source").agg(F.collect_list(F.struct(
                 F.pow(F.lit(2.0), F.col("_prior") / 16).alias("prior"),
                 F.col("_words").cast("double").alias("words"))).alias("_cells")))
    tilts = staged(_same_source(cells, targets).transform(solve_tilts, max_copies)
                   .select("_source", "_source_size", "_target", "_tilt"), "mix-tilts")

    rated = _same_source(sizes, tilts).withColumn("_rate", F.when(F.col("_size") > 0, F.least(
        F.lit(float(max_copies)),
        _rate(F.pow(F.lit(2.0), F.col("_prior") / 16), F.col("_tilt"), max_copies)
    )).otherwise(0.0))
    # a sliver below a whole number is rounding error of the exponentials
    whole = F.floor(F.col("_rate") + 1e-9)
    rest = F.greatest(F.col("_rate") - whole, F.lit(0.0))
    # documents with the smallest draw / rest come first for the extra copy
    turn = F.when(rest > 1e-9, F.least(F.floor(F.col("_draw") / rest * SLICES),
                                       F.lit(4 * SLICES))).otherwise(4 * SLICES + 1)
    rated = staged(rated.select("doc_id", "_source", "_source_size", "_target", "_size",
                                whole.cast("int").alias("_whole"), turn.cast("int").alias("_turn")),
                   "mix-rates")
    taken = _extra_copies(rated, max_copies)
    return taken.select("doc_id", F.col("_size").alias("size"),
                        F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        F.col("_copies").alias("copies"))


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("_source", "_other")
    return left.join(right, left["_source"].eqNullSafe(right["_other"])).drop("_other")


def _extra_copies(rated: DataFrame, max_copies: int) -> DataFrame:
    """Turn whole copies and turns into ``_copies`` whose words meet each target."""
    slices = rated.groupBy("_source", "_turn").agg(
        F.sum("_size").alias("_words"), F.sum(F.col("_size") * F.col("_whole")).alias("_sure"),
        F.first("_target").alias("_aim"))
    whole_source = Window.partitionBy("_source")
    upto = whole_source.orderBy("_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("_aim") - F.sum("_sure").over(whole_source)
    slices = slices.select("_source", "_turn", (left - F.sum("_words").over(upto)).alias("_after"),
                           F.col("_words"))
    # slices before the one where the target is met are taken whole
    cut = staged(slices.where(F.col("_after") < 0).groupBy("_source").agg(
        F.min(F.struct("_turn", (F.col("_after") + F.col("_words")).alias("_room"))).alias("_cut")),
        "mix-cuts").select(F.col("_source").alias("_other"), F.col("_cut._turn").alias("_cut"),
                           F.col("_cut._room").alias("_room"))
    placed = rated.join(cut, rated["_source"].eqNullSafe(cut["_other"]), "left").drop("_other")
    never = F.col("_turn") > 4 * SLICES
    inside = placed.where((F.col("_turn") == F.col("_cut")) & ~never)
    filled = F.sum("_size").over(Window.partitionBy("_source").orderBy(
        F.col("_size").desc(), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("_extra", (filled <= F.col("_room")).cast("int"))
    outside = placed.where(F.col("_cut").isNull() | (F.col("_turn") != F.col("_cut")) | never) \
        .withColumn("_extra", (~never & (F.col("_cut").isNull() | (F.col("_turn") < F.col("_cut"))))
                    .cast("int"))
    mixed = staged(outside.unionByName(inside).select(
        "doc_id", "_source", "_source_size", "_target", "_size",
        (F.col("_whole") + F.col("_extra")).alias("_copies")), "mix-copies")
    for _ in range(FILL_PASSES):
        mixed = _fill_gap(mixed, max_copies)
    return mixed


def _fill_gap(mixed: DataFrame, max_copies: int) -> DataFrame:
    """One more copy of the document whose size best fits what a source still lacks."""
    gaps = mixed.groupBy("_source").agg(
        (F.first("_target") - F.sum(F.col("_size") * F.col("_copies"))).alias("_gap"))
    gaps = staged(gaps, "mix-gaps")
    miss = F.abs(F.col("_gap") - F.col("_size"))
    best = _same_source(mixed, gaps).where(
        (F.col("_copies") < max_copies) & (F.col("_size") > 0) & (miss < F.abs("_gap"))) \
        .groupBy("_source").agg(F.min(F.struct(miss.alias("_miss"), "doc_id")).alias("_best"))
    best = staged(best.select(F.col("_source").alias("_other"),
                              F.col("_best.doc_id").alias("_chosen")), "mix-fill")
    joined = mixed.join(best, mixed["_source"].eqNullSafe(best["_other"]), "left")
    more = (F.coalesce(F.col("doc_id") == F.col("_chosen"), F.lit(False))
            & (F.col("_copies") < max_copies)).cast("int")
    return joined.withColumn("_copies", F.col("_copies") + more).drop("_other", "_chosen")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_copies(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))
