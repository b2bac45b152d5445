"""Finding personal data in texts: fixed formats, and look-alikes judged by boosted trees.

Patterns with checks (checksum, number ranges, digit counts) find e-mail addresses, IP
addresses, payment cards and phone numbers; these spans always count.  Broad generators
then propose every number and every token with an ``@``, on its own and run together with
its neighbours, so proposals overlap.  Gradient-boosted trees score each proposal by its
format and by the text around it.  They learn from the corpus itself: what the checked
patterns found is personal, proposals that fit no pattern are not.  What fits a pattern but
fails its check (a mistyped card number, say) and what is written like a phone number
without a country code are left for the model to judge.  A
threshold per kind selects what is added.  Every example teaches the trees and every example
counts for the thresholds, scored there by trees that have not seen its text.

All work is done by DataFrame expressions and Spark ML.  Only spans and a few characters
around them leave the scan, never whole texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import read_table, staged

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    # a match starts where a run of its first characters starts, or where the last match
    # ended; saying so spares retries at every further character of a long run
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "dialled": r"(?<![0-9A-Za-z])(?:\+|\((?=[0-9]{2,4}\)))?[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9A-Za-z])",
    "loose": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++(?![0-9A-Za-z])",
    "tight": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[().-]{0,2}[0-9])++(?![0-9A-Za-z])",
    "at": r"(?:\G|(?<![^\x20\x09-\x0D]))[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D]++",
}
"""In order of preference where chosen proposals overlap."""
DIGITS = (7, 19)
"""How many digits an added number has: fewer say little, more are several numbers in a row."""
PRECISION = 0.98
FEATURES = ["digits", "letters", "length", "groups", "longest", "dots", "spaces", "dashes", "plus",
            "brackets", "at", "cue", "version", "tied"]
_NEAR = 24


def _matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every match of every pattern: ``_row``, ``kind``, ``start``, ``end``, ``found``, ``before``, ``after``."""
    text = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in patterns.items():
        hit = F.col("text").rlike(pattern)
        text = text.withColumns({f"{kind}_gaps": F.when(hit, F.split("text", pattern, -1)),
                                 f"{kind}_found": F.when(hit, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))})

    def listed(kind: str) -> Column:
        gaps = F.col(f"{kind}_gaps")
        return F.coalesce(F.transform(f"{kind}_found", lambda found, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.char_length(F.get(gaps, i)).alias("gap"),
            found.alias("found"), F.right(F.get(gaps, i), F.lit(_NEAR)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"))), F.array())

    every = text.select("_row", F.explode(F.concat(*map(listed, patterns))).alias("m")).select("_row", "m.*")
    upto = Window.partitionBy("_row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.char_length("found")).over(upto)
    return every.dropDuplicates(["_row", "kind", "i"]).withColumn("end", end).select(
        "_row", "kind", (F.col("end") - F.char_length("found")).alias("start"), "end", "found", "before", "after")


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    count = F.char_length(digits)
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.when(kind == "email", True) \
        .when(kind == "ip", found.rlike(rf"^{small}(?:\.{small}){{3}}$")) \
        .when(kind == "card", count.between(14, 19) & F.call_function("luhn_check", digits)) \
        .otherwise(count.between(10, 15))


def _described(proposals: DataFrame) -> DataFrame:
    """Format and context of each proposal as numbers, and the kind it would be."""
    found = F.col("found")

    def count(chars: str) -> Column:
        return F.char_length(F.regexp_replace(found, f"[^{chars}]", ""))

    groups = F.split(found, "[^0-9]+")
    values = {
        "digits": count("0-9"), "letters": count("A-Za-z"), "length": F.char_length(found),
        "groups": F.size(groups), "longest": F.array_max(F.transform(groups, F.char_length)),
        "dots": count("."), "spaces": count(" "), "dashes": count("-"), "plus": count("+"),
        "brackets": count("()"), "at": count("@"),
        "cue": F.col("before").rlike(r"(?i)(tel|phone|call|fax|mobile|mail|card|visa|account|host|address)\W*$"),
        "version": F.col("before").rlike(r"(?i)(version|v|no|by(-\w+)*|page|chapter)\W*$"),
        "tied": F.col("before").rlike("[A-Za-z0-9=\"'_/-]$") | F.col("after").rlike("[A-Za-z0-9\"'_/]")}
    out = proposals.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in values.items()})
    kind = F.when(F.col("at") > 0, "email").when((F.col("dots") == 3) & (F.col("groups") == 4), "ip") \
        .when(F.col("digits") >= 13, "card").otherwise("phone")
    return out.withColumn("kind", kind)


def _beside(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """``rows`` with ``_free``: whether they overlap none of ``taken`` in the same text.

    One running maximum and one running minimum over the spans of a text, in order.
    """
    marked = rows.withColumn("_mine", F.lit(True)).unionByName(
        taken.select("_row", "start", "end").withColumn("_mine", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy("_row").orderBy("start", "_mine")
    other = ~F.col("_mine")
    ended = F.max(F.when(other, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.min(F.when(other, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = F.coalesce(ended <= F.col("start"), F.lit(True)) & F.coalesce(begins >= F.col("end"), F.lit(True))
    return marked.withColumn("_free", free).where("_mine").drop("_mine")


def _thresholds(scored: DataFrame) -> dict[str, float]:
    """For each kind, the lowest score from which on ``PRECISION`` of the examples are personal."""
    bins = scored.groupBy("kind", F.floor(F.col("score") * 100).alias("bin")).agg(
        F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n"))
    above = Window.partitionBy("kind").orderBy(F.desc("bin"))
    share = F.sum("good").over(above) / F.sum("n").over(above)
    rows = bins.withColumn("share", share).where(F.col("share") >= PRECISION).groupBy("kind").agg(
        F.min("bin").alias("bin")).collect()
    return {r["kind"]: max(0.5, r["bin"] / 100) for r in rows}


def _trees(examples: DataFrame) -> GBTClassificationModel:
    """Trees that learn from all examples, each as often as it occurs."""
    total = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    # both labels weigh the same, so the rarer one is not crowded out
    size = F.when(F.col("label") == 1, total[1.0]).otherwise(total[0.0])
    weighted = examples.withColumn("weight", F.col("n") * sum(total.values()) / (2 * size))
    return GBTClassifier(maxIter=10, maxDepth=3, seed=7, cacheNodeIds=False, weightCol="weight").fit(weighted)


def _score(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def _added(proposals: DataFrame, raw: DataFrame, base: DataFrame) -> DataFrame:
    """Proposals that the trees take for personal data, beside the base spans."""
    described = _described(proposals)
    # clear of every pattern match: not personal, unless it looks like a phone number;
    # only clear of checked ones: for the model to judge
    open_rows = _beside(described, base).withColumnRenamed("_free", "_open")
    rows = staged(_beside(open_rows, raw.select("_row", "start", "end")), "pii-proposals")
    dialled = F.col("found").rlike(f"^(?:{GENERATORS['dialled']})$")
    labelled = rows.where(~F.col("_open") | (F.col("_free") & ~dialled)).withColumn("label", (~F.col("_open")).cast("double"))
    # equal examples become one row with their number: a small table that still holds them all
    half = F.pmod(F.xxhash64("_row"), F.lit(2)).alias("half")
    counted = staged(labelled.groupBy(half, "kind", "label", *FEATURES).agg(F.count(F.lit(1)).alias("n"))
                     .hint("rebalance"), "pii-examples")
    seen = {(r["half"], r["label"]) for r in counted.select("half", "label").distinct().collect()}
    # a half is scored by trees that learn from the other one, which needs both labels for that
    scorable = [i for i in (0, 1) if {(1 - i, 0.0), (1 - i, 1.0)} <= seen and seen & {(i, 0.0), (i, 1.0)}]
    if not scorable:
        return rows.limit(0).select("_row", "kind", "start", "end")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = assembler.transform(counted)
    scored = [_score(_trees(examples.where(F.col("half") != i)), examples.where(F.col("half") == i))
              .select("kind", "label", "n", "score") for i in scorable]
    limits = _thresholds(reduce(DataFrame.unionByName, scored))
    model = _trees(examples)
    chosen = F.lit(False)
    for kind, limit in limits.items():
        chosen |= (F.col("kind") == kind) & (F.col("score") >= limit)
    chosen &= (F.col("at") > 0) | F.col("digits").between(*DIGITS)
    found = staged(_score(model, assembler.transform(rows.where("_open"))).where(chosen)
                   .select("_row", "generator", "kind", "start", "end"), "pii-found")
    added = found.limit(0).drop("generator")
    for generator in GENERATORS:
        more = found.where(F.col("generator") == generator).drop("generator")
        added = added.unionByName(_beside(more, added).where("_free").drop("_free"))
    return added


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, and
    ``base`` and ``spans``, arrays of (start, kind number, kind, end) in order; positions are
    code points from 0, ends exclusive.  ``base`` has what the checked patterns find,
    ``spans`` also what the trees add.  Null and empty texts have no spans.  Repeated rows
    get the same result.  Corpora without examples of both labels get base spans only.
    """
    raw = staged(_matches(docs, PATTERNS), "pii-matches")
    base = staged(raw.where(_valid(F.col("kind"), F.col("found"))).select("_row", "kind", "start", "end"), "pii-base")
    proposals = _matches(docs, GENERATORS).withColumnRenamed("kind", "generator")
    # a short run of digits fits the card pattern too: only numbers as long as cards or phones stay open
    serious = raw.where((F.col("kind") != "card") | (F.char_length(F.regexp_replace("found", "[^0-9]", "")) >= 10))
    added = _added(proposals, serious, base)
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("number")
    span = F.struct("start", number, "kind", "end")
    every = base.withColumn("base", F.lit(True)).unionByName(added.withColumn("base", F.lit(False)))
    per_text = every.groupBy("_row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast(per_text.schema["spans"].dataType)
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"))
    return ids.join(per_text, "_row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: checked finds by kind, a digest of them, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
