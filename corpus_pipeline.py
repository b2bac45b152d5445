"""The corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.  ``run`` writes
each stage's result under the shared checkpoint folder and reads it back for the next, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.decontamination import drop_contaminated
from hostlens.llm.line_dedup import drop_repeated_lines
from hostlens.llm.mixing import mix_copies
from hostlens.llm.near_dedup import near_duplicates
from hostlens.llm.tables import maybe_in, read_table, staged
from hostlens.llm.toxicity import drop_toxic, train_toxicity, training_rows


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic(docs, train_toxicity(training_rows(docs, read_table(spark, data_dir, "labels"))))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that repeat across them; ``n_chars`` follows the text."""
    out = drop_repeated_lines(docs)
    return out.select(*[F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else f"`{c}`"
                        for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    copies = staged(near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    # most documents have no near duplicate and are passed on without a shuffle
    likely, others = (maybe_in(docs, F.col("doc_id"), copies, F.col("doc_id"), 1 << 20, side) for side in (True, False))
    return others.unionByName(likely.join(copies, "doc_id", "left_anti"))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix: each document as often as its source's target asks for.

    One row per copy, numbered by ``copy``; ``taken`` is the row's words, ``size``,
    ``source_size`` and ``target`` are as in ``mix_copies``.  Columns of the documents with one
    of these names are replaced.  Documents may have no id or share one; exactly repeated rows
    get the same number of copies.
    """
    row = F.struct("doc_id", F.xxhash64("text", "source").alias("content"))
    plan = mix_copies(docs.select(row.alias("doc_id"), "text", "source")).where("copies > 0") \
        .groupBy(F.col("doc_id").alias("row")).agg(*(F.max(c).alias(c) for c in ("size", "source_size", "target", "copies")))
    own = docs.drop("size", "source_size", "target", "copy", "taken")
    rows = own.select(row.alias("row"), F.struct("*").alias("doc")).join(plan, "row")
    return rows.select("doc.*", "size", "source_size", "target", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
                       F.col("size").alias("taken"))


STAGES = [("toxicity", toxicity), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("benchmark decontamination", decontamination), ("mixing", mixing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
