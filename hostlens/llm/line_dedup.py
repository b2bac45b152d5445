"""Removal of lines that repeat across documents: navigation, licences, boilerplate.

Lines are normalised, hashed and counted by document.  A line found in many documents
stays only in the document with the largest id that holds it.  Texts are put together
again from the lines that stay, by position.

Everything runs as DataFrame expressions.  The exploded table holds hashes and
positions, never text; a line shared by a third of all documents is counted by partial
aggregation and joined through tables whose skewed partitions Spark can split.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import maybe_in, read_table, staged

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at either end and with A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                   min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Positions (from 0) of the lines to drop: ``_row``, ``_doc``, ``_drop``.

    ``_row`` identifies a row by its id and text, so that rows which share a ``doc_id``
    but not their text keep their own positions.  Such rows count as one document.
    """
    exploded = docs.select(_row_key(docs).alias("_row"), docs["doc_id"].alias("_doc"),
                           F.posexplode(_lines(docs["text"])).alias("_pos", "_line"))
    keyed = exploded.select("_row", "_doc", "_pos", line_key(F.col("_line")).alias("_key"))
    # two hashes with different seeds: together 128 bits, which stay unique at any size
    postings = staged(
        keyed.where(F.char_length("_key") >= min_chars)
        .select(F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2"),
                "_row", "_doc", "_pos"), "line-postings")
    # a cheap count of rows leaves few lines for the exact count of documents
    often = staged(postings.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") >= min_documents).select("_h1", "_h2"), "line-candidates")
    held = staged(
        maybe_in(postings, F.col("_h1"), often, F.col("_h1"))
        .join(often, ["_h1", "_h2"], "left_semi"), "line-holders")
    lines = staged(
        held.select("_h1", "_h2", "_doc").distinct().groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_doc").alias("_keeper"))
        .where(F.col("_n") >= min_documents).drop("_n"), "line-keepers")
    dropped = held.join(lines, ["_h1", "_h2"]).where(
        F.col("_doc").isNull() | (F.col("_doc") < F.col("_keeper")))
    return dropped.groupBy("_row", "_doc").agg(F.collect_set("_pos").alias("_drop"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``_n_lines`` (before) and
    ``_n_dropped``.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through.  A null or empty
    text is one empty line and comes back as an empty text.  Repeated rows stay repeated.
    An empty table gives an empty result.
    """
    drops = repeated_lines(docs, min_chars, min_documents)
    joined = docs.withColumn("_row", _row_key(docs)).join(
        drops.withColumnRenamed("_row", "_dropped_row"),
        (F.col("_row") == F.col("_dropped_row")) & F.col("doc_id").eqNullSafe(F.col("_doc")),
        "left")
    parts = joined.withColumn("_lines", _lines(F.col("text")))
    positions = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(positions, F.col("_drop")),
                       lambda i: F.get(F.col("_lines"), i))
    text = F.when(F.col("_drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(kept, "\n"))
    return parts.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`")
                          for c in docs.columns],
                        F.size("_lines").cast("long").alias("_n_lines"),
                        F.coalesce(F.size("_drop"), F.lit(0)).cast("long").alias("_n_dropped"))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))
