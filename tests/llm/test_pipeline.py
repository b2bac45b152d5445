"""Stages of the corpus pipeline on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_mixing_keeps_rows_without_an_id_of_their_own(spark):
    rows = [(None, "no id at all", None, 7), (1, "one two", "a", 7), (1, "same id, other and longer text", "b", 7),
            (2, "a row given twice", "b", 7), (2, "a row given twice", "b", 7), (3, None, None, 7), (4, "no source", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = corpus_pipeline.mixing(spark, docs, "").collect()
    assert all(r["size"] == r["taken"] == len(r["text"].split()) for r in mix)
    assert {(r["doc_id"], r["text"]) for r in mix} <= {(r[0], r[1]) for r in rows}
    # the targets of 'a' and of the null source exceed their words, so every text there is taken
    assert {r["text"] for r in mix if r["source"] != "b"} == {"no id at all", "one two", "no source"}
    assert Counter(r["text"] for r in mix)["a row given twice"] % 2 == 0
    assert corpus_pipeline.mixing(spark, docs.limit(0), "").isEmpty()
