"""Language identification by known words first, then by ever shorter letter sequences.

The model holds, for each language, how frequent its words are and how frequent sequences
of 1 to ``LONGEST`` characters are within its words.  A known word scores by its frequency
in each language.  An unseen word is read from left to right: at each place the longest
known sequence scores, shorter ones only where no longer one is known.

All words and sequences of all labelled documents count.  They stay in tables that grow with
the input.  Only the ``FREQUENT`` most frequent words and ``FREQUENT_PARTS`` sequences are also
sent to all tasks, which spares most of a text the joins and changes no result.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from hostlens.llm.sampling import held_out
from hostlens.llm.tables import read_table, schema_with, staged

FREQUENT = 50_000
FREQUENT_PARTS = 100_000
LONGEST = 5
UNDETERMINED = "und"
# longer runs, as in scripts without blanks, are read in pieces
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,999}")
# the same for texts of Latin letters and common punctuation, in half the time
_LATIN = re.compile(f"[{''.join(chr(c) for c in range(0x300) if chr(c).isalpha())}]{{1,1000}}")
_BEYOND_LATIN = re.compile("[^\0-\u02ff\u2000-\u206f\u20a0-\u20bf]")
_FLUSH = 150_000
_ASKED = 50_000


def words_of(text: str | None) -> list[str]:
    """Runs of letters, which may carry marks, in lower case."""
    text = (text or "").lower()
    return (_LETTERS if _BEYOND_LATIN.search(text) else _LATIN).findall(text)


def _sequences(word: str) -> Iterator[str]:
    marked = f" {word} "
    for n in range(1, LONGEST + 1):
        for i in range(len(marked) - n + 1):
            yield marked[i:i + n]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, word, n); partial sums leave the task as memory fills."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
        counts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
             pa.array([r[2] for r in rows], pa.int64())], ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            counts[lang.as_py()].update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > _FLUSH:
                yield flush()
    yield flush()


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) to (lang, part, n) over the letter sequences of each word."""
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for part in _sequences(word):
                counts[lang][part] += n
        rows = [(lang, part, n) for lang, parts in counts.items() for part, n in parts.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
             pa.array([r[2] for r in rows], pa.int64())], ["lang", "part", "n"])


def _spelled(length: int, known: Callable[[int, int], list[float] | None], languages: int) -> list[float]:
    """Score an unseen word; ``known`` has the scores of its sequence at a place and of a length."""
    totals, i = [0.0] * languages, 0
    while i < length:
        for n in range(min(LONGEST, length - i), 0, -1):
            if scores := known(i, n):
                totals = [a + b for a, b in zip(totals, scores, strict=True)]
                break
        i += max(1, n - 1)
    return totals


def _decided(languages: list[str], totals: list[float], words: int) -> tuple[str, float]:
    """The likeliest language and its share of the evidence per word."""
    if not words or not languages:
        return UNDETERMINED, 0.0
    # odds per word, so that long texts do not all end at 1; rounded, so that the order of addition does not show
    mean = np.round(np.array(totals) / words, 9)
    best = int(mean.argmax())
    return languages[best], float(1 / np.exp(mean - mean[best]).sum())


class LanguageModel:
    """Logarithmic frequencies by language: tables ``words`` and ``parts`` of ``key`` and ``scores``."""

    def __init__(self, languages: list[str], words: DataFrame, parts: DataFrame):
        self.languages, self.words, self.parts = languages, words, parts
        self.frequent, self.frequent_parts = (
            {r["key"]: r["scores"] for r in table.orderBy(F.desc("n"), "key").limit(n).collect()}
            for table, n in ((words, FREQUENT), (parts, FREQUENT_PARTS)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of one text and its score; ``predict_languages`` is for tables."""
        words = words_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0

        def look_up(table: DataFrame, keys: set[str]) -> dict[str, list[float]]:
            return {r["key"]: r["scores"] for r in table.where(F.col("key").isin(*keys)).collect()} if keys else {}

        known = {w: self.frequent[w] for w in words if w in self.frequent}
        known |= look_up(self.words, set(words) - known.keys())
        unseen = set(words) - known.keys()
        parts = look_up(self.parts, {part for w in unseen for part in _sequences(w)})
        for w in unseen:
            known[w] = _spelled(len(w) + 2, lambda i, n, marked=f" {w} ": parts.get(marked[i:i + n]), len(self.languages))
        return _decided(self.languages, np.sum([known[w] for w in words], 0), len(words))


def _frequencies(counts: DataFrame, key: str, languages: list[str]) -> DataFrame:
    """``key``, ``n`` and ``scores``, the smoothed log frequency in each language."""
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}

    def score(lang: str) -> Column:
        # a tenth of an occurrence for what a language has not shown
        seen = F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0))
        return F.log((seen + 0.1) / (totals.get(lang, 0) + 1.0))

    return staged(counts.groupBy(F.col(key).alias("key")).agg(
        F.sum("n").alias("n"), F.array(*map(score, languages)).cast("array<double>").alias("scores")), f"language-{key}-scores")


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either teach nothing."""
    counts = labelled.where("lang is not null and text is not null").select("lang", "text") \
        .mapInArrow(_count_words, "lang string, word string, n long")
    counts = staged(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    parts = staged(counts.mapInArrow(_spell, "lang string, part string, n long")
                   .groupBy("lang", "part").agg(F.sum("n").alias("n")), "language-parts")
    return LanguageModel(languages, _frequencies(counts, "word", languages), _frequencies(parts, "part", languages))


def _unseen_scores(words: DataFrame, model: LanguageModel) -> DataFrame:
    """``word`` and ``scores`` of words that the model has not learned, by their letter sequences.

    At each place only sequences longer than the longest frequent one are looked up in the table.
    """
    languages = len(model.languages)
    frequent = words.sparkSession.sparkContext.broadcast(model.frequent_parts)
    words = staged(words.withColumn("_id", F.monotonically_increasing_id()), "language-unseen")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, known = [], frequent.value

        def flush() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int32(), pa.string()), strict=True)], ["_id", "at", "size", "key"])
            rows.clear()
            return out

        for batch in batches:
            for word, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                marked = f" {word} "
                for i in range(len(marked)):
                    for n in range(min(LONGEST, len(marked) - i), 0, -1):
                        if (part := marked[i:i + n]) in known:
                            break
                        rows.append((number, i, n, part))
                if len(rows) > _ASKED:
                    yield flush()
        yield flush()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            scores = []
            for word, found in zip(*(batch.column(c).to_pylist() for c in ("word", "found")), strict=True):
                marked, rare = f" {word} ", {(x["at"], x["size"]): x["scores"] for x in found or []}
                scores.append(_spelled(len(marked), lambda i, n, marked=marked, rare=rare:
                                       known.get(marked[i:i + n]) or rare.get((i, n)), languages))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(scores, pa.list_(pa.float64()))], ["word", "scores"])

    found = words.select("word", "_id").mapInArrow(ask, "_id long, at int, size int, key string") \
        .join(model.parts.select("key", "scores"), "key") \
        .groupBy("_id").agg(F.collect_list(F.struct("at", "size", "scores")).alias("found"))
    return words.join(found, "_id", "left").select("word", "found").mapInArrow(spell, "word string, scores array<double>")


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each row's whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0, as is everything when
    the model has learned no language.  Equal scores go to the first language by name.
    """
    languages, others = model.languages, docs.drop("text").columns
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent)

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = {word: i for i, word in enumerate(shared.value)}
        table = np.array([*shared.value.values(), [0.0] * len(languages)])
        for batch in batches:
            sums, sizes, rest = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                at = [row.get(word, -1) for word in words]  # the last row is for the rest
                sums.append(table[at].sum(0) if at else table[-1])
                sizes.append(len(words))
                rest.append(list(Counter(w for w, i in zip(words, at, strict=True) if i < 0).items()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in [*others, "_row"]), pa.array(sums, pa.list_(pa.float64())),
                 pa.array(sizes, pa.int64()), pa.array([[w for w, _ in x] for x in rest], pa.list_(pa.string())),
                 pa.array([[n for _, n in x] for x in rest], pa.list_(pa.int64()))],
                [*others, "_row", "_sums", "_size", "_words", "_counts"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_decided(languages, np.add(a, b or 0.0), n) for a, b, n in zip(
                *(batch.column(c).to_pylist() for c in ("_sums", "_more", "_size")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*others, "lang_pred", "score"])

    kept = schema_with(docs.drop("text"), lang_pred=StringType(), score=DoubleType())
    if not languages:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    numbered = docs.select(*others, F.monotonically_increasing_id().alias("_row"), "text")
    partly = staged(numbered.mapInArrow(add_frequent, StructType([
        *numbered.drop("text").schema.fields, *StructType.fromDDL(
            "_sums array<double>, _size long, _words array<string>, _counts array<long>").fields])), "language-partly")
    rest = partly.select("_row", F.explode(F.arrays_zip("_words", "_counts")).alias("w")) \
        .select("_row", F.col("w._words").alias("word"), F.col("w._counts").alias("n"))
    distinct = staged(rest.select("word").distinct().join(
        model.words.select(F.col("key").alias("word"), "scores"), "word", "left"), "language-rest")
    scores = distinct.where("scores is not null").unionByName(
        _unseen_scores(distinct.where("scores is null").select("word"), model))
    more = rest.join(scores, "word").groupBy("_row").agg(F.array(
        *(F.sum(F.col("n") * F.col("scores")[i]) for i in range(len(languages)))).alias("_more"))
    return partly.drop("_words", "_counts").join(more, "_row", "left").mapInArrow(decide, kept)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text; learn from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out().alias("held_out"))
    model = train_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model)
