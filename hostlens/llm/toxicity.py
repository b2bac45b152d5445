"""Toxicity scores from a learned lexicon, tolerant lookup and the context of each hit.

Labelled documents show which words, and which beginnings of words, mark toxic texts.
Scoring finds these terms in whole texts even when misspelled (``lexicon``).  The words
around each hit then say whether it is quoted or reported, or meant: hits in quotation
marks and hits whose context is typical of clean labelled documents count separately.  A
logistic regression turns the sums into a probability.

The lexicon and the regression are fitted on about ``LABELLED`` documents at most, so the model
stays small; scoring is one pass over all documents without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hostlens.llm.lexicon import START, Lexicon
from hostlens.llm.sampling import held_out
from hostlens.llm.tables import read_table, schema_with, staged

LABELLED = 20_000
TERMS = 1_000
THRESHOLD = 0.7
WINDOW = 6
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_QUOTES = "\"'“”„«»‘’"


def _terms_of(text: str) -> set[str]:
    """Distinct words, and beginnings of 4 to 10 letters."""
    found = set(_WORD.findall(text.lower()))
    return found | {START + w[:n] for w in found for n in range(4, min(len(w), 10) + 1)}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}

    def flush() -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))],
            ["term", "toxic", "clean"])
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1), strict=True):
            counts[label.as_py()].update(_terms_of(text.as_py()))
            if len(counts[0]) + len(counts[1]) > 150_000:
                yield flush()
    yield flush()


def _learn_terms(sample: DataFrame) -> dict[str, float]:
    """Terms held by far more toxic than clean documents, with their log odds.

    Whole words stay beside their beginnings, as only longer terms are found when misspelled.
    Clean words that would be taken for such a term are listed too, with weight 0.
    """
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    counts = sample.select("text", "toxic").mapInArrow(_count_terms, "term string, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = staged(counts.where((F.col("toxic") + F.col("clean") >= 3) | ~F.col("term").startswith(START))
                    .withColumn("odds", odds), "toxic-terms")
    rows = counts.where(F.col("toxic") >= max(3, toxic // 200)).where(F.col("odds") >= 1.5).orderBy(
        F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(TERMS).collect()
    chosen: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r["term"].strip(START)), r["term"])):
        word = row["term"].removeprefix(START)
        shorter = max((chosen.get(START + word[:n], 0.0) for n in range(4, len(word) + 1)), default=0.0)
        if row["term"] == word or row["odds"] > shorter + 0.5:  # else a shorter beginning says as much
            chosen[row["term"]] = row["odds"]

    def mistaken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(chosen)
        for batch in batches:
            yield batch.filter(pa.array([lexicon.look_up(w) is not None for w in batch.column("term").to_pylist()],
                                        pa.bool_()))

    clean_words = counts.where(~F.col("term").startswith(START) & ((F.col("toxic") == 0) | (F.col("odds") < 0))) \
        .select("term").mapInArrow(mistaken, "term string")
    return {r["term"]: 0.0 for r in clean_words.collect()} | chosen


class ToxicityModel:
    """The lexicon, context weights and regression coefficients."""

    def __init__(self, terms: dict[str, float], context: dict[str, float] | None = None,
                 weights: np.ndarray | None = None):
        self.terms, self.context, self.weights = terms, context or {}, weights
        self.lexicon = Lexicon({t: w for t, w in terms.items() if w > 0})
        self._clean = {t: None for t, w in terms.items() if w <= 0}
        self._seen: dict[str, tuple | None] = dict(self._clean)

    def hits(self, text: str) -> tuple[list[tuple[float, bool, float, list[str], str]], int]:
        """(weight, quoted, context score, words around, word) of each hit, and the number of words."""
        lowered = text.lower()
        words = _WORD.findall(lowered)
        seen, found = self._seen, {}
        for word in set(words):
            if word not in seen:
                if len(seen) > len(self._clean) + 100_000:
                    seen.clear()
                    seen.update(self._clean)
                seen[word] = self.lexicon.look_up(word)
            if seen[word]:
                found[word] = seen[word]
        if not found:
            return [], len(words)
        out = []
        spans = [m.span() for m in _WORD.finditer(lowered)]
        for i, word in enumerate(words):
            if word in found:
                around = words[max(0, i - WINDOW):i] + words[i + 1:i + 1 + WINDOW]
                around = [w for w in around if w not in found]
                before, after = lowered[:spans[i][0]][-1:], lowered[spans[i][1]:spans[i][1] + 1]
                left = lowered[max(0, spans[i][0] - 60):spans[i][0]]
                quoted = (before in _QUOTES and after in _QUOTES and bool(before and after)) or \
                    left.count('"') % 2 == 1 or left.rfind("“") > left.rfind("”") or left.rfind("«") > left.rfind("»")
                score = sum(self.context.get(w, 0.0) for w in around) / max(1, len(around))
                out.append((found[word][0], quoted, score, around, word))
        return out, len(words)

    def features(self, text: str | None) -> list[float]:
        hits, words = self.hits(text or "")
        meant = [hit[0] for hit in hits if not hit[1]]
        quoted = [hit[0] for hit in hits if hit[1]]
        different = len({hit[4] for hit in hits if not hit[1]})
        context = sum(hit[2] for hit in hits) / max(1, len(hits))
        return [1.0, max(meant, default=0.0), math.log1p(sum(meant)), max(quoted, default=0.0),
                math.log1p(sum(quoted)), math.log1p(100 * sum(meant) / max(words, 20)), context,
                float(different > 1), math.log1p(different)]

    def score(self, text: str | None) -> float:
        if self.weights is None:
            return 0.0
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.weights, self.features(text)))))))


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1); other rows are ignored.

    Of more than ``LABELLED`` documents, about that many are used, drawn by a hash of their id.
    With one kind of label only, every score is 0.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)")
    share = min(1.0, LABELLED / max(1, labelled.count()))
    # each task draws its own rows: no text passes through a common one
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = staged(labelled.where(drawn).select("text", F.col("toxic").cast("int").alias("toxic")),
                    "toxic-sample").repartition(64)
    terms = _learn_terms(sample)
    if not terms:
        return ToxicityModel({})
    spark = labelled.sparkSession
    context = _context_weights(sample, spark.sparkContext.broadcast(terms))
    shared = spark.sparkContext.broadcast((terms, context))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        for batch in batches:
            rows = [model.features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")],
                                             ["features", "toxic"])

    rows = sample.mapInArrow(describe, "features array<double>, toxic int").collect()
    rows.sort(key=lambda r: (r["features"], r["toxic"]))
    weights = _fit(np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return ToxicityModel(terms, context, weights)


def _context_weights(sample: DataFrame, terms) -> dict[str, float]:
    """How much likelier each frequent word is near a hit in toxic than in clean documents."""
    def near_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = ToxicityModel(terms.value), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic"), strict=True):
                around = {w for hit in model.hits(text.as_py())[0] for w in hit[3]}
                counts[label.as_py()].update(around)
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([counts[k][w] for w in words], pa.int64()) for k in (1, 0))],
            ["word", "toxic", "clean"])

    counts = staged(sample.mapInArrow(near_hits, "word string, toxic long, clean long")
                    .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
                    "toxic-context")
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}
    rows = counts.where("toxic + clean >= 20").orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(2_000)
    return {r["word"]: math.log((r["toxic"] + 5) / (toxic + 10)) - math.log((r["clean"] + 5) / (clean + 10))
            for r in rows.collect()}


def _apply(docs: DataFrame, model: ToxicityModel, schema,
           output: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.context, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(*shared.value)
        for batch in batches:
            yield output(batch, np.array([known.score(t.as_py()) for t in batch.column("text")], float))

    return docs.mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``, the probability of being toxic.

    Whole texts count.  Null and empty texts get the score of a text without hits.
    """
    def output(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return batch.drop_columns(["text"]).append_column("score", pa.array(scores))

    return _apply(docs, model, schema_with(docs.drop("text"), score=DoubleType()), output)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns stay as they are."""
    return _apply(docs, model, docs.schema, lambda batch, scores: batch.filter(pa.array(scores < threshold)))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents that models may learn from."""
    marked = labels.select("doc_id", "toxic").where("toxic is not null").where(~held_out())
    return docs.select("doc_id", "text").where(~held_out()).join(marked, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learn from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(training_rows(docs, read_table(spark, data_dir, "labels")))
    return score_toxicity(docs.withColumn("held_out", held_out()), model).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
