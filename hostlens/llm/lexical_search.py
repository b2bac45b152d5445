"""Ranked search by words over bit-sliced Bloom signatures.

``build_index`` deals documents of similar vocabulary into blocks.  Each document has a Bloom
signature of its terms; a block stores the signatures turned over: for every bit position a
bitmap over the block's documents.  A document also enters each term again for every
doubling of its occurrences, so that a signature bounds how often the term occurs.

For a query term, the bitmaps at its positions combine into the documents that may hold it:
never too few, sometimes a few too many.  Summing these bitmaps, weighted by what the term can
add to a score, bounds every document's score from above.  The documents with the highest
bounds are scored exactly first.  Their k-th best score is a threshold, and all documents whose
bound reaches it are then scored exactly from their texts, so the result is exact.

Scores follow BM25 in whole numbers: rare terms weigh more, repeated ones add less and less,
and long documents count for less.  The queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.shingles import PLAIN, mixed, word_hashes
from hostlens.llm.tables import maybe_in, read_table, staged

RESULTS = 20
BITS, PROBES = 10, 5
"""Signature bits for each entry, at least, and bits that an entry sets."""
WIDEST = 1 << 22
ROWS = 1024
MATRIX = 1 << 25
"""Documents, and signature bits, in a block at most; a block has eight documents or more if there are any."""
QUERY_BYTES = 4 << 20
QUERY_TERMS = 2048
"""Terms whose bitmaps are unpacked at a time."""

_INDEX = "doc_ids array<long>, terms array<long>, peak long, width int, slices binary"
_CANDIDATES = "item int, doc_id long, bound double"


def _entries(terms: np.ndarray, doubling: int) -> np.ndarray:
    """What a term enters when it occurs more than ``2 ** (doubling - 1)`` times."""
    return mixed(terms + np.uint64(doubling)) if doubling else terms


def _positions(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits that each entry sets in a signature of ``width`` bits, a power of two."""
    step = mixed(entries) | np.uint64(1)
    return ((entries[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(width - 1)).astype(np.int64)


def _term_counts(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, distinct terms and their occurrences, in order."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((words, row))
    words, row = words[order], row[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (row[1:] != row[:-1]))[:len(words)])
    return row[first], words[first], np.diff(first, append=len(words))


def _block(width: int, docs: list[tuple[int | None, int, int, np.ndarray]]) -> pa.RecordBatch:
    """One index row: the signatures of its documents, by bit position."""
    bits = np.zeros((width, -(-len(docs) // 8) * 8), bool)
    for i, (_, _, _, entries) in enumerate(docs):
        bits[_positions(entries, width).ravel(), i] = True
    ids, terms, peaks, _ = zip(*docs, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array([ids], pa.list_(pa.int64())), pa.array([terms], pa.list_(pa.int64())), pa.array([max(peaks)], pa.int64()),
         pa.array([width], pa.int32()), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())],
        ["doc_ids", "terms", "peak", "width", "slices"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list] = {}
    for batch in batches:
        for start, words, bounds in word_hashes(batch.column(1), PLAIN):
            sizes = np.diff(bounds)
            row, terms, times = _term_counts(words, bounds)
            entries, owner, doubling = [terms], [row], 1
            while (more := times > 2 ** (doubling - 1)).any():
                entries.append(_entries(terms[more], doubling))
                owner.append(row[more])
                doubling += 1
            entries, owner = np.concatenate(entries), np.concatenate(owner)
            order = np.argsort(owner, kind="stable")
            entries, ends = entries[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))
            peaks = np.zeros(len(sizes), np.int64)
            np.maximum.at(peaks, row, times)
            for i in np.flatnonzero(sizes):
                own = entries[ends[i]:ends[i + 1]]
                width = min(max(64, 1 << (BITS * len(own) - 1).bit_length()), WIDEST)
                docs = waiting.setdefault(width, [])
                docs.append((batch.column(0)[int(start + i)].as_py(), int(sizes[i]), int(peaks[i]), own))
                if len(docs) >= min(ROWS, max(8, MATRIX // width)):
                    yield _block(width, waiting.pop(width))
    for width, docs in waiting.items():
        yield _block(width, docs)


def build_index(docs: DataFrame) -> DataFrame:
    """Signatures of all texts, in blocks, written to the shared checkpoint folder.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case.  Texts without terms are left out.
    """
    return staged(docs.select("doc_id", "text").mapInArrow(_index, _INDEX), "signatures")


class _Queries:
    """A block of queries with the weights of their terms in a corpus."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids, self.terms, self.times = [], [], []
        for start, words, bounds in word_hashes(pa.array([text for _, text in items], pa.string()), PLAIN):
            for i in np.flatnonzero(np.diff(bounds)):
                terms, times = np.unique(words[bounds[i]:bounds[i + 1]], return_counts=True)
                self.ids.append(items[int(start + i)][0])
                self.terms.append(terms)
                self.times.append(times)
        self.vocabulary = np.unique(np.concatenate(self.terms)) if self.terms else np.empty(0, np.uint64)
        self.thresholds = np.zeros(len(self.ids))

    def weigh(self, held: dict[int, int], documents: int, words: int) -> None:
        """``held`` has the number of documents with each term, by its place in the vocabulary."""
        self.documents, self.words = documents, words
        each = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1)))
                         for i in range(len(self.vocabulary))], np.int64)
        for i, terms in enumerate(self.terms):
            at = np.searchsorted(self.vocabulary, terms)
            known = np.array([int(x) in held for x in at], bool)  # terms of no document cannot add to a score
            self.terms[i], self.times[i] = terms[known], each[at[known]] * self.times[i][known]

    def gain(self, times: np.ndarray | int, terms: np.ndarray | int) -> np.ndarray:
        """What ``times`` occurrences add for each unit of weight, in a document of so many terms."""
        length = 75 + 25 * terms * self.documents // self.words
        return 1_000_000_000 * times // (1000 * times + 12 * length)

    def bounds(self, block: dict) -> np.ndarray:
        """The highest score that each document of an index block can have, by query."""
        terms, width = np.array(block["terms"], np.int64), block["width"]
        slices = np.frombuffer(block["slices"], np.uint8).reshape(width, -1)
        out, below, doubling = np.zeros((len(self.ids), len(terms))), 0, 0
        while not doubling or block["peak"] > 2 ** (doubling - 1):
            gain = self.gain(2 ** doubling, terms)
            for first, last in self._parts():
                entries = _entries(np.concatenate(self.terms[first:last]), doubling)
                held = np.bitwise_and.reduce(slices[_positions(entries, width)], axis=1)
                held, at = np.unpackbits(held, axis=1, count=len(terms)).astype(float), 0
                for i in range(first, last):
                    out[i] += self.times[i] @ held[at:at + len(self.terms[i])] * (gain - below)
                    at += len(self.terms[i])
            below, doubling = gain, doubling + 1
        return out

    def _parts(self) -> Iterator[tuple[int, int]]:
        first, size = 0, 0
        for i, terms in enumerate(self.terms):
            size += len(terms)
            if size >= QUERY_TERMS or i + 1 == len(self.terms):
                yield first, i + 1
                first, size = i + 1, 0

    def score(self, item: int, terms: np.ndarray, times: np.ndarray, size: int) -> int:
        """The exact score of a document with the sorted ``terms``, each so many ``times``."""
        at = np.minimum(np.searchsorted(terms, self.terms[item]), len(terms) - 1)
        found = terms[at] == self.terms[item]
        return int(self.times[item][found] @ self.gain(times[at[found]].astype(np.int64), size))


def _holders(queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many texts each query term occurs, by its place in the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        held = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words, bounds in word_hashes(batch.column(0), PLAIN):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                found = np.flatnonzero(vocabulary[at] == words)
                row = np.searchsorted(bounds, found, "right") - 1
                held += np.bincount(np.unique(row * len(vocabulary) + at[found]) % len(vocabulary), minlength=len(vocabulary))
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])
    return run


def _candidates(queries, best: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents whose bound reaches the query's threshold; with ``best``, only the highest bounds of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                bounds = asked.bounds(block)
                wanted = (bounds > 0) & (bounds >= asked.thresholds[:, None])
                if best and best < bounds.shape[1]:
                    wanted &= bounds >= -np.partition(-bounds, best - 1, axis=1)[:, best - 1:best]
                item, at = np.nonzero(wanted)
                ids = pa.array(block["doc_ids"], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids.take(pa.array(at)), pa.array(bounds[item, at])],
                                                 ["item", "doc_id", "bound"])
    return run


def _scores(queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text, items) to the exact score for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        for batch in batches:
            for start, words, bounds in word_hashes(batch.column(1), PLAIN):
                rows, items, scores = [], [], []
                for i in np.flatnonzero(np.diff(bounds)):
                    terms, times = np.unique(words[bounds[i]:bounds[i + 1]], return_counts=True)
                    for item in batch.column(2)[int(start + i)].as_py():
                        rows.append(int(start + i))
                        items.append(item)
                        scores.append(asked.score(item, terms, times, int(bounds[i + 1] - bounds[i])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.int32()), pa.array([asked.ids[x] for x in items], pa.int64()),
                     batch.column(0).take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())],
                    ["item", "item_id", "doc_id", "score"])
    return run


def _rescored(docs: DataFrame, candidates: DataFrame, queries, k: int) -> DataFrame:
    """The ``k`` best of the candidates for each item, by their exact scores."""
    # a document has one row with all queries of the block that it may answer
    asked = staged(candidates.groupBy(F.col("doc_id").alias("wanted")).agg(F.collect_set("item").alias("items")), "candidates")
    likely = maybe_in(docs, F.col("doc_id"), asked, F.col("wanted"), 1 << 20)
    found = likely.join(asked, F.col("doc_id").eqNullSafe(F.col("wanted"))).select("doc_id", "text", "items") \
        .mapInArrow(_scores(queries), "item int, item_id long, doc_id long, score long").where("score > 0")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents for the words of each item.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id`` (long) and
    ``text``.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores go
    to the smaller ``doc_id``, and documents without a word of the item are not listed.  Null
    texts hold no words.  Repeated documents are all ranked.  Equal items are one item; items
    that share an ``item_id`` but not their text are ranked apart.  Empty tables give an
    empty result.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    index = build_index(docs)
    total = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("terms", F.lit(0).cast("long"), lambda s, x: s + x))).first()
    if not total[0]:
        return out
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = _Queries([(r["item_id"], r["text"]) for r in part])
        if not queries.ids:
            continue
        share = spark.sparkContext.broadcast
        held = docs.select("text").mapInArrow(_holders(share(queries)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        queries.weigh({r["term"]: r["n"] for r in held.collect()}, *total)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id"))
        leaders = index.mapInArrow(_candidates(share(queries), k), _CANDIDATES).withColumn("place", place).where(F.col("place") <= k)
        for row in _rescored(docs, leaders, share(queries), k).where(F.col("rank") == k).select("item", "score").collect():
            queries.thresholds[row["item"]] = row["score"]
        final = share(queries)
        found = _rescored(docs, index.mapInArrow(_candidates(final, None), _CANDIDATES), final, k)
        out = out.union(found.select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match the words of each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
