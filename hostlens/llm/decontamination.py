"""Finding benchmark passages in documents, also when single words were replaced.

Spaced seeds: fixed masks over word windows pick some positions and ignore the others, so
a replaced word breaks only the windows whose mask reads it.  Masked windows of benchmark
items and of documents are hashed and joined.  Around each hit, document and item are laid
side by side; the passage counts when a stretch of ``STRETCH`` words agrees in at least
80 percent of its positions.

The benchmark is joined in blocks of bounded size, each sent to all tasks, so documents
are never shuffled and a passage that a third of all documents hold does no harm.  A
benchmark of any size works; every further block is one more pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.shingles import PLAIN, mixed, word_hashes
from hostlens.llm.tables import read_table

MASKS = ("111011", "1101011", "11001011", "111010001")
"""Windows of 6 to 9 words; 1 marks the positions that are read."""
STRETCH = 16
SHARE = 0.8
SHORTEST = 4
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
"""Characters of scripts without blanks: each is a word of its own."""
BLOCK_BYTES = 16 << 20

_TABLE_BITS = 22


class _Seeds:
    """Masked window hashes of one benchmark block, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.words = [], []
        texts = pa.array([text for _, text in items], pa.string())
        # a character says less than a word: two count as one word
        spare = pc.count_substring_regex(texts, UNSPACED).to_numpy(zero_copy_only=False) / 2
        for first, words, bounds in _words(texts):
            for i in range(len(bounds) - 1):
                if bounds[i + 1] - bounds[i] - spare[first + i] >= SHORTEST:
                    self.ids.append(items[first + i][0])
                    self.words.append(words[bounds[i]:bounds[i + 1]])
        spans = [len(m) for m in MASKS]
        # items too short for a spaced window are found as whole sequences
        short = sorted({len(w) for w in self.words if len(w) < max(spans)})
        self.masks = [*MASKS, *("1" * n for n in short)]
        self.tables = []
        for k, mask in enumerate(self.masks):
            owners = [i for i, w in enumerate(self.words)
                      if len(w) >= len(mask) and (k < len(MASKS) or len(w) == len(mask))]
            found = [_masked(self.words[i], mask) for i in owners]
            hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
            owner = np.repeat(np.array(owners, np.int64), [len(x) for x in found])
            at = np.concatenate([np.arange(len(x)) for x in found]) if found else owner
            order = np.argsort(hashes, kind="stable")
            used = np.zeros(1 << _TABLE_BITS, bool)
            used[hashes >> np.uint64(64 - _TABLE_BITS)] = True
            self.tables.append((hashes[order], owner[order], at[order], used))

    def overlaps(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple]:
        """(row, item id) to (equal words, words, first word) of the best passage."""
        diagonals = set()
        for mask, (hashes, owner, at, used) in zip(self.masks, self.tables, strict=True):
            if not len(hashes) or len(words) < len(mask):
                continue
            windows = _masked(words, mask)
            near = np.flatnonzero(used[windows >> np.uint64(64 - _TABLE_BITS)])
            low = np.searchsorted(hashes, windows[near], "left")
            count = np.searchsorted(hashes, windows[near], "right") - low
            near, low, count = near[count > 0], low[count > 0], count[count > 0]
            row = np.searchsorted(bounds, near, "right") - 1
            inside = near + len(mask) <= bounds[row + 1]
            near, low, count, row = near[inside], low[inside], count[inside], row[inside]
            entry = np.repeat(low - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            pairs = np.stack([np.repeat(row, count), owner[entry], np.repeat(near, count) - at[entry]])
            diagonals.update(map(tuple, np.unique(pairs, axis=1).T.tolist()))
        best: dict[tuple[int, int], tuple] = {}
        for row, item, start in diagonals:
            if passage := self._passage(words, int(bounds[row]), int(bounds[row + 1]), item, start):
                key = (row, self.ids[item])
                best[key] = max(best.get(key, passage), passage)
        return best

    def _passage(self, words: np.ndarray, low: int, high: int, item: int, start: int) -> tuple | None:
        """The item laid over the text with its first word at ``start``."""
        text = self.words[item]
        first, last = max(start, low), min(start + len(text), high)
        length = min(STRETCH, len(text))
        if last - first < length:
            return None
        equal = np.append(0, np.cumsum(words[first:last] == text[first - start:last - start]))
        runs = np.flatnonzero(equal[length:] - equal[:-length] >= math.ceil(SHARE * length))
        if not len(runs):
            return None
        begin, end = int(runs[0]), int(runs[-1]) + length
        return int(equal[end] - equal[begin]), end - begin, first + begin - low


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of runs of letters and digits, whatever their case, and of single ``UNSPACED`` characters."""
    texts = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return word_hashes(texts, PLAIN)


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the marked positions for each window of ``len(mask)`` words."""
    n = len(words) - len(mask) + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i, read in enumerate(mask):
        if read == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mixed(out)


def _blocks(benchmark: DataFrame) -> Iterator[_Seeds]:
    """The benchmark in parts of about ``BLOCK_BYTES``, split by item."""
    texts = benchmark.select("item_id", "text").where("text is not null")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_BYTES)
    for k in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        yield _Seeds([(r["item_id"], r["text"]) for r in part.collect()])


def _overlaps(seeds) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in _words(batch.column("text")):
                found = sorted(seeds.value.overlaps(words, bounds).items(), key=str)
                rows = pa.array([first + row for (row, _), _ in found], pa.int64())
                columns = [pa.array([item for (_, item), _ in found], pa.int64())]
                columns += [pa.array([x[i] for _, x in found], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), *columns],
                    ["doc_id", "item_id", "equal_words", "passage_words", "first_word"])
    return run


def _clean(seeds) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for first, words, bounds in _words(batch.column("text")):
                keep[[first + row for row, _ in seeds.value.overlaps(words, bounds)]] = False
            yield batch.filter(pa.array(keep))
    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that share a passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, and of the best passage ``equal_words``,
    ``passage_words`` and ``first_word`` (its place in the document, from 0).  Case and
    punctuation are ignored.  Null and empty texts share nothing.  Items of fewer than 16 words must
    be held whole, up to one word in five; below 9 words an exact copy is needed to find
    them, and those under 4 words are skipped, as they also occur by chance.  In scripts
    without blanks each character is a word, and 8 characters are the least.  Repeated
    documents give repeated rows, repeated items do not.
    """
    spark = docs.sparkSession
    schema = docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ") + \
        ", item_id long, equal_words long, passage_words long, first_word long"
    out = spark.createDataFrame([], schema)
    for seeds in _blocks(benchmark):
        out = out.union(docs.select("doc_id", "text").mapInArrow(
            _overlaps(spark.sparkContext.broadcast(seeds)), schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns stay as they are."""
    for seeds in _blocks(benchmark):
        docs = docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(seeds)), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and the passages' extent."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))
