"""Aligning the tokens of two tokenizers by the bytes they cover.

Both tokenizers read the same text, one with byte-level tokens (A), one with word pieces (B).
In each batch, ``pandas.merge_asof``, keyed by document, finds for the start of every token
the other side's token that covers it.  Both directions together give all overlaps.  Where
overlapping tokens end at the same byte, a group of tokens that belong together ends.

No token reaches over a blank that follows another character.  A stretch of text between
such places is therefore encoded and aligned once a batch, in the first document that holds
it; where it comes again, it has the same tokens and groups.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hostlens.llm.byte_bpe import Codec
from hostlens.llm.tables import read_table, staged

BYTE_TOKENS = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
FREQUENT = 200_000
"""Token pairs whose counts are sent to all tasks; the counts of others are joined."""
SLICE_CHARS = 1 << 21
RUN = 64
"""Stretches that are encoded as one text."""

_STRETCH = re.compile(" +[^ ]*")
_COLUMNS = "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: long>>"


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the n-th other byte as character 256 + n."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class _ByteTokens:
    """Byte-level BPE from a file of the tokenizers library, encoded with tiktoken, which is several times faster."""

    def __init__(self, model: bytes):
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in json.loads(model)["model"]["vocab"].items()}
        self.spelling = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        self.encode = Codec(ranks).encode


class _Pieces:
    """A sentencepiece model that puts a blank before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.blank = [self.model.piece_to_id("▁")]
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]

    def encode(self, text: str) -> list[int]:
        """Ids of a text that begins with a blank; the model adds none to an empty text."""
        return self.model.encode(text[1:], num_threads=1) or self.blank


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Parts of about ``SLICE_CHARS``, or one text if it is longer, with their first row."""
    first, part, size = 0, [], 0
    for row, text in enumerate(texts):
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= SLICE_CHARS:
            yield first, part
            first, part, size = row + 1, [], 0
    if part:
        yield first, part


def _gather(bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all entries of the lists ``at``, one list after the other, and the lists' sizes."""
    sizes = bounds[at + 1] - bounds[at]
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(bounds[at] - ends + sizes, sizes), sizes


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of ``n``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


class Aligner:
    """Aligns the tokens of texts, a slice at a time."""

    def __init__(self, byte_tokens: bytes, pieces: bytes):
        self.sides = _ByteTokens(byte_tokens), _Pieces(pieces)
        self.widths = [np.array([len(x) for x in side.spelling]) for side in self.sides]
        # each id as text, followed by what stands within a group and after its last token
        self.written = [[np.array([f"{i}{mark}" for i in range(len(side.spelling))], object) for mark in marks]
                        for side, marks in zip(self.sides, (",|", ",;"), strict=True)]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of ``_COLUMNS`` for each text."""
        found = [_STRETCH.findall(" " + text) if text else [] for text in texts]
        row = np.repeat(np.arange(len(texts)), [len(x) for x in found])
        coded = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        stretches, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        first = row[np.flatnonzero(np.diff(np.maximum.accumulate(at), prepend=-1))]
        # blanks at the end of a text would run into the next stretch, so they are encoded by themselves
        order = np.argsort([s.isspace() and not s.strip(" ") for s in stretches], kind="stable")
        ordered = [stretches[i] for i in order]
        words = sum(1 for s in ordered if s.strip(" "))
        runs = ["".join(ordered[i:min(i + RUN, words)]) for i in range(0, words, RUN)] + ordered[words:]
        ids = [np.fromiter(chain.from_iterable(map(side.encode, runs)), np.int64) for side in self.sides]
        whole = "".join(ordered).encode()
        if any(b"".join([side.spelling[i] for i in x]) != whole for side, x in zip(self.sides, ids, strict=True)):
            inexact = np.array([not self._exact(s) for s in stretches])
            dropped = set(row[inexact[at]].tolist())
            return self.align([None if i in dropped else text for i, text in enumerate(texts)])

        ends = np.cumsum([len(s.encode()) for s in ordered], dtype=np.int64)
        a, b = (self._frame(x, widths, ends, first[order]) for x, widths in zip(ids, self.widths, strict=True))
        overlaps = covering(a, b)
        closing = np.sort(overlaps["end_a"][overlaps["end_a"] == overlaps["end_b"]].to_numpy())
        for side in (a, b):
            side["group"] = np.searchsorted(closing, side["end"])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at, counts = place[at], {}
        for name, places in (("n_a", a["end"]), ("n_b", b["end"]), ("n_groups", closing)):
            each = np.bincount(np.searchsorted(ends, places), minlength=len(ends))
            counts[name] = pa.array(np.bincount(row, each[at], len(texts)).astype(np.int64))
        bounds = np.searchsorted(closing, np.append(0, ends), "right")
        written, starts = self._groups(a, b, bounds)[at], np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
        groups = ["".join(written[i:j])[:-1] for i, j in zip(starts[:-1], starts[1:], strict=True)]
        return counts | {"groups": pa.array(groups, pa.string()),
                         "links": self._links(a, b, bounds, at, row, len(texts))}

    def _exact(self, stretch: str) -> bool:
        return all(b"".join([side.spelling[i] for i in side.encode(stretch)]) == stretch.encode() for side in self.sides)

    @staticmethod
    def _frame(ids: np.ndarray, widths: np.ndarray, stretch_ends: np.ndarray, first: np.ndarray) -> pd.DataFrame:
        """Tokens with their bytes and the document they are read in."""
        ends = np.cumsum(widths[ids])
        return pd.DataFrame({"start": ends - widths[ids], "doc": first[np.searchsorted(stretch_ends, ends)],
                             "end": ends, "id": ids})

    def _groups(self, a: pd.DataFrame, b: pd.DataFrame, bounds: np.ndarray) -> np.ndarray:
        """The groups of each stretch as text: ids of A, a bar, ids of B and a semicolon for each group."""
        in_a, in_b = (np.bincount(side["group"], minlength=bounds[-1]) for side in (a, b))
        out = np.empty(len(a) + len(b), object)
        for side, others, (inner, closing) in ((a, np.cumsum(in_b) - in_b, self.written[0]), (b, np.cumsum(in_a), self.written[1])):
            ids, group = side["id"].to_numpy(), side["group"].to_numpy()
            last = np.append(group[1:] != group[:-1], np.ones(min(len(group), 1), bool))
            out[np.arange(len(ids)) + others[group]] = np.where(last, closing[ids], inner[ids])
        ends = np.append(0, np.cumsum(in_a + in_b))[bounds].tolist()
        return np.array(["".join(out[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)], object)

    def _links(self, a: pd.DataFrame, b: pd.DataFrame, bounds: np.ndarray, at: np.ndarray, row: np.ndarray,
               texts: int) -> pa.Array:
        """How often each pair of ids shares a group, by text; ``bounds`` has the groups of each stretch."""
        width_a, width_b = map(len, self.widths)
        # equal ids of a group are counted first, so that its pairs stay few
        (key_a, n_a), (key_b, n_b) = (_summed(side["group"].to_numpy() * width + side["id"].to_numpy(), np.ones(len(side), np.int64))
                                      for side, width in ((a, width_a), (b, width_b)))
        group = key_a // width_a
        others, many = _gather(np.searchsorted(key_b, np.arange(bounds[-1] + 1) * width_b), group)
        key = np.repeat(key_a % width_a, many) * width_b + key_b[others] % width_b
        n = np.repeat(n_a, many) * n_b[others]
        places, many = _gather(np.searchsorted(np.repeat(group, many), bounds), at)
        key, n = _summed(np.repeat(row, many) * (width_a * width_b) + key[places], n[places])
        doc, pair = np.divmod(key, width_a * width_b)
        links = pa.StructArray.from_arrays([pa.array(pair // width_b, pa.int32()),
                                            pa.array(pair % width_b, pa.int32()), pa.array(n)], ["a", "b", "n"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(texts + 1)), pa.int32()), links)


@functools.lru_cache(maxsize=2)
def _aligner(byte_tokens: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_tokens, pieces)


def covering(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All overlapping tokens of two sides, each with ``doc``, ``start``, ``end`` and ``id``.

    Two tokens overlap if one covers the other's start.  Starts must rise over the whole table.
    """
    of_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    of_b = pd.merge_asof(b, a.assign(start_a=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
    # tokens with one start find each other in both directions
    return pd.concat([of_a, of_b[of_b["start_a"] < of_b["start"]]])[["doc", "id_a", "id_b", "end_a", "end_b"]]


def align_tokens(docs: DataFrame, byte_tokens: str | None = None, pieces: str | None = None) -> DataFrame:
    """Encode each whole ``text`` with two tokenizers and align their tokens.

    ``byte_tokens`` is a byte-level BPE file of the tokenizers library (side A) and ``pieces`` a
    sentencepiece model that puts a blank before each text (side B); A reads the text with that
    blank.  By default they are the files ``BYTE_TOKENS`` and ``PIECES`` in the folder that
    TOKENIZER_DIR names.

    Returns the other columns of ``docs`` and, in place of ``text``: tokens of each side
    (``n_a``, ``n_b``), ``n_groups``, the ``groups`` as text (ids as in ``1,2|3;4|5,6``), and
    ``links``, which says how often ids ``a`` and ``b`` share a group.  Null and empty texts, and
    those that the tokens do not spell exactly, have no tokens: zeros, an empty text and no links.
    Columns of ``docs`` with the names of results are replaced; repeated rows stay.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    models = []
    for path in (byte_tokens or os.path.join(folder, BYTE_TOKENS), pieces or os.path.join(folder, PIECES)):
        with open(path, "rb") as f:
            models.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(models)
    results = StructType.fromDDL(_COLUMNS)
    others = [c for c in docs.columns if c != "text" and c not in results.fieldNames()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            for first, texts in _slices(batch.column("text")):
                found = aligner.align(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(texts)) for c in others), *found.values()], [*others, *found])

    kept = docs.select(*(f"`{c}`" for c in others))
    return docs.select(*(f"`{c}`" for c in [*others, "text"])).mapInArrow(
        run, StructType([*kept.schema.fields, *results.fields]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows ids ``a`` and ``b`` are linked (``n``), and whether no other ``b`` of ``a`` has more (``best``)."""
    counts = staged(aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b")
                    .agg(F.count(F.lit(1)).alias("n")), "link-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens, groups and links, and how common its links are in all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    none = F.lit(0).cast("long")
    aligned = staged(align_tokens(docs).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        F.aggregate("links", none, lambda s, x: s + x["n"]).alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links"), "aligned")
    counts = staged(link_counts(aligned), "link-counts")
    frequent = F.broadcast(staged(counts.orderBy(F.desc("n"), "a", "b").limit(FREQUENT), "frequent-links"))
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", F.col("l.n").alias("links"))

    def sums(found: DataFrame) -> DataFrame:
        best: Column = F.when(F.col("best"), F.col("links")).otherwise(0)
        return found.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))

    rare = staged(links.join(frequent, ["a", "b"], "left_anti"), "rare-links")
    scored = sums(links.join(frequent, ["a", "b"])).union(sums(rare.join(counts, ["a", "b"]))) \
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(scored, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
