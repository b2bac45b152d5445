"""Byte-level BPE: texts to token ids and back, with the tiktoken library.

A vocabulary is a rank file (one base64 token and its id a line).  The split pattern cuts a
text into words, numbers and runs of signs or blanks, which are encoded one by one.

Long texts are cut beforehand where no match of the pattern can cross: before a blank that
follows another character.  A very long run of blanks is a match of its own and is encoded
without the pattern, whose search would run out of stack.  Neither changes a token.

Token ids are packed as little-endian 32-bit numbers, four bytes each, as token files for
training hold them; ``numpy.frombuffer(tokens, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from hostlens.llm.tables import read_table, schema_with

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PART = 1 << 16
"""Characters after which a text is cut at the next safe place."""
BATCH_BYTES = 8 << 20

# the characters that \s stands for in the split pattern
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SAFE = re.compile(rf"(?<=[^{_BLANK}])[{_BLANK}]")
_LONG_BLANKS = re.compile(rf"[{_BLANK}]{{{PART},}}")


class Codec:
    """Encode and decode single texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= PART:
            return self._split.encode_ordinary(text)
        tokens, start = [], 0
        for run in _LONG_BLANKS.finditer(text):
            # the last blank belongs to the word that follows
            end = run.end() - (run.end() < len(text))
            tokens += self._encode_parts(text[start:run.start()])
            tokens += self._whole.encode_ordinary(text[run.start():end])
            start = end
        return tokens + self._encode_parts(text[start:])

    def _encode_parts(self, text: str) -> list[int]:
        tokens, start = [], 0
        while cut := _SAFE.search(text, start + PART):
            tokens += self._split.encode_ordinary(text[start:cut.start()])
            start = cut.start()
        return tokens + self._split.encode_ordinary(text[start:])

    def decode(self, tokens: list[int]) -> bytes:
        """The tokens' bytes, which need not be whole characters."""
        return self._split.decode_bytes(tokens)


@functools.lru_cache(maxsize=4)
def _codec(ranks: bytes, pattern: str) -> Codec:
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}, pattern)


def _replaced(df: DataFrame, column: str, into: str, ranks_file: str | None, pattern: str,
              convert: Callable[[Codec, object], bytes]) -> DataFrame:
    """``df`` with ``convert`` of ``column`` as binary column ``into``, in place of ``column``."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in df.columns if c not in (column, into)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)

        def batch_of(rows: pa.RecordBatch, values: list[bytes | None]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(values, pa.binary())],
                                              [*others, into])

        for batch in batches:
            first, values, size = 0, [], 0
            for row, value in enumerate(batch.column(column)):
                values.append(None if (given := value.as_py()) is None else convert(codec, given))
                size += len(values[-1] or b"")
                if size > BATCH_BYTES:
                    yield batch_of(batch.slice(first, row + 1 - first), values)
                    first, values, size = row + 1, [], 0
            yield batch_of(batch.slice(first), values)

    source = df.select(*(f"`{c}`" for c in others), f"`{column}`")
    return source.mapInArrow(run, schema_with(df.select(*(f"`{c}`" for c in others)), **{into: BinaryType()}))


def encode_texts(docs: DataFrame, ranks_file: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the packed ids of the whole ``text`` as ``tokens``, in place of ``text``.

    ``ranks_file`` is read where the job is started; by default it is ``RANKS`` in the folder
    that TOKENIZER_DIR names.  Strings of special tokens are plain text.  A null text has null
    tokens, an empty one has none.  Other columns and repeated rows stay; a column ``tokens``
    is replaced.  An empty table gives an empty result.
    """
    return _replaced(docs, "text", "tokens", ranks_file, pattern,
                     lambda codec, text: np.array(codec.encode(text), "<u4").tobytes())


def decode_tokens(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``encoded`` with the bytes of its packed ``tokens`` as ``decoded``, in place of ``tokens``.

    The bytes are not read as characters: tokens cut from a longer text may begin or end within
    one.  Nulls stay null; an id that is not in the vocabulary is an error.  Other columns stay;
    a column ``decoded`` is replaced.
    """
    return _replaced(encoded, "tokens", "decoded", ranks_file, PATTERN,
                     lambda codec, tokens: codec.decode(np.frombuffer(tokens, "<u4").tolist()))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: tokens, and the SHA-256 of their ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encode_texts(docs).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return decode_tokens(encoded).select("doc_id", "n_tokens", "ids_sha256",
                                         F.sha2("decoded", 256).alias("decoded_sha256"))
