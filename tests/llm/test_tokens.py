"""Token operators and lexical search against plain versions, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from hostlens.llm import alignment, byte_bpe, lexical_search

ODD = [None, "", " ", "a ", "  a  b  ", "it's 12345 o'clock\n\n\tnow", "<|endoftext|> <s> <0x41>", "日本語 テキスト 日本語",
       "é à naïve", "a" * 300 + " 12 12", "x\x00y\x1c\x85 z", "👍🏽 ok 👍🏽", "a\r\n b"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one row twice, a null id, and columns named like results."""
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], (None, "a b", 1, "x")], "doc_id long, text string, n_a int, tokens string")


def test_tokens_equal_those_of_whole_texts(spark, odd_docs):
    plain = byte_bpe._codec(open(folder(byte_bpe.RANKS), "rb").read(), byte_bpe.PATTERN)._split
    encoded = byte_bpe.encode_texts(odd_docs)
    assert encoded.columns == ["doc_id", "n_a", "tokens"]
    rows = encoded.collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        text = "a b" if r["doc_id"] is None else ODD[r["doc_id"]]
        expected = None if text is None else plain.encode_ordinary(text)
        assert (None if r["tokens"] is None else np.frombuffer(r["tokens"], "<u4").tolist()) == expected
    decoded = {r["doc_id"]: r["decoded"] for r in byte_bpe.decode_tokens(encoded).collect()}
    assert all(decoded[i] == (None if t is None else t.encode()) for i, t in enumerate(ODD))
    assert byte_bpe.encode_texts(odd_docs.limit(0)).count() == 0


def test_long_texts_are_cut_at_safe_places(monkeypatch):
    codec = byte_bpe._codec(open(folder(byte_bpe.RANKS), "rb").read(), byte_bpe.PATTERN)
    runs = " " * 1_500_000  # more than the pattern's search can take
    assert codec.encode(f"a{runs}b") == [*codec.encode("a"), *codec._whole.encode_ordinary(runs[:-1]), *codec.encode(" b")]
    assert codec.encode(runs) == codec._whole.encode_ordinary(runs)
    monkeypatch.setattr(byte_bpe, "PART", 3)
    monkeypatch.setattr(byte_bpe, "_LONG_BLANKS", re.compile(byte_bpe._LONG_BLANKS.pattern.replace("65536", "3")))
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab's1!é語 \n\t\x85 ", k=rng.randint(0, 24)))
        assert codec.encode(text) == codec._split.encode_ordinary(text), text


def aligned(text: str | None, a: tokenizers.Tokenizer, b: sentencepiece.SentencePieceProcessor) -> tuple:
    """Groups and links of one text, token by token."""
    if not text:
        return 0, 0, 0, "", {}
    letters = alignment._byte_letters()
    left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (left, right)):
        return 0, 0, 0, "", {}
    ends = [np.cumsum([len(x) for _, x in side]) for side in (left, right)]
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(ends[0].tolist()) & set(ends[1].tolist())):
        k, m = int(np.searchsorted(ends[0], end)) + 1, int(np.searchsorted(ends[1], end)) + 1
        ids = [x for x, _ in left[i:k]], [x for x, _ in right[j:m]]
        groups.append("|".join(",".join(map(str, side)) for side in ids))
        links.update((x, y) for x in ids[0] for y in ids[1])
        i, j = k, m
    return len(left), len(right), len(groups), ";".join(groups), dict(links)


def test_alignment_equals_a_walk_over_tokens(spark, odd_docs):
    a = tokenizers.Tokenizer.from_file(folder(alignment.BYTE_TOKENS))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=folder(alignment.PIECES))
    rng = random.Random(4)
    texts = ["▁x in a text", "ﬁ ｆ", *("".join(rng.choices("abcdeé語▁ \n", weights=[9] * 6 + [3, .1, 9, 1], k=80)) for _ in range(60))]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t, 1, "x") for i, t in enumerate(texts)], odd_docs.schema))
    found = alignment.align_tokens(docs)
    assert found.columns == ["doc_id", "tokens", "n_a", "n_b", "n_groups", "groups", "links"]
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = "a b" if r["doc_id"] is None else ODD[r["doc_id"]] if r["doc_id"] < 100 else texts[r["doc_id"] - 100]
        links = {(x["a"], x["b"]): x["n"] for x in r["links"]}
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"], links) == aligned(text, a, b), text
    counts = Counter(pair for r in rows for pair in {(x["a"], x["b"]) for x in r["links"]})
    got = alignment.link_counts(found).collect()
    assert {(r["a"], r["b"]): r["n"] for r in got} == counts
    assert all(r["best"] == (r["n"] == max(n for (x, _), n in counts.items() if x == r["a"])) for r in got)
    assert alignment.align_tokens(docs.limit(0)).count() == 0


def test_byte_tokens_equal_those_of_their_library():
    a = tokenizers.Tokenizer.from_file(folder(alignment.BYTE_TOKENS))
    a.encode_special_tokens = True
    own = alignment._ByteTokens(open(folder(alignment.BYTE_TOKENS), "rb").read())
    for start in range(0, 0x30000, 64):  # signs of all kinds beside letters, digits, blanks and each other
        text = "".join(f"a{chr(c)}1{chr(c)}  {chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert own.encode(text) == a.encode(text, add_special_tokens=False).ids


def ranked(docs: list, items: list, k: int) -> list[tuple]:
    """Every document scored for every item."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = [(i, Counter(term.findall((t or "").translate(upper)))) for i, t in docs]
    n, words = sum(1 for _, t in texts if t), sum(t.total() for _, t in texts)
    held = Counter(w for _, t in texts for w in t)
    out = []
    for item, text in items:
        query = Counter(term.findall((text or "").translate(upper)))
        scores = []
        for i, t in texts:
            length = 75 + 25 * t.total() * n // words
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1)))
                                * (10 ** 9 * t[w] // (1000 * t[w] + 12 * length)) for w, times in query.items() if w in t), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)  # several blocks of queries
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeÉé", k=rng.randint(1, 5))) for _ in range(400)]
    common = [1 / (i + 1) for i in range(400)]
    docs = [(i, ". ".join(rng.choices(words, common, k=rng.choice([1, 5, 40, 300])))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "?!"), (703, "Only ONE only"), (704, "rare " * 5000), *((800 + i, docs[3][1]) for i in range(30))]
    items = [(i, " ".join(rng.choices(words, common, k=rng.choice([1, 8, 50])))) for i in range(40)]
    items += [(90, None), (91, ""), (92, "one"), (93, "nowhere"), (94, "Rare rare one"), (95, docs[3][1])]
    got = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame([*items, items[0]], "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 7)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (1, "a c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    found = lexical_search.rank_documents(docs, items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"] or 0) for r in found) == [(0, 1, 1), (1, 1, 0), (1, 2, 1), (1, 3, 1)]
