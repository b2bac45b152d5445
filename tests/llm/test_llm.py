"""Corpus operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostlens.llm import (components, decontamination, language, line_dedup, mixing, near_dedup, pii,
                          top_k, toxicity, url_filter, warc)
from hostlens.llm.lexicon import Lexicon

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int) -> str:
    """Invented words."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and a repeated id."""
    rng = random.Random(5)
    long = words(rng, 30_000)
    texts = [None, "", "   \n\t ", "one", "Eine Zeile\nEine Zeile", long, long + " end", words(rng, 40)]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 2 else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (7, "another text with the same id", "en", "s", 5)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(1)
    texts = [words(rng, 60) for _ in range(12)]
    for base in texts[:6]:
        for _ in range(50):  # one group of several blocks, with similarities around the threshold
            changed = base.split()
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(len(changed))] = words(rng, 1)
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    smallest = list(range(len(texts)))
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in range(len(texts))}
    odd = near_dedup.near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    assert {r["component_id"] for r in odd if r["doc_id"] in (5, 6)} == {5}
    assert [r["n_shingles"] for r in odd if r["doc_id"] in (0, 1, 2)] == [0, 0, 0]
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_texts_that_share_a_long_passage_are_not_paired_up(spark, monkeypatch):
    rng = random.Random(3)
    passage = words(rng, 70)
    texts = [f"{passage} {words(rng, 50)}" for _ in range(600)]
    texts += [f"{text} {words(rng, 3)}" for text in texts[:40]]
    compared = []

    def staged(df, label):
        out = near_dedup_staged(df, label)
        if label == "near-rare-members":
            compared.append(out.count())
        return out

    near_dedup_staged = near_dedup.staged
    monkeypatch.setattr(near_dedup, "staged", staged)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: i - 600 if i >= 600 else i for i in range(640)}
    assert compared and max(compared) <= 80  # only the copies meet again


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = components.connected_components(chain).collect()
    assert len(rows) == 201 and {r["component"] for r in rows} == {0}


def test_line_dedup(spark, odd_docs, no_docs):
    menu, rare = "Home | News | Contact us", "This long line is in two documents"
    texts = {1: f"a\n {menu.upper()} \nb", 2: f"{menu}\n{menu}", 3: f"{menu}\t\n{rare}", 4: f"short\n{rare}",
             5: "short", 6: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["_n_lines"], r["_n_dropped"])
           for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb", 3, 1), 2: ("", 2, 2), 3: (texts[3], 2, 0), 4: (texts[4], 2, 0),
                   5: ("short", 1, 0), 6: ("short", 1, 0)}
    odd = line_dedup.drop_repeated_lines(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("text is null").isEmpty()
    assert line_dedup.drop_repeated_lines(no_docs).isEmpty()


def test_mixing_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_copies(docs).collect()
    names = {i: s for i, _, s in rows}
    size, taken, target = {}, {}, {}
    for r in got:
        s = names[r["doc_id"]]
        size[s], taken[s] = size.get(s, 0) + r["size"], taken.get(s, 0) + r["size"] * r["copies"]
        target[s] = r["target"]
        assert 0 <= r["copies"] <= 3
    share = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2], strict=True))
    want, free = {}, set(share)
    while free:  # share out by weight, again and again, until no source exceeds its bound
        rest = sum(size.values()) - sum(want.values())
        level = rest / sum(share[s] for s in free)
        full = {s for s in free if level * share[s] > 3 * size[s]}
        want |= {s: 3 * size[s] if full else level * share[s] for s in full or free}
        free = free - full if full else set()
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 2 for s in share)
    assert sorted(mixing.mix_copies(docs).collect()) == sorted(got)
    assert mixing.mix_copies(odd_docs).count() == odd_docs.count()
    assert mixing.mix_copies(no_docs).isEmpty()


def test_overlaps_survive_replaced_words(spark, odd_docs, no_docs):
    rng = random.Random(3)
    items = [words(rng, 30) for _ in range(20)]
    rows = []
    for i, item in enumerate(items):
        changed = item.split()
        for at in (7, 15, 22):
            changed[at] = "Replaced"
        rows += [(i, f"{words(rng, 50)} {' '.join(changed).upper()}, {words(rng, 9)}"), (100 + i, words(rng, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "of the")], "item_id long, text string")
    got = decontamination.benchmark_overlaps(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"], r["equal_words"]) for r in got) == [(i, i, 27) for i in range(20)]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, tests).collect()} == set(range(100, 120))
    assert decontamination.benchmark_overlaps(odd_docs, tests).isEmpty()
    assert decontamination.benchmark_overlaps(no_docs, tests).isEmpty()
    assert decontamination.benchmark_overlaps(docs, tests.limit(0)).isEmpty()


@pytest.mark.parametrize("length,changed", [(9, 1), (10, 2), (15, 3)])
def test_overlaps_survive_changed_words_at_any_place(spark, length, changed):
    rng = random.Random(length)
    item = words(rng, length).split()
    places = list(itertools.combinations(range(length), changed))
    texts = [" ".join("changed" if i in at else w for i, w in enumerate(item)) for at in places]
    docs = spark.createDataFrame([(i, f"{words(rng, 5)} {t} {words(rng, 5)}") for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert decontamination.benchmark_overlaps(docs, tests).count() == len(places)


def test_overlaps_of_short_items_and_scripts_without_blanks(spark):
    items = ["Four words are enough", "地球绕着太阳转一圈需要多长时间", "人工智能", "in the end"]
    texts = [f"before {items[0].lower()}, after", f"问题：{items[1]}？", f"关于{items[2]}的文章", "this is in the end clean", None, "太阳"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.benchmark_overlaps(docs, tests).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 1)]


def test_top_k_equals_full_scoring(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(-3, 4, (400, 6))  # small numbers give many ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_k.top_k(vectors, vectors.where("vec_id % 40 = 0"), 5).collect()))
    want = []
    for q in range(0, 400, 40):
        best = sorted((-int(v @ values[q]), i) for i, v in enumerate(values) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    raw = spark.createDataFrame([(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 0.0])],
                                "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k.whole_vectors(raw).collect()] == [(1, [128, -1])]
    assert top_k.top_k(vectors.limit(0), vectors.limit(0), 5).isEmpty()


def test_language_on_held_out_texts(spark, odd_docs):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}  # invented languages with shared letters

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))

    train = spark.createDataFrame([(text(x), x) for x in letters for _ in range(60)], "text string, lang string")
    model = language.train_languages(train)
    assert all(model.predict(text(x))[0] == x for x in letters for _ in range(30))
    got = language.predict_languages(odd_docs.select("doc_id", "text"), model).collect()
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {0, 1, 2}
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language.train_languages(train.limit(0)).predict("any") == ("und", 0.0)


def test_language_knows_rare_words_and_long_runs(spark, monkeypatch):
    monkeypatch.setattr(language, "FREQUENT", 10)  # nearly all words go through the tables
    rng = random.Random(10)
    texts = {x: "".join(rng.choices("abcdefgh", k=300)) for x in ("aa", "bb")}  # no spaces, as in some scripts
    rows = [(text, x) for x, text in texts.items()] + [(words(rng, 200), x) for x in ("aa", "bb") for _ in range(20)]
    model = language.train_languages(spark.createDataFrame(rows, "text string, lang string"))
    parts = {r["key"] for r in model.parts.collect()}
    assert all(text[i:i + 5] in parts for text in texts.values() for i in range(295))
    asked = [text for text, _ in rows[:12]] + [texts["aa"][100:200], words(rng, 50), "", None]
    got = language.predict_languages(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    assert {r["doc_id"]: (r["lang_pred"], pytest.approx(r["score"])) for r in got.collect()} == \
        {i: model.predict(text) for i, text in enumerate(asked)}
    assert [model.predict(text)[0] for text in texts.values()] == ["aa", "bb"]


def test_toxicity_on_held_out_texts(spark, odd_docs):
    rng = random.Random(7)

    def text(toxic: bool) -> str:  # "blorgath" is an invented insult
        parts = words(rng, 40).split()
        if toxic:
            parts[10] = rng.choice(["blorgath", "blorgaths", "Blorgath!"])
        return " ".join(parts)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert all(model.score(text(True)) >= 0.7 and model.score(text(False)) < 0.7 for _ in range(50))
    assert model.score(words(rng, 20) + " blorgqth") > model.score(words(rng, 20))
    for misspelt in ("blrgath", "blargath", "vlorgath", "bluorgath"):  # wrong within the first four letters
        assert model.score(words(rng, 20) + " " + misspelt) > model.score(words(rng, 20))
    kept = toxicity.drop_toxic(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_lexicon_finds_terms_within_one_edit():
    lexicon = Lexicon({"villain": 3.0, "^scound": 2.0, "bad": 1.0})
    found = {w: (hit := lexicon.look_up(w)) and hit[1:] for w in
             ["villain", "vilain", "vxllain", "villainn", "villein", "villains", "vlian", "scoundrel", "bad", "bid", ""]}
    assert found == {"villain": ("villain", 0), "vilain": ("villain", 1), "vxllain": ("villain", 1),
                     "villainn": ("villain", 1), "villein": ("villain", 1), "villains": ("villain", 1), "vlian": None,
                     "scoundrel": ("^scound", 0), "bad": ("bad", 0), "bid": None, "": None}


def test_personal_data_patterns(spark, odd_docs, no_docs):
    # invented addresses and numbers; the card number is a well-known test number
    text = "é a@b.example, 10.0.0.1 and 10.0.0.256; 4111 1111 1111 1111, +1 (555) 555-0100 or a@b.c@d.e.f"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: [text[s["start"]:s["end"]] for s in r["base"]] for r in pii.personal_data(docs).collect()}
    assert got == {1: ["a@b.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 555-0100", "a@b.c"], 2: []}
    assert pii.personal_data(odd_docs).count() == odd_docs.count()
    assert pii.personal_data(no_docs).isEmpty()


def test_personal_data_finds_national_phone_numbers(spark):
    rng = random.Random(8)

    def digits(n: int) -> str:
        return "".join(rng.choices("123456789", k=n))

    # all numbers are made up for the test
    shapes = [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}.{digits(3)}.{digits(4)}"]
    rows = [f"{words(rng, 5)} {rng.choice(['call', 'phone', 'tel'])} +1 {rng.choice(shapes)()} {words(rng, 5)} "
            f"{digits(4)} {words(rng, 3)} version {digits(1)}.{digits(2)} {words(rng, 3)} {digits(4)}-{digits(2)}-{digits(2)} a"
            for _ in range(300)]
    national = [shapes[i % 2]() for i in range(120)]
    rows += [f"{words(rng, 5)} call {number} {words(rng, 5)}" for number in national]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in pii.personal_data(docs).collect()}
    assert [got[300 + i] for i in range(len(national))] == [[number] for number in national]
    assert all(len(got[i]) == 1 for i in range(300))


def test_personal_data_thresholds_count_every_example(spark):
    rng = random.Random(3)
    # all addresses and numbers are made up; one in twenty tokens of this form is no address
    rows = []
    for i in range(1000):
        tokens = ["abc@defg.hi", "abc@defg.hi", *(f"{rng.randrange(10, 99)}-{rng.randrange(10, 99)}" for _ in range(60))]
        rows.append(" a ".join(["a", *tokens, *(["ab.cd@efghi"] if i % 10 == 0 else []), "a"]))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = pii.personal_data(docs).select(F.sum(F.size("base")), F.sum(F.size("spans"))).first()
    assert tuple(got) == (2000, 2000)


def test_url_rules_and_models(spark):
    urls = {1: "http://X.Example.ORG/es/1", 2: "https://a.org/?q", 3: "http://borg/", 4: None, 5: "no scheme",
            6: "http://org", 7: "http://a.com/de/#x", 8: "http://example.org/en/12"}
    rows = [*urls.items(), *((100 + i, f"http://good{i}.org/") for i in range(60)),
            *((200 + i, f"http://bad{i}.com/de/") for i in range(60)), (300, "http://bad999.net/de/"), (301, "http://good999.net/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i]["rule"] for i in urls] == ["example.org/es/", "org/", None, None, None, None, "com/de/", "example.org/en/1"]
    assert (got[1]["host"], got[1]["path"], got[2]["path"], got[5]["host"]) == ("x.example.org", "/es/1", "/", "")
    assert (got[300]["verdict"], got[301]["verdict"]) == ("block", "allow")
    assert url_filter.judge_urls(pages.limit(0)).isEmpty()


def test_url_scores_equal_exact_counts(spark):
    rng = random.Random(9)
    urls = [f"http://{words(rng, 2).replace(' ', '-')}.{rng.choice(['org', 'com', 'net'])}/{rng.choice(['de', 'fr', 'x'])}/"
            f"{rng.randrange(10 ** 9)}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    counts = {"allow": Counter(), "block": Counter()}

    def steps(url: str):
        data = b"\x02" * 5 + url.encode() + b"\x03"
        return [[(data[i - n:i], data[i]) for n in range(6)] for i in range(5, len(data))]

    for i, url in enumerate(urls):
        if got[i]["rule"]:
            for context, byte in itertools.chain(*steps(url)):
                counts[got[i]["verdict"]].update([context, (context, byte)])

    def likelihood(seen: Counter, orders: list) -> float:
        p = 1 / 257
        for context, byte in orders:
            p = (seen[context, byte] + 2 * p) / (seen[context] + 2)
        return math.log(p)

    for i, url in enumerate(urls):
        gains = [likelihood(counts["allow"], x) - likelihood(counts["block"], x) for x in steps(url)]
        assert got[i]["score"] == pytest.approx(sum(gains) / len(gains), abs=1e-6)


def test_warc_round_trip(spark, tmp_path):
    warc.register_warc(spark)
    big = "x" * 2000
    rows = [(1, "http://a/\r\nb", big), (2, None, big), (3, "http://c/", None), (4, "http://d/", "é"), (5, "http://e/", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.archive_records(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    got = {r["record_id"]: r for r in read.collect()}
    assert [bytes(got[f"urn:page:{i}"]["payload"] or b"").decode() for i in range(1, 6)] == ["", big, "", "é", "é"]
    assert (got["urn:page:1"]["refers_to"], got["urn:page:1"]["payload_length"]) == ("urn:page:2", 2000)
    assert got["urn:page:2"]["payload_digest"] == "sha1:" + hashlib.sha1(big.encode()).hexdigest()
    picked = read.where("record_type = 'response' and target_uri like 'http://d%'").select("record_id")
    assert [r[0] for r in picked.collect()] == ["urn:page:4"]


def test_warc_skips_rejected_content():
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <u:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    data = gzip.compress(record % b"warcinfo") + gzip.compress(record % b"resource")
    stream = gzip.GzipFile(fileobj=__import__("io").BytesIO(data))
    rows = list(warc.read_records(stream, [lambda row: row["record_type"] == "resource"], True))
    assert [(r["record_type"], r["payload"]) for r in rows] == [("resource", b"hello")]
    assert re.fullmatch("u:1", rows[0]["record_id"])


def test_warc_reads_plain_archives(spark, tmp_path):
    warc.register_warc(spark)
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <u:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record % b"warcinfo" + record % b"resource")
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record % b"warcinfo") + gzip.compress(record % b"resource"))
    wanted = spark.read.format("warc").load(str(tmp_path)).where("record_type = 'resource'")
    assert [bytes(r["payload"]) for r in wanted.collect()] == [b"hello"] * 2
    assert len(spark.read.format("warc").load(str(tmp_path)).collect()) == 4


def test_warc_does_not_inflate_rejected_payloads():
    noise = random.Random(4).randbytes(100_000)
    rows = [{"record_id": f"u:{i}", "record_type": kind, "payload": noise} for i, kind in enumerate(["resource", "response"])]
    first, second = (warc._member(warc.record_bytes(r, "2024-01-01T00:00:00Z")) for r in rows)
    # deliberately damaged content: inflating it would fail
    damaged = first[:50_000] + bytes(20_000) + first[70_000:]
    wanted = [lambda row: row["record_type"] == "response"]
    got = list(warc.compressed_records(io.BytesIO(damaged + second), wanted, True))
    assert [(r["record_id"], r["payload"]) for r in got] == [("u:1", noise)]
    with pytest.raises(Exception):
        list(warc.compressed_records(io.BytesIO(damaged + second), [], True))
    assert [r["payload_length"] for r in warc.compressed_records(io.BytesIO(damaged + second), [], False)] == [100_000] * 2
    assert gzip.decompress(second).endswith(noise + b"\r\n\r\n")


def test_words_need_a_letter_and_stay_short():
    every = "".join(map(chr, range(0x300))) + "„Straße“ – 5 € x²"
    assert language.words_of(every) == language.words_of(every + "。")
    assert language.words_of("́̂ 12 !") == [] == language.words_of(None)
    assert language.words_of("Café x") == ["café", "x"]
    assert [len(w) for w in language.words_of("a" * 2500)] == [1000, 1000, 500]
