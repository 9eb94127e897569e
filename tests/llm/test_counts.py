"""Length buckets, filter overlaps and phrases against brute-force versions."""

import os
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from ridewise.llm import filter_audit, length_buckets, phrases

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_length_buckets_hold_every_token(spark, docs, rows, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(PATH)
    found = defaultdict(list)
    got = length_buckets.bucket_documents(docs, PATH, capacity=256).collect()
    for r in got:
        assert r["length"] == len(r["ids"]) // 4 and r["length"] in {1 << k for k in range(9)}
        found[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"], r["ids"]))
    assert len({r["sequence_id"] for r in got}) == len(got)
    for doc_id, text, *_ in rows:
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(found[doc_id])
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == want, text
        assert [p[0] for p in pieces] == np.cumsum([0, *(p[1] for p in pieces[:-1])]).tolist()
        assert {p[2] for p in pieces} == {len(want)}
        assert len(pieces) == len(want) // 256 + (len(want) % 256).bit_count()
    assert length_buckets.bucket_documents(nothing, PATH).count() == 0
    with pytest.raises(ValueError):
        length_buckets.bucket_documents(docs, PATH, capacity=1000)


def test_long_runs_of_one_character():
    encoder = length_buckets.TokenIds(PATH)
    for text in ("a" * 50_000, " " * 50_000 + "x", "!" * 50_000, "é" * 20_000):
        assert encoder.ids(text) == encoder.library.encode(text, add_special_tokens=False).ids


def filter_cases():
    """Made-up documents that fail the five filters in many combinations, with repeats and gaps."""
    long_text = " ".join(f"w{i}" for i in range(220))
    texts = [long_text, long_text, "same " * 250, "THE END", "a | b", None, "", long_text.upper(), long_text + " $5", "same " * 250]
    rows = [(i, t, ["en", "de", None, ""][i % 4], 1) for i, t in enumerate(texts * 3)]
    rows += [(5, None, "en", 1), (None, long_text, "en", 1)]
    labels = [(0, 1, 0), (1, 0, 1), (4, 1, 1), (4, 0, 0), (8, None, 1), (13, 1, None), (99, 1, 1)]
    return rows, labels


def failed(rows):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": doc_id is not None and first[text] < doc_id,
        }
        yield doc_id, lang or "", {name for name, yes in fails.items() if yes}


def test_filter_audit(spark):
    rows, labels = filter_cases()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.mark_failures(docs, marks), "ABCDE")
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    want, removed_by = {}, Counter()
    for part in {lang or "" for _, _, lang, _ in rows}:
        members = [(d, f) for d, p, f in failed(rows) if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                want[part, order, step] = (
                    len(left), len(gone), sum(name in f for _, f in members) - len(gone), sum(f == {name} for _, f in members),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone),
                )
                removed_by[part, name] += len(gone)
    rows = got.collect()
    assert len(rows) == len(want) == 3 * 600
    for r in rows:
        assert tuple(r[3:9]) == want[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]]
    assert filter_audit.audit_filters(filter_audit.mark_failures(docs.limit(0), marks), "ABCDE").count() == 0


def brute_phrases(rows, min_count, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and a >= f[p[i:j]]:
                        inside.add(p[i:j])
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min(
                    (1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("capacity", [500_000, 40])
def test_phrases(spark, rows, monkeypatch, capacity):
    if capacity < 100:  # tries burst and are written out many times
        held = phrases.phrase_runs
        monkeypatch.setattr(phrases, "phrase_runs", lambda *a: held(*a, capacity=capacity, burst=3))
        monkeypatch.setattr(phrases, "MOST_WORDS", 50)
        monkeypatch.setattr(phrases, "CHUNK", 500)
    made = [(text, lang) for _, text, lang, *_ in rows]
    made += [("New York, is A big City. new york is a big city!\tNew  York", "en")] * 9 + [("x\x00y Ünd ünd\x0bx\x00y Ünd", None)] * 5
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in made], "text string, lang string, n int").repartition(3)
    for min_count, top in ((2, 2000), (5, 7)):
        got = [tuple(r) for r in phrases.mine_phrases(docs, min_count=min_count, top=top).collect()]
        want = list(brute_phrases(made, min_count, 5, top))
        assert len(want) > 5 and sorted(got) == sorted(want)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    a, n = 3 * 10**9, 4 * 10**12
    counts = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, a + 7), ("en", "y", 1, a + 11)], "lang string, phrase string, words int, f long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    row = phrases.weakest_cuts(counts.where("words > 1"), counts, totals).first()
    assert row["score"] == 1000 * a * n // ((a + 7) * (a + 11))


def test_counted_phrases_do_not_grow_with_the_partitions(spark, monkeypatch):
    text = " ".join(f"a{i} b{i}." for i in range(50))
    docs = spark.createDataFrame([(text, "en")] * 40, "text string, lang string").repartition(40)
    store, tables = phrases.stored, {}

    def watched(df, name):
        tables[name] = store(df, name)
        return tables[name]

    monkeypatch.setattr(phrases, "stored", watched)
    assert phrases.mine_phrases(docs, min_count=40).count() == 50
    found = tables["phrases"].count()
    assert found == 151 and tables["phrase-runs"].count() <= spark.sparkContext.defaultParallelism * found


def test_screening_sends_half_codes(spark, monkeypatch):
    texts = [(f"a{i} b{i}. c{i}", lang) for i in range(200) for lang in ("en", None) for _ in range(3)] + [(None, "en"), ("", None)]
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    store, screened = phrases.stored, []

    def watched(df, name):
        if name == "phrase-codes":
            screened.append(dict(df.dtypes)["code"])
        return store(df, name)

    monkeypatch.setattr(phrases, "stored", watched)
    found = {(r["lang"], r["phrase"], r["a"]) for r in phrases.mine_phrases(docs, min_count=3).collect()}
    assert found == {(lang, f"a{i} b{i}", 3) for i in range(200) for lang in ("en", "und")}
    assert set(screened) == {"int"}


def test_texts_of_a_large_batch_are_not_all_held_at_once():
    languages = [f"l{i % 40}" for i in range(2000)]
    batch = pa.record_batch({"lang": pa.array(languages), "text": pa.array([f"{i:019998} y" for i in range(2000)])})
    tracemalloc.start()
    try:
        words = Counter()
        for lang, chunk in phrases._chunks(iter([batch])):
            words[lang] += len(chunk) - chunk.count(phrases.BREAK)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == {lang: 100 for lang in languages}
    assert peak < batch.nbytes / 4
