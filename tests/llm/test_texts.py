"""Token counts, packing, shards, mixing, quality, languages and personal data."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.llm import language_id, mixing, packing, quality, sharding, surrogates, token_counts
from tests.llm.conftest import made_up_text

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_token_counts_equal_the_library(docs, rows, nothing):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = library("byte_bpe_50k.json")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.count_tokens(docs, path).collect()}
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert got[doc_id] == (len((text or "").encode()), n, n > 1024), text
    assert token_counts.count_tokens(nothing, path).count() == 0


def test_packing_places_every_token(docs, rows, nothing):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = library("word_bpe_49k.json")
    got = packing.pack_documents(docs, path, capacity=256).collect()
    pieces = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in got}
    want = {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at : at + 256], "<u4")
            want[doc_id, piece] = (at, part.size, zlib.crc32(part.tobytes()))
    assert pieces == want and len(got) == len(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(w[1] for w in want.values()) // 256) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_swaps_empty_bins():
    bins = packing.swap_search(Counter({(6, 3): 1, (5, 2): 1, (4,): 1}), 10)
    assert sum(bins.values()) == 2
    assert sorted(x for b, n in bins.items() for x in b * n) == [2, 3, 4, 5, 6]
    lengths = {7: 5, 6: 4, 4: 9, 3: 5, 1: 2}
    packed = packing.swap_search(packing.best_fit(lengths, 10), 10)
    assert sum((Counter(b * n) for b, n in packed.items()), Counter()) == lengths
    assert all(sum(b) <= 10 for b in packed)


def test_shards(docs, rows, spark, scratch):
    got = sharding.shard_documents(docs, shards=4).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {
        r[0]: (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows
    }
    places = defaultdict(list)
    shard_of_text = defaultdict(set)
    for r in got:
        places[r["shard"]].append(r["slot"])
        shard_of_text[r["text_crc32"]].add(r["shard"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert all(len(s) == 1 for s in shard_of_text.values())


def test_rebalancing_moves_few_slots(spark, scratch):
    sizes = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 37 + 10).alias("bytes"))
    first = sharding.assign_slots(sizes, 4)
    sharding.save_slot_map(first, scratch + "/map")
    before = sharding.read_slot_map(spark, scratch + "/map")
    sharding.save_slot_map(sharding.assign_slots(sizes, 5, before), scratch + "/map")
    old = {r["virtual_slot"]: r["shard"] for r in sharding.read_slot_map(spark, scratch + "/map", 1).collect()}
    new = {r["virtual_slot"]: r["shard"] for r in sharding.read_slot_map(spark, scratch + "/map").collect()}
    size = {r["virtual_slot"]: r["bytes"] for r in sizes.collect()}
    loads = Counter()
    for slot, shard in new.items():
        loads[shard] += size[slot]
    assert max(loads.values()) - min(loads.values()) < 60
    moved = [s for s in old if old[s] != new[s]]
    assert len(moved) < 150 and sum(new[s] == 4 for s in moved) > 0.7 * len(moved)


def test_raking_meets_the_margins(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 40), ("b", "y", 5)], "source string, lang string, tokens long")
    target = lambda **shares: spark.createDataFrame(list(shares.items()), "value string, share double")
    raked = mixing.rake(cells, {"source": target(a=0.3, b=0.7), "lang": target(x=0.5, y=0.5)}, rounds=40).collect()
    sums = Counter()
    for r in raked:
        sums[r["source"]] += r["weight"]
        sums[r["lang"]] += r["weight"]
    assert sums == pytest.approx({"a": 0.3, "b": 0.7, "x": 0.5, "y": 0.5}, abs=1e-3)


def test_mixing_is_repeatable(docs, nothing):
    drawn = lambda: {r["doc_id"]: r["mixed"] for r in mixing.mix_documents(docs).collect()}
    first = drawn()
    assert first == drawn() and any(first.values()) and not first[108]
    assert mixing.mix_documents(nothing).count() == 0


def test_a_stray_document_leaves_the_mix_alone(spark):
    """Made-up documents of two languages, with and without one of a third."""
    rows = [(i, "word " * 99 + "end", "en" if i % 4 else "de", "web") for i in range(4000)]
    schema = "doc_id long, text string, lang string, source string"
    kept = []
    for stray in ([], [(-1, "ein ord", "no", "web")]):
        docs = spark.createDataFrame(rows + stray, schema)
        got = mixing.mix_documents(docs).where("mixed").collect()
        kept.append(sum(r["doc_id"] >= 0 for r in got))
        taken = Counter()
        for r in mixing.draw_documents(docs).collect():
            taken[r["lang"]] += len(r["text"].split(" "))
        weights = {r["lang"]: r["mix_weight"] for r in got}
        assert sum(taken.values()) == pytest.approx(400_000, rel=0.02)
        assert taken["de"] / sum(taken.values()) == pytest.approx(weights["de"], rel=0.05)
    assert min(kept) > 3800 and abs(kept[0] - kept[1]) < 20


def brute_repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            inside.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(inside)


def test_quality_counts(docs, rows, nothing):
    got = {r["doc_id"]: r for r in quality.score_quality(docs).collect()}
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == brute_repeated_words(text)
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    assert quality.score_quality(nothing).count() == 0


def test_rules_are_learned_from_agreement():
    """Five made-up rules, one of which votes at random, on documents of known quality."""
    rng = np.random.default_rng(1)
    good = rng.random(4000) < 0.8
    right = np.array([0.95, 0.9, 0.9, 0.85, 0.5])
    votes = np.where(rng.random((4000, 5)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.learn_rules(patterns, counts.astype(float))
    assert ((model.posterior(votes) > 0.5) == good).mean() > 0.95
    assert model.accuracies()[:4].min() > 0.8


def test_languages(docs, rows, nothing):
    got = {r["doc_id"]: r for r in language_id.identify_language(docs).collect()}
    known = [r for r in rows if r[0] < 60 and len(r[1]) > 60]
    assert np.mean([got[r[0]]["lang_pred"] == r[2] for r in known if got[r[0]]["held_out"]]) > 0.9
    for doc_id in (108, 109, 110, 111):  # null, empty, blank, no letter
        assert (got[doc_id]["lang_pred"], got[doc_id]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert language_id.identify_language(nothing).count() == 0


def test_unlabelled_documents_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = {r["doc_id"] for r in language_id.drop_unidentified(unlabelled).collect()}
    assert {r["doc_id"] for r in docs.collect()} - left == {108, 109, 110, 111}  # null, empty, blank, no letter


def test_copies_take_one_place_in_a_sample(spark):
    """Made-up texts, each of which is copied many times."""
    rows = [(f"text {i % 60}", "en") for i in range(6000)]
    sample = language_id.sample_texts(spark.createDataFrame(rows, "text string, lang string"))["en"]
    assert len(set(re.findall(r"text \d+", sample))) == len(re.findall("text", sample)) == 48


def test_automaton_reads_every_substring():
    codes = [2, 3, 2, 2, 3, 4, 2]
    moves = language_id.suffix_automaton(codes)

    def reads(word):
        state = 0
        for c in word:
            state = moves[state].get(c)
            if state is None:
                return False
        return True

    substrings = {tuple(codes[i:j]) for i in range(7) for j in range(i + 1, 8)}
    assert all(map(reads, substrings))
    assert not any(reads(w) for w in [(3, 3), (4, 3), (2, 2, 2)])


def test_surrogates(spark, nothing):
    """All names, numbers and addresses are made up for this test."""
    texts = [
        "Frau Keller wrote to ann.lee@mail.example.com from 10.20.30.40, then Herr Jonas Keller did.",
        "Call +1 (555) 010-9999 or pay 4111 1111 1111 1111; ann.lee@mail.example.com knows.",
        "Госпожа Иванова, 078-05-1120.", "nothing here 2.5 and 1.2.3", None, "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert [got[i]["n_replaced"] for i in range(6)] == [4, 3, 2, 0, 0, 0]
    assert got[3]["text"] == texts[3] and got[4]["text"] is None and got[5]["text"] == ""
    first, second = got[0]["text"], got[1]["text"]
    for real in ("Keller", "Jonas", "ann.lee", "10.20.30.40", "0109999", "4111"):
        assert real not in first + second
    frau, herr = re.search(r"Frau (\w+) wrote", first)[1], re.search(r"Herr (\w+) (\w+) did", first)
    assert frau == herr[2]  # one family, still
    mail = r"[\w.]+@[\w.]+\.com"
    assert re.search(mail, first)[0] == re.search(mail, second)[0]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} or pay \d{4} \d{4} \d{4} \d{4};", second)
    assert re.search(r"Госпожа [А-Яа-я]+, \d{3}-\d{2}-\d{4}\.", got[2]["text"])
    assert surrogates.replace_personal_data(nothing, "secret").count() == 0


def test_names_are_replaced_wherever_they_stand(spark):
    """All names are made up for this test."""
    texts = [
        "Mr. John Smith called. Smith paid, John's wife too; Smithson and smith did not.",
        "Dr. John Smith met Prof. Dr. Berg-Olsen and Mrs Smith's son. Berg-Olsen left.",
        "Smith is nobody here.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    first = re.fullmatch(r"Mr\. (\w+) (\w+) called\. (\w+) paid, (\w+)'s wife too; Smithson and smith did not\.", got[0]["text"])
    second = re.fullmatch(r"Dr\. (\w+) (\w+) met Prof\. Dr\. (\w+) and Mrs (\w+)'s son\. (\w+) left\.", got[1]["text"])
    john, smith, berg = first[1], first[2], second[3]
    assert len({john, smith, berg, "John", "Smith", "Berg-Olsen"}) == 6
    assert first.groups() == (john, smith, smith, john) and second.groups() == (john, smith, berg, smith, berg)
    assert [got[i]["n_replaced"] for i in range(3)] == [3, 4, 0] and got[2]["text"] == texts[2]


def test_surrogates_stay_distinct(spark):
    names = spark.range(20000).select(F.lit("family").alias("kind"), F.concat(F.lit("Q"), F.col("id").cast("string")).alias("value"))
    table = surrogates.surrogate_table(names, "secret")
    assert table.select("surrogate").distinct().count() == 20000


def test_spellings_share_a_surrogate(spark):
    """All names, numbers and addresses are made up for this test."""
    texts = [
        "Mr. SMITH and Mrs Smith wrote; SMITH signed, Smith paid.",
        "Call +1 (555) 010-9999 or +1-555-010-9999; Ann.Lee@mail.example.com is ann.lee@mail.example.com.",
        "Card 4111 1111 1111 1111 or 4111111111111111.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(rows, "secret").collect()}
    loud, quiet, signed, paid = re.fullmatch(r"Mr\. (\w+) and Mrs (\w+) wrote; (\w+) signed, (\w+) paid\.", got[0]).groups()
    assert loud == signed == quiet.upper() and quiet == paid != "Smith"
    a, b, c, d, e, first, second = re.fullmatch(
        r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or \+1-(\d{3})-(\d{3}-\d{4}); (\S+) is (\S+)\.", got[1]
    ).groups()
    assert (a, f"{b}-{c}") == (d, e) != ("555", "010-9999") and first == second != "ann.lee@mail.example.com"
    spaced, plain = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})\.", got[2]).groups()
    assert spaced.replace(" ", "") == plain != "4" + "1" * 15


def test_only_texts_with_personal_data_are_joined(spark, monkeypatch):
    """The address is made up for this test."""
    rows = [(1, "Ask ann.lee@mail.example.com."), (1, "Ask ann.lee@mail.example.com."), (1, "nothing here"), (2, None), (None, ""), (None, "x"), (None, "x")]
    store, tables = surrogates.stored, {}

    def watched(df, name):
        tables[name] = store(df, name)
        return tables[name]

    monkeypatch.setattr(surrogates, "stored", watched)
    got = [tuple(r) for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), "secret").collect()]
    assert tables["personal-texts"].count() == 2
    assert Counter(r for r in got if not r[2]) == Counter((*r, 0) for r in rows[2:])
    changed = [r for r in got if r[2]]
    assert len(changed) == 2 and changed[0] == changed[1] and changed[0][::2] == (1, 1) and "ann.lee" not in changed[0][1]


def test_all_patterns_at_once_find_what_they_find_in_turn(spark):
    """Random texts from parts of made-up addresses, numbers, keys and names."""
    rng = np.random.default_rng(6)
    parts = "a x7 é É Z _ . - + ( ) @ , Mr Dr. Ada O'Neil ann@b.cd 1.2.3.4 10 123 555-010-9999 (555) +49 078-05-1120 4111 DE12 AB3C".split()
    parts += [" ", " ", "0a" * 16, "sk-" + "b" * 20, "AKIA" + "C" * 16]
    texts = spark.createDataFrame([("".join(rng.choice(parts, 14)),) for _ in range(5000)], "text string")
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    in_turn = "|".join(f"(?:{p})" for p in surrogates.PATTERNS.values())
    both = texts.select(found(surrogates.ANY).alias("a"), found(in_turn).alias("b"))
    assert both.where("size(a) > 0").count() > 1000 and both.where("a <> b").isEmpty()


def test_very_long_names_and_addresses(spark):
    """Made-up texts that would exhaust a matcher that recurses."""
    texts = ["Mr. A" + "b" * 200_000 + " left.", "x@" + "a." * 100_000 + "com", "+1 " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert [got[i]["n_replaced"] for i in range(2)] == [1, 1] and got[0]["text"].endswith(" left.")


def test_word_ids_equal_the_library_on_marks_and_capitals():
    """Random made-up words of letters, capitals and combining marks."""
    encoder = packing.WordIds(os.path.join(FOLDER, "word_bpe_49k.json"))
    rng = np.random.default_rng(2)
    signs = list("aJTHWEzé\u030c\u0308\u0331\u030a'.,-1 \tÉΣσßİı\u1e9e")
    for _ in range(3000):
        text = "".join(rng.choice(signs, 12))
        assert encoder.ids(text) == encoder.encoded(text), ascii(text)


def test_a_slot_map_is_started_grown_and_shrunk(docs, spark, scratch):
    folder = f"{scratch}/slots"
    for version, shards in enumerate((5, 6, 4), 1):
        got = sharding.shard_documents(docs, shards=shards, map_folder=folder).collect()
        assert {r["map_version"] for r in got} == {version}
        assert {r["shard"] for r in got} == set(range(shards))


def test_mixing_leaves_columns_of_the_same_names_alone(docs):
    own = docs.withColumns({"weight": F.lit("mine"), "copies": F.lit("too")})
    row = mixing.mix_documents(own).first()
    assert (row["weight"], row["copies"]) == ("mine", "too")


def test_a_model_with_thousands_of_letters_stays_small():
    rng = random.Random(2)
    samples = {f"wide{i}": "".join(chr(0x4E00 + int(rng.paretovariate(0.4)) % 5000) for _ in range(6000)) for i in range(2)}
    samples |= {f"narrow{i}": made_up_text(rng, lang, 600) for i, lang in enumerate(["en", "de", "fr"])}
    model = language_id.LanguageModel.learn(samples)
    assert model.table.nbytes + model.start.nbytes < 3_000_000
    assert [lang for lang, _ in model.predict([text[50:300] for text in samples.values()])] == sorted(samples, key=list(samples).index)


def longest_match_phrases(text, sample):
    """Phrases of a plain parse: each the longest start of the rest that the sample has."""
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrase_counts_equal_a_plain_parse():
    rng = random.Random(4)
    samples = {lang: made_up_text(rng, lang, 200) for lang in ("de", "en", "fr")}
    model = language_id.LanguageModel.learn(samples)
    texts = [made_up_text(rng, lang, n) for lang in samples for n in (1, 5, 40)] + ["e", "zzz", "the zebra"]
    known = set("".join(samples.values()))
    for text in texts:
        text = "".join(c if c in known else " " for c in text)[: language_id.BLOCK]
        codes = model.codes[[ord(c) for c in text]]
        counts = model.phrases(codes, np.array([0]), np.array([len(text)]))[:, 0]
        assert counts.tolist() == [longest_match_phrases(text, samples[lang]) for lang in model.languages]


def test_frequent_words_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "FAN_IN", 2)
    rows = [(f"common word{i % 7} rare{i}",) for i in range(700)]
    docs = spark.createDataFrame([*rows, (None,), ("",)], "text string").repartition(9)
    found = token_counts.frequent_pre_tokens(F.col("text"), docs, entries=8)
    assert set(found) == {" common", *(f" word{i}" for i in range(7))}
    assert token_counts.frequent_pre_tokens(F.col("text"), docs.limit(0)) == []
