"""Find collocations: phrases whose words stand together more often than by chance.

Most phrases of a corpus are rare.  Texts are read once into hash codes of their words.
Sums of the phrases' codes, taken one length at a time, tell which can be frequent at
all.  Only those are then counted word by word:
each task counts in a trie with bounded memory and writes sorted runs, and Spark
deals ranges of phrases to tasks, which merge the runs.
"""

from __future__ import annotations

import string
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.common import stored

BREAK = b"."  # one of the characters that end a piece, so never part of a word
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(
    string.ascii_uppercase.encode() + PIECE_ENDS, string.ascii_lowercase.encode() + BREAK * len(PIECE_ENDS)
)
CHUNK = 1 << 20  # characters of text held at once
BLOCK = 1 << 18  # words whose codes are counted at once
ROW = 1024  # words in a stored row of codes, up to the next break
MOST_WORDS = 300_000  # that a task remembers, beyond those of the text in hand
RUN_ROWS = 50_000  # of a sorted run
SMALLEST_MAP, LARGEST_MAP = 15, 27  # bits in a position; the largest map takes 16 MB
WORD = 4  # bytes of a word's number in a phrase
TURN = 11  # bits by which a phrase's code is turned before the next word
SPREAD = 0x9E3779B1 << 32 | 1  # times a hash of 32 bits: a code of 64 whose low half is the hash
RUNS = pa.schema({"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()})


class Branch(dict):
    """A trie node: for each next word, a branch or the hash table of what follows."""

    def __missing__(self, word: bytes) -> dict:
        self[word] = table = {}
        return table


class PhraseTrie:
    """Counts of phrases in hash tables under a shallow trie.

    A phrase is the numbers of its words, ``WORD`` bytes each, which takes a third of the
    memory of a tuple.  The trie starts as one table.  A table that outgrows ``burst``
    entries becomes a branch with a table for each next word, so hot prefixes get deep and
    rare ones stay flat.  A phrase that ends at a branch goes on with the empty word.
    """

    def __init__(self, burst: int):
        self.burst, self.root, self.entries = burst, {}, 0

    def add(self, phrase: bytes, n: int) -> None:
        above, table, depth = None, self.root, 0
        while type(table) is Branch:
            above, table, depth = table, table[phrase[depth : depth + WORD]], depth + WORD
        rest = phrase[depth:]
        if rest in table:
            table[rest] += n
            return
        table[rest] = n
        self.entries += 1
        if len(table) > self.burst and len(rest) > WORD:
            branch = Branch()
            for held, count in table.items():
                branch[held[:WORD]][held[WORD:]] = count
            if above is None:
                self.root = branch
            else:
                above[phrase[depth - WORD : depth]] = branch

    def spill(self, keep: int = 0) -> Iterator[Iterator[tuple[bytes, int]]]:
        """Take out whole subtrees, the largest first, until at most ``keep`` entries are left."""
        if type(self.root) is not Branch:
            run, self.root, self.entries = self.root, {}, 0
            yield iter(run.items())
            return
        sizes = {word: _size(table) for word, table in self.root.items()}
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.entries <= keep:
                break
            self.entries -= sizes[word]
            yield _walk(self.root.pop(word), word)


def _size(table: dict) -> int:
    return sum(map(_size, table.values())) if type(table) is Branch else len(table)


def _walk(table: dict, path: bytes) -> Iterator[tuple[bytes, int]]:
    if type(table) is Branch:
        for word, below in table.items():
            yield from _walk(below, path + word)
    else:
        for rest, n in table.items():
            yield path + rest, n


class FrequentMap:
    """Which phrases may be frequent: a bit for each phrase's code.

    Phrases that share a bit with a frequent one pass too, and are dropped once they
    have been counted.
    """

    def __init__(self, bits: int, held: np.ndarray):
        self.mask, self.held = np.uint64((1 << bits) - 1), held

    def __contains__(self, code: int) -> bool:
        at = code & int(self.mask)
        return bool(int(self.held[at >> 3]) >> (at & 7) & 1)

    def has(self, codes: np.ndarray) -> np.ndarray:
        at = codes & self.mask
        return (self.held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Vocabulary:
    """The words that a task has met: a number and a 64-bit code for each.

    Number and code are 0 for a break, and for a word that ``frequent`` does not let pass.
    """

    def __init__(self, frequent: FrequentMap | None):
        self.frequent = frequent
        self.names: list[tuple[str, bytes]] = [("", BREAK)]
        self.codes = [0]
        self.table = np.zeros(1, np.uint64)
        self.langs: dict[str, WordNumbers] = {}

    def numbers(self, lang: str, chunk: list[bytes]) -> np.ndarray:
        if lang not in self.langs:
            self.langs[lang] = WordNumbers(lang, self)
        return np.fromiter(map(self.langs[lang].__getitem__, chunk), np.int64, len(chunk))

    def codes_of(self, numbers: np.ndarray) -> np.ndarray:
        self.table = np.append(self.table, np.array(self.codes[len(self.table) :], np.uint64))
        return self.table[numbers]

    def forget_rare(self) -> None:
        """Make room if over ``MOST_WORDS`` are held: words without a number are looked up again."""
        if sum(map(len, self.langs.values())) > MOST_WORDS:
            for known in self.langs.values():
                numbered = {word: number for word, number in known.items() if number}
                known.clear()
                known.update(numbered)
                known[BREAK] = 0


class WordNumbers(dict):
    """Numbers of one language's words, given when a word is first met."""

    def __init__(self, lang: str, vocabulary: Vocabulary):
        super().__init__({BREAK: 0})
        self.lang, self.vocabulary = lang, vocabulary
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def __missing__(self, word: bytes) -> int:
        code = (xxhash.xxh64_intdigest(word, self.seed) & 0xFFFFFFFF or 1) * SPREAD % (1 << 64)
        self[word] = number = 0
        if self.vocabulary.frequent is None or code in self.vocabulary.frequent:
            self[word] = number = len(self.vocabulary.names)
            self.vocabulary.names.append((self.lang, word))
            self.vocabulary.codes.append(code)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of many texts of one language, with breaks between their pieces.

    A batch has thousands of texts, so they leave it one by one.  Once ``CHUNK``
    characters are held, the language with most of them is handed on.
    """
    held: dict[str, list[str]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    total = 0

    def words(lang: str) -> list[bytes]:
        return ".".join(held.pop(lang)).encode().translate(FOLD).replace(BREAK, b" . ").split()

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            if text := text.as_py():
                held[lang := lang.as_py()].append(text)
                sizes[lang] += len(text)
                total += len(text)
                if total > CHUNK:
                    most = max(sizes, key=sizes.get)
                    total -= sizes.pop(most)
                    yield most, words(most)
    for lang in list(held):
        yield lang, words(lang)


def phrase_codes(chunk: np.ndarray, maps: Sequence[FrequentMap], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``longest`` words: codes at each place, and where the phrase may be frequent.

    ``chunk`` has the words' codes.  A phrase may be frequent if no break is in it, both
    of its parts one word shorter may be, and its own map, if there is one yet, has it.
    """
    codes, may = chunk, chunk != 0
    for size in range(1, longest + 1):
        if size > 1:
            codes = (codes[:-1] << np.uint64(TURN) | codes[:-1] >> np.uint64(64 - TURN)) ^ chunk[size - 1 :]
            may = may[:-1] & may[1:]
        if size <= len(maps):
            may = may & maps[size - 1].has(codes)
        yield codes, may


def word_codes(docs: DataFrame) -> DataFrame:
    """The texts as codes of their words, 0 for a break: rows of ``codes`` that end at breaks.

    Only the low half of a code is kept, as the rest follows from it.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(None)
        for lang, chunk in _chunks(batches):
            codes = np.append(words.codes_of(words.numbers(lang, chunk)), np.uint64(0))
            ends = np.flatnonzero(codes == 0) + 1
            ends = np.unique(ends[np.searchsorted(ends, np.r_[ROW : codes.size : ROW, codes.size])]).tolist()
            low = codes.astype(np.uint32)
            yield pa.record_batch({"codes": pa.array([low[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())})
            if len(words.names) > MOST_WORDS:
                words = Vocabulary(None)

    return docs.mapInArrow(code, "codes binary")


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The codes of many rows at once."""
    held, size = [], 0
    for row in chain(chain.from_iterable(batch["codes"] for batch in batches), [None]):
        if row:
            held.append(row)
            size += len(row) // 4
        if held and (row is None or size > BLOCK):
            yield np.frombuffer(b"".join(held), np.uint32).astype(np.uint64) * np.uint64(SPREAD)
            held, size = [], 0


def next_maps(
    coded: DataFrame, maps: Sequence[FrequentMap], min_count: int
) -> tuple[FrequentMap | None, FrequentMap | None]:
    """The map of the phrases one word longer than those of the last map; none if all are rare.

    Tasks send codes and counts, two numbers per different phrase in a block of words, and
    Spark adds them up.  Only the low half of a code is sent, as no map uses more bits.  A
    code that reaches ``min_count`` gets its bit.  Once frequent pairs are known, the
    second map returned has only the words that stand in one, since no other word is part
    of a phrase.
    """
    known = coded.sparkSession.sparkContext.broadcast(list(maps))
    longest = len(maps) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for codes in _blocks(batches):
            *shorter, (phrases, may) = phrase_codes(codes, known.value, longest)
            found = {longest: phrases[may]}
            if longest == 3 and len(codes) > 1:
                pair = shorter[1][1]
                found[1] = codes[np.append(pair, False) | np.insert(pair, 0, False)]
            for size, held in found.items():
                code, n = np.unique(held.astype(np.uint32), return_counts=True)
                yield pd.DataFrame({"words": size, "code": code.view(np.int32), "n": n})

    counted = coded.mapInPandas(count, "words int, code int, n long").groupBy("words", "code").agg(F.sum("n").alias("n"))
    frequent = stored(counted.where(F.col("n") >= min_count).drop("n"), "phrase-codes")
    return frequent_map(frequent.where(F.col("words") == longest)), frequent_map(frequent.where(F.col("words") < longest))


def frequent_map(codes: DataFrame) -> FrequentMap | None:
    """The map that lets ``code`` pass; none without rows.

    It grows with their number up to ``LARGEST_MAP``, that is 16 MB; beyond that it lets
    more rare phrases pass, which costs time and changes no result.
    """
    number = codes.count()
    if not number:
        return None
    bits = min(max(number.bit_length() + 6, SMALLEST_MAP), LARGEST_MAP)
    at = F.col("code").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = codes.groupBy(F.bitmap_bucket_number(at).alias("part"))
    held = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bitmap")).collect():
        first = (row["part"] - 1) * len(row["bitmap"])
        held[first : first + len(row["bitmap"])] = np.frombuffer(row["bitmap"], np.uint8)
    return FrequentMap(bits, held)


def phrase_runs(docs: DataFrame, maps: Sequence[FrequentMap], capacity: int = 500_000, burst: int = 4096) -> DataFrame:
    """Counts of the phrases that ``maps`` let pass, as each task found them: ``lang, phrase, words, n``.

    ``maps`` has one for each length.  The empty phrase stands for all words of a language.
    A task holds at most ``capacity`` phrases beyond those of the text in hand; then it
    writes whole subtrees out until half is left, and goes on.
    """
    known = docs.sparkSession.sparkContext.broadcast(list(maps))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), RUNS.types)], RUNS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, words = PhraseTrie(burst), Vocabulary(known.value[0])
        totals: Counter[str] = Counter()

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            rows: list[tuple] = []
            for path, n in chain.from_iterable(trie.spill(keep)):
                numbers = array("I", path)
                phrase = b" ".join(words.names[i][1] for i in numbers).decode()
                rows.append((words.names[numbers[0]][0], phrase, len(numbers), n))
                if len(rows) == RUN_ROWS:
                    yield table(sorted(rows))
                    rows = []
            if rows:
                yield table(sorted(rows))

        for lang, chunk in _chunks(batches):
            numbers = words.numbers(lang, chunk)
            totals[lang] += len(chunk) - chunk.count(BREAK)
            same = np.zeros_like(numbers)  # equal for equal phrases that start there
            for size, (_, may) in enumerate(phrase_codes(words.codes_of(numbers), known.value, len(known.value)), 1):
                at = np.flatnonzero(may)
                longer = same[at] << 32 | numbers[at + size - 1]
                _, first, same[at], n = np.unique(longer, return_index=True, return_inverse=True, return_counts=True)
                phrases = np.stack([numbers[at[first] + i] for i in range(size)], axis=1).astype(np.uint32)
                for phrase, times in zip(phrases.view(f"V{WORD * size}").ravel().tolist(), n.tolist()):
                    trie.add(phrase, times)
            if trie.entries > capacity:
                yield from runs(capacity // 2)
            words.forget_rare()
            if len(words.names) > MOST_WORDS:  # numbers start anew
                yield from runs(0)
                words = Vocabulary(words.frequent)
        yield from runs(0)
        if totals:
            yield table([(lang, "", 0, n) for lang, n in totals.items()])

    return docs.mapInArrow(count, "lang string, phrase string, words int, n long")


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of two to ``max_words`` words and their parts with counts, and all words per language.

    The tables are ``lang, phrase, words, f`` with ``f`` at least ``min_count``, and
    ``lang, n``.  The runs of the tasks are dealt out by ranges of language and phrase,
    which Spark draws so that a frequent first word takes several tasks.
    """
    maps: list[FrequentMap] = []
    coded = stored(word_codes(docs), "word-codes")
    while len(maps) < max_words:
        longer, paired = next_maps(coded, maps, min_count)
        if paired:
            maps[0] = paired
        if not longer:
            break
        maps.append(longer)
    # Every task sends most frequent phrases once, so one task per core sends the fewest rows.
    docs = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    runs = stored(phrase_runs(docs, maps or [FrequentMap(3, np.zeros(1, np.uint8))]), "phrase-runs")
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f"))
    counts = stored(merged.where((F.col("f") >= min_count) | (F.col("words") == 0)), "phrases")
    return counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("f").alias("n"))


def weakest_cuts(candidates: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` at the cut where the parts attract each other least.

    A cut after ``k`` words scores ``1000 a n / (l r)``, rounded down; on a tie the
    smallest ``k`` counts.  Products are exact up to 38 digits, and an overflow is an error.
    """
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
        .withColumn("right", F.substring("phrase", F.length("left") + 2, F.length("phrase")))
    )
    parts = lambda side, f: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (
        cuts.join(parts("left", "l"), ["lang", "left"])
        .join(parts("right", "r"), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("above", (wide("f") * wide("n")).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"))
        .withColumn("below", wide("l") * wide("r"))
        .withColumn("score", F.expr("above div below"))
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "n", "f")).alias("cut"))
    return weakest.select("lang", "phrase", F.col("cut.f").alias("a"), "cut.l", "cut.r", "cut.n", "cut.score")


def mine_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z only) and cut into pieces at ``.,;:!?`` and line ends;
    words are what stands between spaces and tabs.  A phrase has two to ``max_words``
    words and occurs ``a`` times, at least ``min_count``; ``l`` and ``r`` are the counts
    of its two parts at the cut that scores lowest, ``n`` all words of the language.  A
    phrase that never occurs outside a longer one is left out.  Phrases are ranked by
    score, then count, then their bytes.

    A null language is ``und``; null and empty texts have no words; repeated rows count
    each time; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts, totals = frequent_phrases(texts, min_count, max_words)
    candidates = counts.where("words > 1")
    # A phrase inside a longer one is also inside one that is a single word longer.
    end = F.substring("phrase", F.length(F.substring_index("phrase", " ", 1)) + 2, F.length("phrase"))
    start = F.expr("substring_index(phrase, ' ', words - 1)")
    longer = candidates.where("words > 2").select("lang", F.explode(F.array(start, end)).alias("phrase"), "f")
    covered = longer.groupBy("lang", "phrase").agg(F.max("f").alias("covered"))
    free = candidates.join(covered, ["lang", "phrase"], "left").where("covered IS NULL OR covered < f").drop("covered")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = weakest_cuts(free, counts, totals).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
