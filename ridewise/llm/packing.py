"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.byte_letters import byte_letters
from ridewise.llm.common import gapless_rank, stored

END_ID = 1
CACHE_ENTRIES = 1_000_000
PUNCTUATION = b".,;:!?%&*#$|"

_encoders: dict[str, "WordIds"] = {}

Bin = tuple[int, ...]


class WordIds(dict):
    """Token ids (little-endian 32-bit) of words, encoded when first met.

    The vocabulary drops white space, so a text's ids are those of its
    words one after the other.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        head = word.rstrip(PUNCTUATION)
        if head and head != word and head[-1:].isalnum():  # punctuation after a letter or digit is encoded apart
            ids = self[head] + self[word[len(head) :]]
        elif word.isascii() and not word.islower() and word.lower() != word:
            ids = self[word.lower()]  # elsewhere a capital may combine with the mark after it
        else:
            ids = self._word(word.decode())
        self[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a word; one of plain letters goes straight to the merge rules."""
        small = word.lower()
        # A small sigma's form depends on its place here, but not in the library.
        if not small.isalpha() or "Σ" in word or not unicodedata.is_normalized("NFC", word):
            return self.encoded(word)
        if small != word:
            return self[small.encode()]
        return np.array([t.id for t in self.merges.tokenize(byte_letters(word.encode()))], "<u4").tobytes()

    def ids(self, text: str | None) -> bytes:
        """All ids of a text; texts that hold a special token's string go whole."""
        raw = (text or "").encode()
        if any(s in raw.lower() for s in self.special):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, raw.split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """The pieces to pack: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and one end id; only a longer one than ``capacity`` is
    cut.  ``docs`` has ``doc_id`` and ``text``; a null text is just the end id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = WordIds(tokenizer_file)
        encoder, end = _encoders[tokenizer_file], np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: Mapping[int, int], capacity: int) -> Counter[Bin]:
    """Bins of a best-fit-decreasing packing: contents, and how many bins have them.

    Equal bins are filled together, so the work depends on the number of
    different lengths, not of documents.
    """
    by_room: dict[int, Counter[Bin]] = {}
    rooms: list[int] = []

    def put(room: int, items: Bin, n: int) -> None:
        if room not in by_room:
            by_room[room] = Counter()
            insort(rooms, room)
        by_room[room][items] += n

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if left >= each:
                    put(capacity - each * length, (length,) * each, left // each)
                if left % each:
                    put(capacity - left % each * length, (length,) * (left % each), 1)
                break
            room = rooms[at]
            items, n = next(iter(by_room[room].items()))
            used = min(n, left)
            by_room[room][items] -= used
            if not by_room[room][items]:
                del by_room[room][items]
            if not by_room[room]:
                del by_room[room]
                rooms.pop(at)
            put(room - length, items + (length,), used)
            left -= used
    bins: Counter[Bin] = Counter()
    for group in by_room.values():
        bins.update(group)
    return bins


def _exchange(giver: Bin, taker: Bin, room: int) -> tuple[Bin, Bin] | None:
    """The items to pass on, and to take back, that fill ``taker`` most; or none.

    Tried are a plain move, one for one, and two for one.
    """
    best, found = 0, None
    singles = sorted(set(giver))
    doubles = {a + b: (a, b) for i, a in enumerate(singles) for b in singles[i:] if a != b or giver.count(a) > 1}
    given = {a: (a,) for a in singles}
    for back in [0, *set(taker)]:
        for size, items in (*given.items(), *(doubles.items() if back else ())):
            if best < size - back <= room:
                best, found = size - back, (items, (back,) if back else ())
    return found


def _swapped(items: Bin, out: Bin, new: Bin) -> Bin:
    rest = Counter(items)
    rest.subtract(out)
    rest.update(new)
    return tuple(sorted(rest.elements(), reverse=True))


def swap_search(bins: Counter[Bin], capacity: int, givers: int = 32, steps: int = 2000) -> Counter[Bin]:
    """Empty bins by exchanging documents between underfull ones.

    Each step takes one of the ``givers`` emptiest kinds of bin and a fuller one
    with room, and passes items on so that the sum of squared fills grows; emptied
    bins vanish.  It ends when the total length needs all remaining bins, when no
    exchange helps, or after ``steps``.
    """
    bins = Counter({tuple(sorted(b, reverse=True)): n for b, n in bins.items()})
    least = math.ceil(sum(sum(b) * n for b, n in bins.items()) / capacity)
    for _ in range(steps):
        if sum(bins.values()) <= least:
            break
        open_ = sorted((b for b in bins if sum(b) < capacity), key=sum)
        change = None
        for giver in open_[:givers]:
            for taker in reversed(open_):
                if sum(taker) < sum(giver) or (taker == giver and bins[giver] < 2):
                    continue
                if change := _exchange(giver, taker, capacity - sum(taker)):
                    break
            if change:
                break
        if not change:
            break
        n = bins[giver] // 2 if giver == taker else min(bins[giver], bins[taker])
        for old, out, new in ((giver, *change), (taker, change[1], change[0])):
            bins[old] -= n
            if items := _swapped(old, out, new):
                bins[items] += n
        bins = +bins
    return bins


def _places(bins: Counter[Bin]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each kind of bin and length: which ranks of that length go where."""
    taken: Counter[int] = Counter()
    first_bin = 0
    for items, n in bins.items():
        offset = 0
        for length, each in sorted(Counter(items).items(), reverse=True):
            yield length, taken[length], taken[length] + n * each, each, first_bin, offset
            taken[length] += n * each
            offset += length * each
        first_bin += n


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's tokens in a sequence of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  What is planned is the number of pieces of each length, at most
    ``capacity`` numbers, by best fit and then swaps; the pieces themselves are
    ranked within their length and joined to the plan, so they never meet in one
    task.  An empty table gives no sequence; repeated rows are packed each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(token_pieces(texts, tokenizer_file, capacity), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    bins = swap_search(best_fit(lengths, capacity), capacity)
    plan = spark.createDataFrame(
        list(_places(bins)), "size long, low long, high long, each long, first_bin long, first_offset long"
    )
    ranked = gapless_rank(pieces, ["length"], F.struct("doc_id", "piece"), name="rank")
    within = F.col("rank") - F.col("low")
    return ranked.join(
        plan, (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_bin") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + within % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )
