"""Remove long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus does not fit anywhere, so equal strings are
first brought together.  Every window of ``min_length`` bytes is filed under the
rarest-looking short gram in it (the one with the smallest hash): equal windows
have equal grams, so a repeat never spans two files.  Neighbouring windows with
the same gram travel as one segment.  Each file then gets a suffix array of its
own, whose interval tree gives the repeats.  A file that a widespread passage makes
too large for one task is not sorted: the hashes of its windows are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored

GRAM = 32
CHUNK = 1 << 24  # positions in a chunk, which fit in the low bits of a hash
HOT_SEGMENTS = 2000  # different segments of one gram, beyond which its windows are counted instead
TRAY = 1 << 19  # bytes of whole files that share a suffix array
EDGE = -1  # in place of a byte beyond a segment


def _hashes(octets: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    hashes, width, factor = octets.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < length:
        step = min(width, length - width)  # the last two parts may overlap
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor = factor * factor % (1 << 64)
        width += step
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _segments(octets: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, gram hash and gram position of each segment."""
    hashes = _hashes(octets, GRAM)
    low = np.uint64(CHUNK - 1)
    least = (hashes & ~low) | np.arange(hashes.size, dtype=np.uint64)
    grams, width = min_length - GRAM + 1, 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[: -(grams - width)], least[grams - width :])
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return first, np.diff(np.r_[first, at.size]), hashes[at[first]], at[first]


def segments_of(raw: bytes, min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``_segments`` of a text in chunks that share no window."""
    for start in range(0, len(raw) - min_length + 1, CHUNK - min_length):
        octets = np.frombuffer(raw, np.uint8)[start : start + CHUNK - 1]
        first, windows, keys, at = _segments(octets, min_length)
        yield first + start, windows, keys, at + start


def file_segments(docs: DataFrame, min_length: int) -> DataFrame:
    """``key, segment, row_key, first, windows`` of every segment: hashes and places only."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for row_key, text in zip(batch["row_key"], batch["text"]):
                raw = text.encode()
                for first, windows, keys, _ in segments_of(raw, min_length):
                    digest, view = xxhash.xxh3_64_intdigest, memoryview(raw)
                    ends = first + windows + (min_length - 1)
                    segment = np.array([digest(view[a:b]) for a, b in zip(first.tolist(), ends.tolist())], np.uint64)
                    yield keys.view(np.int64), segment.view(np.int64), np.full(first.size, row_key), first, windows

    columns = ["key", "segment", "row_key", "first", "windows"]
    return docs.select("row_key", "text").mapInPandas(
        _gathered(cut, columns), "key long, segment long, row_key long, first long, windows int"
    )


def _gathered(cut, columns: list[str]):
    """Frames of many rows from the few values per column that ``cut`` yields at a time."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        frame = lambda: pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
        for values in cut(batches):
            held.append(values)
            rows += len(values[0])
            if rows >= 100_000:
                yield frame()
                held, rows = [], 0
        if held:
            yield frame()

    return gather


def repeated_places(octets: np.ndarray, ends: np.ndarray, min_length: int) -> np.ndarray:
    """Where a string goes on for ``min_length`` bytes whose hash is found at another place too."""
    places = np.flatnonzero(ends - np.arange(octets.size) >= min_length)
    if not places.size:
        return places
    _, same, n = np.unique(_hashes(octets, min_length)[places], return_inverse=True, return_counts=True)
    return places[n[same] > 1]


def suffix_order(octets: np.ndarray, ends: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of strings laid end to end, and each one's common prefix with the one before.

    ``ends`` has the end of the string at every position; no suffix crosses it.
    Suffixes that are shorter than ``min_length``, or begin like no other for that many
    bytes, hold no repeat and are left out before they are sorted.  Bytes of UTF-8 are
    below 255, so they are raised by one and zero marks a string's end.
    """
    places = repeated_places(octets, ends, min_length)
    if not places.size:
        return places, places
    left = ends[places] - places
    width = int(left.max())
    padded = np.r_[octets + np.uint8(1), np.zeros(width, np.uint8)]
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[places]
    suffixes[np.arange(width) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    ordered = suffixes[order]
    differ = (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return places[order], np.r_[0, common]


def maximal_repeats(octets: np.ndarray, ends: np.ndarray, starts: np.ndarray, min_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each maximal repeat: its length, and the places of all its occurrences.

    One scan of the suffix array keeps the open intervals of the common-prefix tree
    on a stack.  An interval is a repeat that cannot grow to the right; it is
    maximal if its occurrences have different bytes before them, or one begins its
    string.  ``starts`` has the start of the string at every position.
    """
    order, common = suffix_order(octets, ends, min_length)
    before = np.where(order > starts[order], octets[order - 1].astype(np.int64), -1 - order)
    deep = np.flatnonzero(common >= min_length)
    if not deep.size:
        return
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    breaks = np.flatnonzero(np.diff(deep) > 1)
    for lo, hi in zip(np.r_[deep[0], deep[breaks + 1]].tolist(), np.r_[deep[breaks], deep[-1]].tolist()):
        depths = common[lo : hi + 1].tolist() + [0]
        stack: list[tuple[int, int]] = []  # common prefix, first suffix
        for i, depth in enumerate(depths):
            first = i
            while stack and stack[-1][0] > depth:
                length, first = stack.pop()
                if changes[lo - 1 + i] > changes[lo - 1 + first]:
                    yield length, order[lo - 1 + first : lo + i]
            if depth and (not stack or stack[-1][0] < depth):
                stack.append((depth, first))


def _merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching (from, to) spans joined, in order."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.column_stack([spans[first, 0], reach[np.r_[first[1:], True]]])


def _repeats_in_files(rows: pd.DataFrame, min_length: int) -> Iterator[pd.DataFrame]:
    """The repeated spans of the segments of some files: ``key, segment, low, high``.

    Small files share a suffix array: windows of different files never match.
    """
    rows = rows.sort_values("key", ignore_index=True)
    sizes = rows["content"].map(len).to_numpy()
    tray = np.cumsum(sizes) // TRAY
    last = np.r_[rows["key"].to_numpy()[1:] != rows["key"].to_numpy()[:-1], True]
    tray = np.r_[0, np.maximum.accumulate(np.where(last, tray, 0))[:-1]]  # changes between files only
    for group in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(tray)) + 1):
        ends = np.cumsum(sizes[group])
        owner = np.repeat(np.arange(group.size), sizes[group])
        begins = ends - sizes[group]
        octets = np.frombuffer(b"".join(rows["content"].iloc[group]), np.uint8)
        low, high = np.full(group.size, octets.size), np.zeros(group.size, np.int64)
        for length, places in maximal_repeats(octets, ends[owner], begins[owner], min_length):
            np.minimum.at(low, owner[places], places)
            np.maximum.at(high, owner[places], places + length)
        # Repeats in a segment overlap, as it is shorter than two of them: one span covers all.
        found = np.flatnonzero(high)
        where = rows.iloc[group[found]]
        yield pd.DataFrame(
            {
                "key": where["key"].to_numpy(),
                "segment": where["segment"].to_numpy(),
                "low": low[found] - begins[found],
                "high": high[found] - begins[found],
            }
        )


def _read_segments(docs: DataFrame, wanted: DataFrame, read, schema: str) -> DataFrame:
    """The rows that ``read(key, segment, content)`` gives for the bytes of each wanted segment."""
    lists = wanted.groupBy(F.col("row_key").alias("_row")).agg(
        F.collect_list(F.struct("key", "segment", "first", "size")).alias("wanted")
    )
    columns = [field.split()[0] for field in schema.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, segments in zip(batch["text"], batch["wanted"]):
                raw = text.encode()
                for s in segments:
                    rows += read(s["key"], s["segment"], raw[s["first"] : s["first"] + s["size"]])
                if len(rows) >= 100_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return docs.join(lists, F.col("row_key") == F.col("_row")).select("text", "wanted").mapInPandas(cut, schema)


def segment_contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of ``wanted`` segments: ``key, segment, content``."""
    return _read_segments(docs, wanted, lambda *row: [row], "key long, segment long, content binary")


def counted_repeats(docs: DataFrame, wanted: DataFrame, min_length: int) -> DataFrame:
    """The repeated spans of ``wanted`` segments, by counts: ``key, segment, low, high``.

    Each window is a row of hashes, so a passage in any number of documents is summed
    up before it is shuffled.  Windows of a segment overlap: one span covers all that
    are repeated.  Only its first and last window matter, so only maximal windows are
    looked up: if all copies of a window go on with the same byte, the next window is
    repeated in the same segments, and likewise for the byte before.
    """

    def windows(key: int, segment: int, content: bytes) -> list[tuple[int, int, int, int, int, int]]:
        digest, view = xxhash.xxh3_64_intdigest, memoryview(content)
        around = [EDGE, *content, EDGE]
        return [
            (key, segment, at, digest(view[at : at + min_length]) - (1 << 63), around[at], around[at + min_length + 1])
            for at in range(len(content) - min_length + 1)
        ]

    # Stored before they are joined, as the counts of grams are.
    schema = "key long, segment long, at long, window long, before short, after short"
    hashed = stored(_read_segments(docs, wanted, windows, schema), "windows")
    grows = lambda side: (F.min(side) == F.max(side)) & (F.min(side) != EDGE)
    common = stored(
        hashed.groupBy(F.col("key").alias("_key"), F.col("window").alias("_window"))
        .agg(F.count(F.lit(1)).alias("n"), (grows("before") & grows("after")).alias("inner"))
        .where("n > 1 AND NOT inner"),
        "common-windows",
    )
    repeated = hashed.join(common, (F.col("key") == F.col("_key")) & (F.col("window") == F.col("_window")), "left_semi")
    return repeated.groupBy("key", "segment").agg(F.min("at").alias("low"), (F.max("at") + min_length).alias("high"))


def remove_repeats(docs: DataFrame, min_length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``min_length`` bytes found elsewhere too.

    Texts are judged as UTF-8 bytes and as given, not as left by other cuts; a
    repeat may overlap itself but not cross from one document to the next.  One row
    per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the
    bytes left, which may begin or end inside a character).  A null text counts as
    empty.  Rows equal in id and text are one document listed twice.

    Segments that are copies of each other are compared once: only hashes and
    places are counted and joined for all, and the bytes of one copy are read where
    a gram has different segments.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    long_rows = rows.where(F.octet_length("text") >= min_length)
    filed = stored(file_segments(long_rows, min_length), "segments")
    # Counts are stored before they are joined: Spark splits a very frequent gram only
    # where a join reads its shuffles directly.
    common = stored(filed.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common-grams")
    shared = stored(filed.join(common, F.col("key") == F.col("_key"), "left_semi"), "shared-segments")
    distinct = stored(
        shared.groupBy("key", "segment")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "first", "windows")).alias("one"))
        .select("key", "segment", "n", "one.*"),
        "distinct-segments",
    )
    files = stored(
        distinct.groupBy(F.col("key").alias("_key")).agg(F.count(F.lit(1)).alias("segments")).where("segments > 1"), "varied-grams"
    )
    copied = distinct.where("n > 1").select(
        "key", "segment", F.lit(0).cast("long").alias("low"), (F.col("windows") + min_length - 1).cast("long").alias("high")
    )
    wanted = distinct.withColumn("size", F.col("windows") + (min_length - 1)).join(files, F.col("key") == F.col("_key"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            yield from _repeats_in_files(pd.concat(parts, ignore_index=True), min_length)

    found = (
        segment_contents(long_rows, wanted.where(F.col("segments") <= HOT_SEGMENTS))
        .repartition("key")
        .mapInPandas(search, "key long, segment long, low long, high long")
    )
    crowded = wanted.where(F.col("segments") > HOT_SEGMENTS)
    if not files.where(F.col("segments") > HOT_SEGMENTS).isEmpty():
        found = found.unionByName(counted_repeats(long_rows, crowded, min_length))
    spans = copied.unionByName(found).select(F.col("key").alias("_key"), F.col("segment").alias("_segment"), "low", "high")
    cuts = (
        shared.join(spans, (F.col("key") == F.col("_key")) & (F.col("segment") == F.col("_segment")))
        .select(F.col("row_key").alias("_row"), (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))
        .groupBy("_row")
        .agg(F.collect_set(F.struct("low", "high")).alias("cuts"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, cuts in zip(batch["doc_id"], batch["text"], batch["cuts"]):
                raw = text.encode()
                spans = [] if cuts is None else _merged(np.array([(c["low"], c["high"]) for c in cuts], np.int64)).tolist()
                bounds = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                out.append((doc_id, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(cuts, F.col("row_key") == F.col("_row"), "left")
        .select("doc_id", "text", "cuts")
        .mapInPandas(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
