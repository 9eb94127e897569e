"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored
from ridewise.llm.components import connected_components

SEED = 42
BLOCK = 1 << 16  # shingles hashed at a time, so a very long text needs little memory


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    bit is set if more than half of the shingles' XXH64 hashes have it.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    after = np.cumsum(lengths)
    starts = after - lengths
    n = max(1, len(words) - shingle_words + 1)
    ends = after[-n:] - 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, BLOCK):
        hashes = [
            digest(joined[a:b], SEED)
            for a, b in zip(starts[i : min(n, i + BLOCK)].tolist(), ends[i : i + BLOCK].tolist())
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a long; null counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def position_triples() -> list[tuple[int, int, int]]:
    """Byte positions such that any four of the eight hold one of the triples.

    The positions form a ring of three groups; a triple lies in one group, or
    has two positions in a group and one in the next.
    """
    group = [p % 3 for p in range(8)]
    found = []
    for triple in combinations(range(8), 3):
        count = [sum(group[p] == g for p in triple) for g in range(3)]
        if 3 in count or any(count[g] == 2 and count[(g + 1) % 3] == 1 for g in range(3)):
            found.append(triple)
    return found


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints agree in enough byte positions, and then in enough bits."""
    differ = np.bitwise_xor(a, b)
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join what is linked among ``prints``, fewer than there are prints.

    A search that compares each fingerprint only with those not reached yet: in a
    tight group nearly all are reached at once, so it never makes all pairs.
    """
    heads, tails, rest = [], [], prints
    while rest.size:
        open_, rest = [rest[0]], rest[1:]
        while open_ and rest.size:
            head = open_.pop()
            near = _linked(rest, np.uint64(head), max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                heads.append(np.full(found.size, head, np.uint64))
                tails.append(found)
                open_.extend(found)
    return heads, tails


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each posting list (equal key)."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if keys.size else np.zeros(0, int)
    sizes = np.diff(np.r_[first, keys.size])
    heads, tails = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    short = np.repeat(sizes <= 8, sizes)
    for step in range(1, 8):  # short lists, all at once: each element with the one `step` on
        same = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        if not same.size:
            break
        near = same[_linked(prints[same], prints[same + step], max_bits)]
        heads.append(prints[near])
        tails.append(prints[near + step])
    for i in np.flatnonzero(sizes > 8):
        more = _forest(prints[first[i] : first[i] + sizes[i]], max_bits)
        heads += more[0]
        tails += more[1]
    return np.concatenate(heads), np.concatenate(tails)


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (u, v) that join all distinct fingerprints at most ``max_bits`` apart.

    Fingerprints that differ in at most four bits agree in at least four of their
    eight bytes.  The inverted index lists fingerprints by byte values and their
    positions, three at a time: any four positions hold one of the triples, so no
    link is missed, and a list is 65,536 times shorter than one by a single byte.
    Within a list, pairs that share too few positional bytes are discarded, the
    others verified bit by bit.  What is returned connects what the links connect,
    with fewer rows than a list has members.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    keys = [
        F.lit(i << 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c]
        for i, (a, b, c) in enumerate(position_triples())
    ]
    postings = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).repartition("key")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["key"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if parts:
            lists, values = (np.concatenate(x) for x in zip(*parts))
            u, v = _links(lists, values.astype(np.int64).view(np.uint64), max_bits)
            yield pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return postings.mapInPandas(search, "u long, v long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, root, component_id`` of every row; groups share a ``root``."""
    printed = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            fingerprint(F.col(text_col), shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("member"), F.coalesce("root", "fingerprint").alias("root"), "first_id"
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("member", "root").join(least, "root")
    return printed.join(groups, F.col("fingerprint") == F.col("member")).drop("member")


def label_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """One row per document: its fingerprint and the group it is linked to.

    Columns: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached over links of at most ``max_bits``
    differing bits.  Equal fingerprints are looked up once, however many
    documents have them.  A text that is null or has no word has fingerprint
    zero and is linked like any other.  Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The document of the smallest id of each group, all columns kept.

    A null id comes after all others.  Where different texts of a group share the
    smallest id, one of them stays.  Rows equal in id and text are one document
    and stay or go together; dropping exact copies first leaves one of them.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = _grouped(docs, id_col, text_col, shingle_words, max_bits).groupBy("root").agg(F.min(order).alias("first"))
    keep = first.select(F.col("first.doc_id").alias("_keep"), F.col("first.text_hash").alias("_keep_hash"))
    stays = docs[id_col].eqNullSafe(F.col("_keep")) & (F.xxhash64(docs[text_col]) == F.col("_keep_hash"))
    return docs.join(keep, stays, "left_semi")
