"""Show how document filters overlap: what each removes in every order of applying them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored

CLASSES = ("documents", "good", "toxic")  # what is counted in each cell


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter; true where it fails.

    ``A``: under 200 words.  ``B``: under half of the words are different.  ``C``: over
    3 % of the characters are A to Z.  ``D``: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_mask(failures: Sequence[Column]) -> Column:
    """One number whose n-th bit tells whether the n-th filter fails."""
    mask = F.lit(0)
    for bit, fails in enumerate(failures):
        mask = mask + F.when(fails, 1 << bit).otherwise(0)
    return mask


def survivors(cells: Mapping[int, np.ndarray], filters: int) -> np.ndarray:
    """What is left under every set of active filters, in one walk.

    ``cells`` has the counts of each failure mask.  The sets are visited in
    Gray-code order, so each step switches a single filter.  A cell keeps the
    number of active filters that it fails; only a cell where that number leaves
    or reaches zero changes the running survivors.  Row ``s`` of the result holds
    the survivors while the filters in the bits of ``s`` are active.
    """
    left = sum(cells.values())
    states = np.zeros((1 << filters, len(left)), dtype=np.int64)
    states[0] = left
    failing = dict.fromkeys(cells, 0)
    active = 0
    for step in range(1, 1 << filters):
        switched = step & -step
        active ^= switched
        change = 1 if active & switched else -1
        for mask, counts in cells.items():
            if mask & switched:
                failing[mask] += change
                if change == 1 and failing[mask] == 1:
                    left = left - counts
                elif change == -1 and failing[mask] == 0:
                    left = left + counts
        states[active] = left
    return states


def audit_rows(cells: Mapping[int, np.ndarray], names: str) -> Iterator[tuple]:
    """One row per order of the filters and step in it, from differences of stored states."""
    states = survivors(cells, len(names))
    n = range(len(names))
    failing = [sum((int(c[0]) for mask, c in cells.items() if mask >> f & 1), 0) for f in n]
    alone = [int(cells[1 << f][0]) if 1 << f in cells else 0 for f in n]
    steps, shares = [], [0] * len(names)
    for order in permutations(n):
        active = 0
        for step, f in enumerate(order, 1):
            before, after = states[active], states[active | 1 << f]
            removed, good, toxic = (before - after).tolist()
            active |= 1 << f
            shares[f] += removed
            steps.append((order, step, f, int(after[0]), removed, failing[f] - removed, alone[f], good, toxic))
    for order, step, f, *counts in steps:
        yield "".join(names[i] for i in order), step, *counts, shares[f]


def audit_filters(marked: DataFrame, names: str) -> DataFrame:
    """How the filters interact, per part, order and step.

    ``marked`` has a row per document: ``part``, ``mask`` (bit n is set where the
    filter of the n-th letter of ``names`` fails), ``good`` and ``toxic``.  Documents
    are counted per part and mask inside the map tasks, so what a task walks is one
    part's cells, 32 for five filters, whatever the corpus.  All orders are listed;
    their number is the factorial of the number of filters, which is why at most
    seven are taken.

    Returns ``part, filter_order, step, kept, removed, redundant`` (failing here but
    gone before), ``unique_fails`` (failing this filter only), ``good_lost``,
    ``toxic_lost`` and ``shapley`` (removed by the step's filter, summed over all
    orders).  Nulls in ``good`` and ``toxic`` count as false, a null part as the empty
    string; an empty table gives no rows.
    """
    if not 1 <= len(names) <= 7:
        raise ValueError(f"{len(names)} filters have {factorial(len(names))} orders; give one to seven")
    cells = marked.groupBy(F.coalesce("part", F.lit("")).alias("part"), "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def walk(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        counts = {int(mask): row for mask, row in zip(part["mask"], part[list(CLASSES)].to_numpy(np.int64))}
        return pd.DataFrame([(key[0], *row) for row in audit_rows(counts, names)])

    return cells.groupBy("part").applyInPandas(
        walk,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )


def mark_failures(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """``doc_id, part, mask, good, toxic`` for the filters ``ABCDE``.

    ``E`` fails where a smaller id has the same text; texts are compared by SHA-256, and
    each task sends one row per text.  A null text counts as empty; a row without an id
    never fails ``E``, nor makes another fail.  ``labels`` has ``doc_id, quality, toxic``;
    a document is good or toxic if any of its labels says so.  Repeated rows are counted
    each time.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(part_col).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            failure_mask(list(text_failures(text).values())).alias("mask"),
        ),
        "filter-failures",
    )
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return (
        rows.join(first.where("_n > 1"), F.col("digest") == F.col("_digest"), "left")
        .join(known, F.col("doc_id") == F.col("_labelled"), "left")
        .select(
            "doc_id",
            "part",
            (F.col("mask") + F.when(F.col("_first") < F.col("doc_id"), 16).otherwise(0)).alias("mask"),
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
    )
