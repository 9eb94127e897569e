"""Tell a text's language by how few phrases of each language's sample it takes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SEPARATOR, OTHER_LETTER = 0, 1  # codes of non-letters and of letters in no sample
BLOCK = 512  # characters parsed from a fresh phrase on, so that a long text is many short ones
BATCH = 1 << 21  # characters held as numbers at a time


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def overlay(moves: list[dict[int, int]]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Lay the transitions of all states over each other, so that only existing ones take room.

    Returns each state's place and the filled slots: a state's move by ``code`` stands in
    slot ``place + code``, as the place it starts from and the one it leads to.
    """
    places = [0] * len(moves)
    taken: set[int] = set()
    filled: dict[int, tuple[int, int]] = {}
    first = 1
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        place = first
        while place in taken or any(place + code in filled for code in moves[state]):
            place += 1
        taken.add(place)
        places[state] = place
        filled.update((place + code, (state, target)) for code, target in moves[state].items())
        while first in taken or place - first > 8:  # leave crowded room behind
            first += 1
    return places, {slot: (places[state], places[target]) for slot, (state, target) in filled.items()}


@dataclass
class LanguageModel:
    """Suffix automata of all languages in one transition table.

    A state is a place in ``table``.  Its move by ``code`` is ``table[state + code]``, with
    the state it belongs to in the upper 32 bits and the next state in the lower; no sample
    goes on where the upper half names another state.  ``start`` has the state after the
    first character of a phrase, per language and code.
    """

    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    start: np.ndarray
    bits: np.ndarray

    @staticmethod
    def learn(samples: dict[str, str]) -> "LanguageModel":
        """Build the automata from one text per language."""
        lowered = {lang: text.lower() for lang, text in sorted(samples.items())}
        letters = sorted({c for text in lowered.values() for c in text if c.isalpha()})
        codes = np.zeros(0x110000, np.uint16)
        codes[[i for i in range(0x110000) if chr(i).isalpha()]] = OTHER_LETTER
        for code, letter in enumerate(letters, OTHER_LETTER + 1):
            codes[ord(letter)] = code
            if len(letter.upper()) == 1:
                codes[ord(letter.upper())] = code
        width = len(letters) + 2
        slots, moved, start, bits = [], [], [], []
        end = 1  # of the places used so far
        for text in lowered.values():
            read = codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
            moves = suffix_automaton(read.tolist())
            places, filled = overlay(moves)
            slots.append(np.fromiter(filled, np.int64, len(filled)) + end)
            moved.append(np.array(list(filled.values()), np.int64).reshape(-1, 2) + end)
            begin = np.full(width, end, np.int64)  # a place without moves: a letter new to the sample is a phrase
            for code, target in moves[0].items():
                begin[code] = places[target] + end
            start.append(begin)
            bits.append(np.log2(max(2, len(read))))
            end += max([*places, *filled]) + 1
        table = np.zeros(end + width, np.int64)
        for at, (belongs, following) in zip(slots, (m.T for m in moved)):
            table[at] = belongs << 32 | following
        return LanguageModel(list(lowered), codes, table, np.array(start, np.int64).reshape(-1, width), np.array(bits))

    def phrases(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Longest-match phrases per language (rows) and block of ``codes`` (columns)."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        at = self.start[:, codes[starts]]
        count = np.ones(at.shape, np.int32)
        for step in range(1, int(lengths[0]) if lengths.size else 0):
            n = int(np.searchsorted(-lengths, -step))  # blocks longer than step
            read = codes[starts[:n] + step]
            here = at[:, :n]
            move = self.table[here + read]
            ended = move >> 32 != here
            count[:, :n] += ended
            at[:, :n] = np.where(ended, self.start[:, read], move & 0xFFFFFFFF)
        back = np.empty_like(count)
        back[:, order] = count
        return back

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and how far it leads, from 0 to 1."""
        out: list[tuple[str, float]] = []
        batch: list[str] = []
        size = 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= BATCH:
                out += self._predict(batch)
                batch, size = [], 0
        return out + self._predict(batch)

    def _predict(self, texts: list[str]) -> list[tuple[str, float]]:
        codes = self.codes[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")]
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths)
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        number = np.arange(owner.size) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = (ends - lengths)[owner] + number * BLOCK
        sizes = np.minimum(BLOCK, ends[owner] - starts)
        counts = self.phrases(codes, starts, sizes) * self.bits[:, None]
        totals = np.zeros((len(self.languages), len(texts)))
        for row, values in zip(totals, counts):
            row += np.bincount(owner, values, len(texts))
        letters = np.concatenate([[0], np.cumsum(codes > SEPARATOR)])
        readable = letters[ends] > letters[ends - lengths]
        best = totals.argmin(axis=0) if len(self.languages) else readable * 0
        ranked = np.sort(totals, axis=0)
        out = []
        for i, known in enumerate(readable.tolist()):
            if not known or not self.languages:
                out.append((UNKNOWN, 0.0))
            else:
                lead = 1.0 if len(ranked) < 2 else 1 - ranked[0, i] / ranked[1, i]
                out.append((self.languages[best[i]], float(lead)))
        return out


def sample_texts(
    labelled: DataFrame, documents: int = 48, chars: int = 400, lang_col: str = "lang", text_col: str = "text"
) -> dict[str, str]:
    """A bounded training text per language, chosen by a hash of the texts.

    ``documents`` different passages of each language, ``chars`` characters from the
    middle of a text each: 19,200 characters a language, which is what the automata
    hold.  Copies count once.  The hashes are chosen first, so only the passages
    chosen are shuffled.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    middle = F.greatest(F.lit(1), ((F.length(text_col) - chars) / 2).cast("int"))
    cut = rows.select(F.col(lang_col).alias("lang"), F.substring(F.col(text_col), middle, F.lit(chars)).alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    numbered = cut.select("lang", "draw").distinct().withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    chosen = cut.join(F.broadcast(numbered.where(F.col("n") <= documents)), ["lang", "draw"]).select("lang", "n", "text").distinct()
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "n").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(parts) for lang, parts in texts.items()}


def language_of(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """``struct(lang_pred, score)`` of a text column; the automata are broadcast once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(list(texts)), columns=["lang_pred", "score"])

    return identify(text)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def identify_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``.

    The labelled documents that are not held out give a bounded sample per
    language; a text is parsed into the longest phrases found in each sample, and
    the language that needs the fewest, scaled by what a phrase costs there, wins.
    The prediction depends on the text alone.  A text that is null or has no letter
    gets ``und`` and score 0, and so do all if nothing is labelled.
    """
    found = language_of(F.col(text_col), learn_languages(docs, id_col, text_col, lang_col), docs)
    return docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """The model of the labelled documents that are not held out."""
    return LanguageModel.learn(sample_texts(docs.where(~held_out(id_col)), lang_col=lang_col, text_col=text_col))


def drop_unidentified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents whose language cannot be told.

    If nothing is labelled, no language can be ruled out: only texts without letters go.
    """
    model = learn_languages(docs, id_col, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return docs.where(language_of(F.col(text_col), model, docs)["lang_pred"] != UNKNOWN)
