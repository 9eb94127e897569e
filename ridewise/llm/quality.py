"""Judge text quality by rules whose reliability is learned from the corpus."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
IS_MARK = np.array([chr(i) in string.punctuation for i in range(256)])
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_exclamations long, n_marks long"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a run of ``window`` words that occurs at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    after = np.cumsum(lengths)
    starts, ends = (after - lengths)[:n].tolist(), (after[window - 1 :] - 1).tolist()
    hashes = np.fromiter((hash(joined[a:b]) for a, b in zip(starts, ends)), np.int64, n)
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    seen: dict[bytes, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for i in np.flatnonzero(np.isin(hashes, twice)).tolist():  # equal hashes: compare the words themselves
        first = seen.setdefault(joined[starts[i] : ends[i]], i)
        if first != i:
            for at in (first, i):
                covered[at] += 1
                covered[at + window] -= 1 if at + window <= len(words) else 0
    return int((np.cumsum(covered[:-1]) > 0).sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATS`` for one text; null has none of anything."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    octets = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(((octets >= 65) & (octets <= 90)).sum()),
        text.count("!"),
        int(IS_MARK[octets].sum()),
    )


def stats_of(text: Column) -> Column:
    """``text_stats`` of a column, as a struct."""

    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        rows = [text_stats(t) for t in texts]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STATS.split(", ")], dtype="int64")

    return stats(text)


def rule_votes() -> dict[str, Column]:
    """One vote per rule: 1 for good, -1 for bad, 0 where the rule abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))

    def vote(measure: Column, good: float, bad: float) -> Column:
        return F.when(measure <= good, 1).when(measure > bad, -1).otherwise(0)

    return {
        "length": F.when(F.col("n_words") >= 50, 1).when(F.col("n_words") < 5, -1).otherwise(0),
        "symbols": vote(F.col("n_symbols") / words, 0.02, 0.1),
        "marks": vote(F.col("n_marks") / words, 0.4, 0.8),
        "mark_share": vote(F.col("n_marks") / F.greatest(F.col("word_chars"), F.lit(1)), 0.08, 0.12),
        "repeated_lines": vote(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.3),
        "repeated_words": vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        "capitals": vote(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.15, 0.5),
        "exclamations": vote(F.col("n_exclamations") / words, 0.05, 0.3),
    }


@dataclass(frozen=True)
class RuleModel:
    """What expectation-maximisation found, for bad (0) and good (1) documents.

    ``vote_rates[quality, rule, vote + 1]`` is how often a rule casts a vote on
    documents of that quality, abstentions included.
    """

    prior: float
    vote_rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        rules = np.arange(votes.shape[1])
        bad, good = np.log(self.vote_rates[:, rules, votes + 1]).sum(axis=2)
        return 1 / (1 + np.exp(bad - good + np.log1p(-self.prior) - np.log(self.prior)))

    def accuracies(self) -> np.ndarray:
        """Per rule, the share of its cast votes that are right."""
        right = self.prior * self.vote_rates[1, :, 2] + (1 - self.prior) * self.vote_rates[0, :, 0]
        wrong = self.prior * self.vote_rates[1, :, 0] + (1 - self.prior) * self.vote_rates[0, :, 2]
        return right / (right + wrong)


def learn_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 30) -> RuleModel:
    """Estimate how reliable each rule is from how the rules agree, without labels.

    ``votes`` has a row per combination of votes and ``counts`` how many documents
    have it.  Rules are taken to err independently.  The search starts from
    documents with a vote against them as almost surely bad; a few imagined documents
    with right votes keep rare votes from getting a rate of zero.
    """
    good = np.where((votes < 0).any(axis=1), 0.01, 0.99)
    imagined = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])
    for _ in range(rounds):
        weights = np.stack([1 - good, good]) * counts
        cast = np.stack([(weights @ (votes == v)) for v in (-1, 0, 1)], axis=2) + imagined[:, None, :]
        prior = (weights[1].sum() + 2) / (weights.sum() + 3)
        model = RuleModel(float(prior), cast / cast.sum(axis=2, keepdims=True))
        good = model.posterior(votes)
    return model


def score_quality(
    docs: DataFrame, threshold: float = 0.5, min_words: int = 20, max_repeated: int = 30, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its counts, the base rules, and the learned verdict.

    ``base_failed`` marks fewer than ``min_words`` words, or over ``max_repeated``
    percent of them in repeated runs of eight.  The other documents are kept if the
    posterior probability of good quality, ``p_good``, reaches ``threshold``.  The
    corpus is reduced to the number of documents per combination of votes, three to
    the power of the number of rules at most; the model is learned from these.
    A null text has no words; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    votes = rule_votes()
    measured = docs.select(F.col(id_col).alias("doc_id"), stats_of(F.col(text_col)).alias("s")).select("doc_id", "s.*")
    judged = stored(measured.withColumn("votes", F.array(*(v.cast("int") for v in votes.values()))), "quality-votes")
    patterns = judged.groupBy("votes").count().collect()
    table = np.array([r["votes"] for r in patterns], dtype=int).reshape(-1, len(votes))
    model = learn_rules(table, np.array([r["count"] for r in patterns], dtype=float))
    posteriors = spark.createDataFrame(
        [(row.tolist(), float(p)) for row, p in zip(table, model.posterior(table))], "pattern array<int>, p_good double"
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        judged.join(F.broadcast(posteriors), F.col("votes") == F.col("pattern"))
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & (F.col("p_good") >= threshold)).alias("kept"),
            "p_good",
        )
    )
