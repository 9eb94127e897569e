"""Count tokens with a byte-level BPE vocabulary, one pre-token at a time."""

from __future__ import annotations

import uuid

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.byte_letters import byte_letters
from ridewise.llm.common import stored

# How the vocabulary splits a text into pre-tokens before merging bytes.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHE_ENTRIES = 1_000_000
FAN_IN = 32  # sketches that one task merges

_counters: dict[str, "PreTokenLengths"] = {}


class PreTokenLengths(dict):
    """Tokens per pre-token: the frequent ones given, the rest encoded when met.

    A worker keeps what it has encoded for all its later tasks, and starts over
    from the frequent ones when the cache is full.
    """

    def __init__(self, tokenizer_file: str, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        """Tokens of a whole text, by the tokenizer library itself."""
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= CACHE_ENTRIES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        self[pre_token] = n = len(self.merges.tokenize(byte_letters(pre_token.encode())))
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text; texts that hold a special token's string go whole."""
        if not text:
            return 0
        if any(s in text for s in self.special):
            return self.encoded(text)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


def frequent_pre_tokens(text: Column, docs: DataFrame, entries: int = 10_000) -> list[str]:
    """The most frequent words of the corpus with the space before them.

    Each task makes a frequent-items sketch, and ``FAN_IN`` sketches at a time are merged
    until one is left.  So no word is ever shuffled, no task reads more when the corpus
    grows, and the answer has at most ``entries`` items.
    """
    words = docs.select(F.explode(F.split(text, " ")).alias("word"), F.spark_partition_id().alias("part"))
    group = F.floor(F.col("part") / FAN_IN).alias("part")
    sketches = stored(words.groupBy(group).agg(F.expr(f"approx_top_k_accumulate(word, {10 * entries})").alias("sketch")), "word-sketches")
    while sketches.count() > 1:
        sketches = stored(sketches.groupBy(group).agg(F.expr(f"approx_top_k_combine(sketch, {10 * entries})").alias("sketch")), "word-sketches")
    merged = sketches.select(F.expr(f"approx_top_k_estimate(sketch, {entries})").alias("top")).first()
    top = merged["top"] if merged else None
    return [" " + row["item"] for row in top or [] if row["item"] is not None]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a byte-level BPE vocabulary for the tokenizers library,
    at a path that every executor has.  Counts equal the library's for the whole
    text, without added special tokens.  A broadcast table has the lengths of
    frequent pre-tokens; others are encoded once per worker.  Nothing but the
    documents' own rows leaves a task.  A null text counts as empty.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    library = Tokenizer.from_file(tokenizer_file)
    words = [w for w in frequent_pre_tokens(F.col(text_col), docs) if PRE_TOKEN.fullmatch(w)]
    lengths = {w: len(library.encode(w, add_special_tokens=False)) for w in words}
    frequent = spark.sparkContext.broadcast(lengths)
    run = uuid.uuid4().hex  # names this table in the workers' caches

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counters.get(run)
        if counter is None:
            _counters.clear()
            counter = _counters[run] = PreTokenLengths(tokenizer_file, frequent.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text_col)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
