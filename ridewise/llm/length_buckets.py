"""Cut documents into training sequences whose lengths are powers of two.

No sequence holds tokens of two documents, and none is padded: a document of 1,300
tokens becomes sequences of 1,024, 256, 16 and 4 tokens.  Sequences of one length
form a bucket, from which a trainer draws batches of even shape.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.byte_letters import LETTERS
from ridewise.llm.token_counts import PRE_TOKEN
from ridewise.sources.storage import run_dir

HELD_TOKENS = 1 << 20  # in a task's memory, beyond those of one document

_encoders: dict[str, "TokenIds"] = {}


class TokenIds:
    """Token ids of whole texts, as the tokenizers library gives them.

    The vocabulary's ids follow the order of its merge rules, so they serve as
    ranks for the faster encoder.  Texts that hold a special token's string, or
    that the faster encoder refuses, go to the library itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        with open(tokenizer_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = {letter: byte for byte, letter in LETTERS.items()}
        ranks = {
            bytes(byte_of.get(ord(letter), ord(letter)) for letter in token): rank
            for token, rank in vocabulary.items()
            if token not in self.special
        }
        self.encoder = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if not any(s in text for s in self.special):
            try:
                return self.encoder.encode_ordinary(text)
            except ValueError:  # a run of characters that is too long for it
                pass
        return self.library.encode(text, add_special_tokens=False).ids


def binary_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: full ones, then the binary digits of the rest."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, ids`` (little-endian 32-bit)."""

    def table(batch: pa.RecordBatch, pieces: list[tuple]) -> pa.RecordBatch:
        rows, *columns = zip(*pieces)
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary()
        ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], ["doc_id", "start", "length", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = TokenIds(tokenizer_file)
        encoder = _encoders[tokenizer_file]
        for batch in batches:
            pieces, held = [], 0
            for row, text in enumerate(batch.column("text")):
                ids = array("I", encoder.ids(text.as_py() or ""))
                ids.append(end_id)
                at = 0
                for length in binary_lengths(len(ids), capacity):
                    pieces.append((row, at, length, len(ids), ids[at : at + length].tobytes()))
                    at += length
                held += len(ids)
                if held > HELD_TOKENS:
                    yield table(batch, pieces)
                    pieces, held = [], 0
            if pieces:
                yield table(batch, pieces)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    )


def bucket_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    folder: str | None = None,
) -> DataFrame:
    """Write every document's tokens as sequences of power-of-two length, one folder per length.

    Each row is a sequence: ``doc_id, start`` (the document's tokens before it),
    ``length, doc_tokens, ids, sequence_id``.  A document is its ids and ``end_id``;
    pieces have ``capacity`` tokens, itself a power of two, while they last, and the
    rest is cut by its binary digits.  Documents never meet, so nothing is shuffled:
    each task writes its own part of each bucket, a new ``folder`` (by default in the
    shared folder), and reading one length reads only that bucket.

    A null text is just the end id; a repeated row gives sequences of its own; other
    columns are ignored; an empty table gives an empty result.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = cut_documents(texts, tokenizer_file, capacity, end_id).withColumn("sequence_id", F.monotonically_increasing_id())
    folder = folder or run_dir(spark, "llm", "length-buckets")
    # Ids of a sequence do not repeat as a whole, so Parquet need not look for equal ones.
    pieces.write.option("parquet.enable.dictionary", "false").partitionBy("length").parquet(folder)
    return spark.read.schema(pieces.schema).parquet(folder).select(*pieces.columns)

