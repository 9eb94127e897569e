"""The text operators applied to the ``documents`` table of a folder.

Each job takes a Spark session and the folder and returns one row per document
(or per piece of one), over the whole table and whole texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import (
    exact_dedup,
    filter_audit,
    language_id,
    length_buckets,
    mixing,
    packing,
    phrases,
    quality,
    repeats,
    sharding,
    simhash,
    surrogates,
    token_counts,
)

SURROGATE_KEY = "spark.ridewise.surrogateKey"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.label_copies(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each text without strings of 200 bytes found elsewhere, as a digest."""
    return repeats.remove_repeats(documents(spark, tables_dir)).drop("kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4,096."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 1,024."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents spread over 16 shards of nearly equal bytes."""
    placed = sharding.shard_documents(documents(spark, tables_dir))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents whose SimHash fingerprints are linked."""
    return simhash.label_near_copies(documents(spark, tables_dir))


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text with personal data replaced by invented data of the same kind.

    The secret key comes from the session setting ``spark.ridewise.surrogateKey``;
    without it each run has a key of its own.
    """
    key = spark.conf.get(SURROGATE_KEY, None) or uuid.uuid4().hex
    return surrogates.replace_personal_data(documents(spark, tables_dir), key)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the learned quality verdict of every document."""
    return quality.score_quality(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix with evened-out sources, languages and topics draws."""
    return mixing.mix_documents(documents(spark, tables_dir)).drop("text", "n_chars")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text."""
    return language_id.identify_language(documents(spark, tables_dir))


def length_bucketed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length, at most 1,024, with checksums."""
    pieces = length_buckets.bucket_documents(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove per language, for every order of applying them."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return filter_audit.audit_filters(filter_audit.mark_failures(documents(spark, tables_dir), labels), "ABCDE")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language."""
    return phrases.mine_phrases(documents(spark, tables_dir))
