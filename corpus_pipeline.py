"""Turn a folder's documents into packed training sequences.

Documents without a recognisable language go first, then exact and near copies;
the rest is sampled towards an even mix and packed.  Every stage is written to
the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.llm import exact_dedup, jobs, language_id, mixing, packing, simhash
from ridewise.llm.common import stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked SimHash fingerprints."""
    return simhash.drop_near_copies(docs, shingle_words=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target mix of sources, languages and topics; scarce ones repeat."""
    return mixing.draw_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in the training sequences.

    ``copy`` numbers the times that the mix has a document, from 1.
    """
    pieces = packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))
    same_piece = Window.partitionBy("doc_id", "piece").orderBy("sequence_id", "offset")
    return pieces.withColumn("copy", F.row_number().over(same_piece))


STAGES = [
    ("language ID", identified),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
