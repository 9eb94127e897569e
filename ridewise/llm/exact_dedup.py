"""Find documents with exactly the same text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.common import stored


def sha256(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, in lower-case hex."""
    return F.sha2(text, 256)


def label_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    salts: int = 64,
) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Copies are combined in three steps, each of which compares the full text
    beside its digest: inside a map task (Spark's partial aggregate), among the
    tasks that share a salt, and among the salt winners.  A text that makes up a
    third of all rows is thus one row per map task before it is shuffled.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept``, ``text_sha256`` (the digest).  A null text counts
    as empty; rows that repeat both id and text are one document listed twice
    and get the same label; a null id stays only if its whole group has none.
    Other columns of ``docs`` are ignored, an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_sha256", digest(F.col("text")))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    winners = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    # The text itself is kept only where different texts share a digest.
    texts = F.count(F.lit(1)).over(Window.partitionBy("text_sha256"))
    groups = stored(
        winners.withColumn("texts", texts).select(
            F.col("text_sha256").alias("digest"),
            F.when(F.col("texts") > 1, F.col("text")).alias("content"),
            "keep_id",
            "group_size",
        ),
        "exact-groups",
    )
    labelled = rows.join(
        groups.where("content IS NULL"), F.col("text_sha256") == F.col("digest")
    )
    clashing = groups.where("content IS NOT NULL")
    if not clashing.isEmpty():
        labelled = labelled.unionByName(
            rows.join(
                clashing,
                (F.col("text_sha256") == F.col("digest")) & (F.col("text") == F.col("content")),
            )
        )
    return labelled.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, all columns kept.

    The row with the largest id stays; of several rows with that id and text, any
    one.  Different texts may share an id: each is judged by its own group.
    """
    keep = label_copies(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_keep"), F.col("text_sha256").alias("_keep_digest")
    )
    marked = docs.withColumn("_digest", sha256(F.coalesce(F.col(text_col), F.lit(""))))
    stays = marked[id_col].eqNullSafe(F.col("_keep")) & (F.col("_digest") == F.col("_keep_digest"))
    return marked.join(keep, stays, "left_semi").dropDuplicates([id_col, "_digest"]).select(*docs.columns)
