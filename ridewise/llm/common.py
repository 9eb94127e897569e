"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.sources.storage import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows reads the written table, so a lost executor costs at most the
    tasks it was running, and Spark knows the table's true size.
    """
    path = run_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gapless_rank(
    df: DataFrame, keys: Sequence[str], order: Column, name: str = "position", salts: int = 64
) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in no promised order.

    A key may hold most of the rows, so no task ever sees a whole key: rows are
    numbered within (key, salt), and a small table of counts, one row per key
    and salt, gives each salt its offset.  ``order`` spreads the rows over the
    salts and must be (nearly) unique.  Null keys form a key of their own.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(order), F.lit(salts)).cast("int"))
    counts = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *(F.col(k).alias(f"_{k}") for k in keys),
        F.col("_salt").alias("_part"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = salted.withColumn(
        "_row", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(order))
    )
    match = F.col("_salt") == F.col("_part")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return numbered.join(offsets, match).select(
        *df.columns, (F.col("_offset") + F.col("_row") - 1).cast("long").alias(name)
    )
