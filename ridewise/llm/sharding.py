"""Spread documents over shards through a fixed set of virtual slots.

Records are hashed into thousands of slots; a small versioned table says which
shard holds each slot.  Rebalancing edits that table, so only the slots that it
names move, and readers find any record by its hash and the table's version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.common import gapless_rank, stored
from ridewise.sources.storage import hadoop_files, run_dir

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; equal keys share a slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame, size: str = "size") -> DataFrame:
    """Bytes per ``virtual_slot``, combined inside the map tasks first."""
    return rows.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"))


def _place(state: Column, slot: Column) -> Column:
    """Put one slot where it evens out the shards' loads."""
    loads, here = state["loads"], slot["shard"]
    lightest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
    moves = (here < 0) | (F.array_min(loads) + slot["bytes"] < F.get(loads, here))
    shard = F.when(moves, lightest).otherwise(here)
    return F.struct(
        F.transform(
            loads,
            lambda load, i: load
            + F.when(i == shard, slot["bytes"]).otherwise(F.lit(0))
            - F.when(i == here, slot["bytes"]).otherwise(F.lit(0)),
        ).alias("loads"),
        F.concat(
            state["placed"],
            F.array(F.struct(slot["bytes"].alias("bytes"), slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))),
        ).alias("placed"),
    )


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``virtual_slot, bytes, shard, version``.

    Slots are taken from the largest to the smallest.  One without a shard goes to
    the lightest shard; one that has a shard moves there only if that leaves the
    two more even, so an edit moves few slots.  ``current`` is the map before, if
    any; it may have fewer shards, or more, whose slots are then placed anew.  Slots without records have no row.  The fold
    runs over one array of slots, whose number is fixed whatever the corpus.
    """
    if current is None:
        placed = sizes.select("virtual_slot", "bytes", F.lit(-1).alias("shard"))
        version = F.lit(1)
    else:
        old = current.select("virtual_slot", "shard")
        placed = sizes.join(old, "virtual_slot", "left").select(
            "virtual_slot", "bytes", F.when(F.col("shard") < shards, F.col("shard")).otherwise(-1).alias("shard")
        )
        version = F.lit(current.agg(F.max("version")).first()[0] + 1)
    slots = placed.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("slots"))
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.aggregate(
            F.filter("slots", lambda x: x["shard"] == shard), F.lit(0).cast("long"), lambda total, x: total + x["bytes"]
        ),
    )
    nothing = F.expr("cast(array() as array<struct<bytes:bigint,virtual_slot:int,shard:int>>)")
    folded = slots.select(
        F.explode(
            F.aggregate(
                "slots", F.struct(loads.alias("loads"), nothing.alias("placed")), _place, lambda state: state["placed"]
            )
        ).alias("s")
    )
    return folded.select("s.virtual_slot", "s.bytes", "s.shard", version.alias("version"))


def save_slot_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version of the slot map to ``folder``; earlier versions stay readable."""
    slot_map.coalesce(1).write.partitionBy("version").mode("append").parquet(folder)


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the slot map; by default the latest."""
    versions = spark.read.parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select(
        "virtual_slot", "bytes", "shard", F.col("version").cast("int").alias("version")
    )


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", map_folder: str | None = None
) -> DataFrame:
    """The shard of every document, and its place there.

    Documents are hashed by their text, so equal texts stay together; shards get
    nearly equal bytes.  Columns: ``doc_id``, ``size`` (UTF-8 bytes and one more
    for the separator), ``text_crc32``, ``virtual_slot``, ``shard``, ``slot`` (the
    place in its shard, from 0 without gaps), ``map_version``.  A null text counts
    as empty; a repeated row takes a place of its own.  The slot map is stored in
    ``map_folder``: a map found there is edited, and one is started where there is none.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            slot_of(text).alias("virtual_slot"),
        ),
        "sharded-rows",
    )
    before = None
    if map_folder is not None:
        files, path = hadoop_files(spark, map_folder)
        before = read_slot_map(spark, map_folder) if files.exists(path) else None
    folder = map_folder or run_dir(spark, "llm", "slot-map")
    save_slot_map(assign_slots(slot_sizes(rows), shards, before), folder)
    slot_map = read_slot_map(spark, folder).select("virtual_slot", "shard", F.col("version").alias("map_version"))
    return gapless_rank(rows.join(slot_map, "virtual_slot"), ["shard"], F.col("doc_id"), name="slot", salts=SLOTS).select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", "slot", "map_version"
    )
