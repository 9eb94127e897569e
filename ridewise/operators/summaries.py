"""Small stored summaries of rides per day, kept up to date as export files arrive."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions.time import duration_seconds
from ridewise.sources.storage import hadoop_files
from ridewise.sources.trips import bind_raw_columns

MAX_SECONDS = 7200  # of a ride whose duration counts
SKETCH_BITS = 14  # an error of about 0.8 %; a day's sketch takes 16 KB at most
DAILY_COLUMNS = ("rides", "timed_rides", "total_seconds")


def daily_station_rides(trips: DataFrame) -> DataFrame:
    """``start_date, start_station_name, rides, timed_rides, total_seconds`` of clean rides."""
    seconds = duration_seconds("start_time", "end_time")
    timed = (seconds > 0) & (seconds <= MAX_SECONDS)
    return trips.groupBy("start_date", "start_station_name").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(timed).alias("timed_rides"),
        F.coalesce(F.sum(F.when(timed, seconds)), F.lit(0)).cast("long").alias("total_seconds"),
    )


class DailySummary:
    """Rides per day and station in ``folder``, loaded file by file.

    Each load writes the days that its new files touch, merged with what was stored of
    them, to a folder of its own, and then a small index: which files are loaded, and
    which load holds each day.  The index is what makes a load count: one that fails
    before it leaves no trace, and is simply repeated.  One load runs at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _loads(self) -> list[str]:
        """Finished loads, oldest first: those whose index is complete."""
        files, done = hadoop_files(self.spark, f"{self.folder}/index/load-*/_SUCCESS")
        return sorted(status.getPath().getParent().getName() for status in files.globStatus(done) or [])

    def _index(self, loads: list[str]) -> DataFrame:
        """``kind, name, load``: a ``file`` that is loaded, or a ``day`` and the load that holds it."""
        if not loads:
            return self.spark.createDataFrame([], "kind string, name string, load string")
        return self.spark.read.schema("kind string, name string, load string").parquet(f"{self.folder}/index/{loads[-1]}")

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """The summary, or its rows for the given ``start_date`` values."""
        loads = self._loads()
        held = self._index(loads).where("kind = 'day'").select(F.col("name").alias("_day"), F.col("load").alias("_load"))
        if days is not None:
            held = held.join(days.select(F.col("start_date").alias("_wanted")), F.col("_day").eqNullSafe(F.col("_wanted")), "left_semi")
        schema = "start_date string, start_station_name string, rides long, timed_rides long, total_seconds long"
        used = [r[0] for r in held.select("_load").distinct().collect()]
        if not used:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*(f"{self.folder}/days/{load}" for load in used))
        load = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return (
            rows.withColumn("_from", load)
            .join(held, F.col("start_date").eqNullSafe(F.col("_day")) & (F.col("_from") == F.col("_load")), "left_semi")
            .drop("_from")
        )

    def load(self, export: str, clean: Callable[[DataFrame], DataFrame]) -> int:
        """Add the files under ``export`` that are not loaded yet; returns how many there were.

        ``clean`` turns raw trip lines into clean rides.
        """
        loads = self._loads()
        index = self._index(loads)
        offered = self.spark.createDataFrame([(f,) for f in self.spark.read.parquet(export).inputFiles()], "name string")
        new = [r[0] for r in offered.join(index.where("kind = 'file'"), "name", "left_anti").distinct().collect()]
        if not new:
            return 0
        # A failed attempt leaves folders that no finished index names.
        name = f"load-{time.time_ns():020d}-{uuid.uuid4().hex}"
        fresh = daily_station_rides(clean(bind_raw_columns(self.spark.read.parquet(*new)))).persist()
        touched = fresh.select("start_date").distinct()
        merged = fresh.unionByName(self.read(touched)).groupBy("start_date", "start_station_name")
        merged.agg(*(F.sum(c).alias(c) for c in DAILY_COLUMNS)).write.parquet(f"{self.folder}/days/{name}")
        days = touched.select(F.lit("day").alias("kind"), F.col("start_date").alias("name"), F.lit(name).alias("load"))
        moved = (F.col("i.kind") == F.col("d.kind")) & F.col("i.name").eqNullSafe(F.col("d.name"))
        kept = index.alias("i").join(days.alias("d"), moved, "left_anti")
        files = self.spark.createDataFrame([("file", file, name) for file in new], index.schema)
        kept.unionByName(days).unionByName(files).coalesce(1).write.parquet(f"{self.folder}/index/{name}")
        fresh.unpersist()
        return len(new)


def daily_sketches(trips: DataFrame) -> DataFrame:
    """``start_date, sketch``: the stations in use on each day, in a form that can be merged."""
    dated = trips.where(F.col("start_date").isNotNull())
    return dated.groupBy("start_date").agg(F.hll_sketch_agg("start_station_name", SKETCH_BITS).alias("sketch"))


def stations_in_ranges(sketches: DataFrame) -> DataFrame:
    """``from_date, to_date, stations`` for every range between two days of :func:`daily_sketches`.

    For each first day, the later days' sketches are merged one after the other.
    """
    first = sketches.select(F.col("start_date").alias("from_date"))
    later = sketches.withColumnRenamed("start_date", "to_date")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sketch").over(so_far)
    return first.join(later, F.col("from_date") <= F.col("to_date")).select(
        "from_date", "to_date", F.hll_sketch_estimate(merged).alias("stations")
    )
