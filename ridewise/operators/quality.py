"""Data-quality reports: repeated ride ids and look-alike station names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.text import station_normal_form
from ridewise.schemas import RAW_TRIP_COLUMNS

STATION = "start_station_name"


def duplicate_ride_ids(raw: DataFrame) -> DataFrame:
    """``(ride_id, lines, distinct_lines)`` for ride ids on two or more raw lines.

    Lines are told apart by a SHA-256 of all thirteen values, nulls marked, so one
    scan and two narrow aggregates do: equal lines fold inside the map tasks, then
    the different ones of an id are counted.
    """
    line = F.to_json(F.struct(*RAW_TRIP_COLUMNS), {"ignoreNullFields": "false"})
    contents = raw.groupBy("ride_id", F.sha2(line, 256).alias("_line")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        contents.groupBy("ride_id")
        .agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
        .where(F.col("lines") >= 2)
    )


def station_name_variants(trips: DataFrame) -> DataFrame:
    """``(normal_name, variant, rides)`` for names sharing a normal form with another name.

    The normal form is the NFC form, lower-cased, without edge white space.
    Rides are aggregated to one row per exact name before the (Python)
    normalization runs, so it sees each distinct name once.
    """
    names = trips.where(F.col(STATION).isNotNull()).groupBy(STATION).agg(F.count(F.lit(1)).alias("rides"))
    normal = names.select(station_normal_form(F.col(STATION)).alias("normal_name"), F.col(STATION).alias("variant"), "rides")
    shared = F.count(F.lit(1)).over(Window.partitionBy("normal_name"))
    return normal.withColumn("_names", shared).where(F.col("_names") >= 2).drop("_names")
