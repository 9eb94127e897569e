"""Busiest stations: top-k overall, per group, approximate, and selections.

Ties are broken by the station name in code point order (Spark compares
strings by their UTF-8 bytes, which is the same order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


STATION = "start_station_name"


def station_counts(trips: DataFrame) -> DataFrame:
    """``(start_station_name, rides)`` over non-null names."""
    return trips.where(F.col(STATION).isNotNull()).groupBy(STATION).agg(F.count(F.lit(1)).alias("rides"))


def top_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with most rides, busiest first, ties by name.

    Planned as a partial and final aggregate followed by a bounded top-k
    (``TakeOrderedAndProject``), never a full sort.
    """
    return station_counts(trips).orderBy(F.desc("rides"), F.asc(STATION)).limit(k)


def busiest_station(trips: DataFrame) -> DataFrame:
    """One row ``(start_station_name, rides)``: the busiest station."""
    return top_stations(trips, 1)


def busiest_station_trips(trips: DataFrame, k: int = 1) -> DataFrame:
    """The rides of the k busiest stations, the forecast target.

    The selection side has at most k rows, so it is broadcast.
    """
    top = F.broadcast(top_stations(trips, k).select(F.col(STATION).alias("_target")))
    return trips.join(top, trips[STATION] == top["_target"], "left_semi")


def station_trips(
    trips: DataFrame, stations: DataFrame | Sequence[str], name_col: str = "station_name"
) -> DataFrame:
    """Rides whose station equals a listed name exactly; a name listed twice selects once.

    ``stations`` is a DataFrame with a ``name_col`` column or a list of
    names.  A list becomes a filter that reaches the scan; a table is semi-joined,
    in the way that its size suggests to Spark.
    """
    if not isinstance(stations, DataFrame):
        return trips.where(F.col(STATION).isin([n for n in stations if n is not None]))
    names = stations.select(F.col(name_col).alias("_target")).where(F.col("_target").isNotNull()).distinct()
    return trips.join(names, trips[STATION] == names["_target"], "left_semi")


def top_stations_per_group(trips: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """``(group, rank, start_station_name, rides)``: the k busiest stations per group.

    Rides are first aggregated to one row per (group, station); the rank
    window then sees at most one row per station in each group, however the
    rides are skewed.
    """
    counts = (
        trips.where(F.col(STATION).isNotNull())
        .groupBy(group_col, STATION)
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    w = Window.partitionBy(group_col).orderBy(F.desc("rides"), F.asc(STATION))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group_col, "rank", STATION, "rides")


def peak_hour_by_station(trips: DataFrame) -> DataFrame:
    """``(start_station_name, peak_hour, rides)``: each station's busiest hour of day.

    Ties go to the earliest hour.  Picked with a max over (rides, -hour)
    structs, which aggregates map-side instead of ranking in a window.
    """
    per_hour = (
        trips.where(F.col("start_hour").isNotNull())
        .groupBy(STATION, "start_hour")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    best = per_hour.groupBy(STATION).agg(
        F.max(F.struct(F.col("rides"), (-F.col("start_hour")).alias("neg_hour"))).alias("best")
    )
    return best.select(
        STATION,
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.rides").alias("rides"),
    )


def approx_distinct_stations(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """One row ``stations``: a HyperLogLog++ estimate of distinct station names."""
    return trips.agg(F.approx_count_distinct(STATION, relative_sd).alias("stations"))


def approx_top_stations(trips: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate k busiest stations with a frequent-items sketch.

    Each task keeps a sketch of at most ``max_items_tracked`` names, so memory
    stays bounded whatever the number of stations; estimates are within about
    3.5 / ``max_items_tracked`` of all rides of the true count.
    """
    sketch = trips.where(F.col(STATION).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(STATION), F.lit(k), F.lit(max_items_tracked)).alias("top")
    )
    return (
        sketch.select(F.inline("top"))
        .select(F.col("item").alias(STATION), F.col("count").cast("bigint").alias("rides"))
        .orderBy(F.desc("rides"), F.asc(STATION))
    )
