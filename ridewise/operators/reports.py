"""Ride count reports over the clean ride table.

Every report is one hash aggregate with a partial (map-side) and a final
phase, so a station or hour holding a large share of the rides is collapsed
inside each task before the shuffle.  Null keys are groups of their own and
text keys are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.time import hour_start

RIDER_TYPES = ("casual", "member")


def _rides() -> Column:
    return F.count(F.lit(1)).alias("rides")


def rides_by_rider_type(trips: DataFrame) -> DataFrame:
    """``(member_casual, rides)``; null is a group, 'Casual' is not 'casual'."""
    return trips.groupBy("member_casual").agg(_rides())


def rider_type_share(trips: DataFrame) -> DataFrame:
    """Rides per rider type and ``pct`` = 100 * rides / all rides.

    The share is taken over the already aggregated rider types, a handful of
    rows, so the unpartitioned total window never sees ride rows.
    """
    counts = rides_by_rider_type(trips)
    total = F.sum("rides").over(Window.partitionBy())
    return counts.select("member_casual", "rides", (F.col("rides") * 100.0 / total).alias("pct"))


def rides_by_hour(trips: DataFrame) -> DataFrame:
    """``(start_hour, rides)`` ordered by hour, null first; empty hours absent."""
    return trips.groupBy("start_hour").agg(_rides()).orderBy(F.col("start_hour").asc_nulls_first())


def rides_by_hour_and_type(trips: DataFrame) -> DataFrame:
    """``(start_hour, member_casual, rides)`` ordered by both keys, nulls first."""
    return (
        trips.groupBy("start_hour", "member_casual")
        .agg(_rides())
        .orderBy(F.col("start_hour").asc_nulls_first(), F.col("member_casual").asc_nulls_first())
    )


def hourly_type_pivot(trips: DataFrame, types: Sequence[str] = RIDER_TYPES) -> DataFrame:
    """``(start_hour, <type>...)``: rides per hour for each listed rider type.

    Missing combinations are 0.  Rides of other rider values count in no
    column but still give their hour a row.  The listed types are fixed, so
    the pivot needs no pass to discover its columns.
    """
    cells = [F.count_if(F.col("member_casual") == F.lit(t)).alias(t) for t in types]
    return trips.groupBy("start_hour").agg(*cells).orderBy(F.col("start_hour").asc_nulls_first())


def rides_by_day(trips: DataFrame) -> DataFrame:
    """``(start_date, rides)`` ordered by day, null first; no calendar clipping."""
    return trips.groupBy("start_date").agg(_rides()).orderBy(F.col("start_date").asc_nulls_first())


def daily_rides_by_type(trips: DataFrame) -> DataFrame:
    """``(start_date, member_casual, rides)``."""
    return trips.groupBy("start_date", "member_casual").agg(_rides())


def rides_by_bike_type(trips: DataFrame) -> DataFrame:
    """``(rideable_type, rides)``."""
    return trips.groupBy("rideable_type").agg(_rides())


def total_rides(trips: DataFrame) -> DataFrame:
    """One row: ``total_rides``."""
    return trips.agg(F.count(F.lit(1)).alias("total_rides"))


def mean_daily_rides(trips: DataFrame) -> DataFrame:
    """One row: ``day_groups`` and ``mean_daily_rides`` over observed start days.

    A null start day counts as a group of its own.  The mean is null when
    there are no rides.
    """
    days = trips.groupBy("start_date").agg(_rides())
    return days.agg(
        F.count(F.lit(1)).alias("day_groups"),
        F.try_divide(F.sum("rides").cast("double"), F.count(F.lit(1))).alias("mean_daily_rides"),
    )


def distinct_stations(trips: DataFrame) -> DataFrame:
    """Distinct non-null start station names, exact text."""
    return trips.where(F.col("start_station_name").isNotNull()).select("start_station_name").distinct()


def station_daily_rides(trips: DataFrame) -> DataFrame:
    """``(start_station_name, start_date, rides)``; a null day is a group."""
    return trips.groupBy("start_station_name", "start_date").agg(_rides())


def station_hour_profile(trips: DataFrame) -> DataFrame:
    """``(start_station_name, start_hour, rides)``; a null hour is a group."""
    return trips.groupBy("start_station_name", "start_hour").agg(_rides())


def station_rider_mix(trips: DataFrame, types: Sequence[str] = RIDER_TYPES) -> DataFrame:
    """Per station: all rides, rides per listed rider type and the casual share."""
    cells = [F.count_if(F.col("member_casual") == F.lit(t)).alias(t) for t in types]
    mixed = trips.groupBy("start_station_name").agg(_rides(), *cells)
    if "casual" in types:
        mixed = mixed.withColumn("casual_pct", F.col("casual") * 100.0 / F.col("rides"))
    return mixed


def rides_by_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """``(iso_weekday, start_hour, rides)``: the weekly rhythm (1 = Monday .. 7 = Sunday).

    Rides without a parsed start form the (null, null) group.
    """
    weekday = (F.weekday(F.col("start_time")) + 1).alias("iso_weekday")
    return trips.groupBy(weekday, "start_hour").agg(_rides())


def hourly_system_demand(trips: DataFrame) -> DataFrame:
    """``(hour_ts, rides)``: rides per clock hour over all stations, null hour included."""
    return trips.groupBy(hour_start("start_time").alias("hour_ts")).agg(_rides())


# What each grouping set of ``report_counts`` counts rides by.
REPORT_SETS = {
    "station": ("start_station_name",),
    "hour_and_type": ("start_hour", "member_casual"),
    "day": ("start_date",),
    "length": ("length",),
}
_REPORT_KEYS = tuple(key for keys in REPORT_SETS.values() for key in keys)


def report_counts(trips: DataFrame, max_minutes: int = 120) -> DataFrame:
    """Rides by station, by hour and rider type, by day, and by in-range length.

    One scan and one aggregate with four grouping sets.  Each set has few groups,
    so a task folds its rides to a small table before the shuffle.  The length is
    in whole seconds, null for rides out of range (over 0 and at most
    ``max_minutes`` are in).  Split the result with :func:`report_part`.
    """
    seconds = F.unix_timestamp("end_time") - F.unix_timestamp("start_time")
    length = F.when((seconds > 0) & (seconds <= max_minutes * 60), seconds)
    rows = trips.withColumn("length", length).select(*_REPORT_KEYS)
    return rows.groupingSets([list(keys) for keys in REPORT_SETS.values()], *_REPORT_KEYS).agg(
        _rides(), F.grouping_id().alias("_set")
    )


def report_part(counts: DataFrame, name: str) -> DataFrame:
    """One of the ``REPORT_SETS`` of a :func:`report_counts` result, with ``rides``."""
    keys = REPORT_SETS[name]
    left_out = sum(1 << i for i, key in enumerate(reversed(_REPORT_KEYS)) if key not in keys)
    return counts.where(F.col("_set") == left_out).select(*keys, "rides")


def _totals(part: DataFrame, key: str) -> DataFrame:
    return part.groupBy(key).agg(F.sum("rides").alias("rides"))


def _busiest(counts: DataFrame, k: int) -> DataFrame:
    station = F.col("start_station_name")
    return report_part(counts, "station").where(station.isNotNull()).orderBy(F.desc("rides"), station.asc()).limit(k)


def count_reports(counts: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The ride-count reports of the report job, from :func:`report_counts`."""
    hourly = report_part(counts, "hour_and_type")
    first_null = lambda key: F.col(key).asc_nulls_first()
    return {
        "top_start_stations": _busiest(counts, k),
        "rides_by_rider_type": _totals(hourly, "member_casual"),
        "rides_by_hour": _totals(hourly, "start_hour").orderBy(first_null("start_hour")),
        "rides_by_hour_and_type": hourly.orderBy(first_null("start_hour"), first_null("member_casual")),
        "rides_by_day": report_part(counts, "day").orderBy(first_null("start_date")),
    }


def count_summary(counts: DataFrame) -> DataFrame:
    """One row: total rides, day groups, daily mean, mean in-range minutes, busiest station.

    The busiest station (most rides, ties to the smaller name) and the mean length
    enter as scalar subqueries over their small tables.
    """
    top = _busiest(counts, 1).select(F.struct("start_station_name", "rides").alias("top")).scalar()
    lengths = report_part(counts, "length").where(F.col("length").isNotNull())
    seconds = F.sum(F.col("length") * F.col("rides")).cast("double")
    minutes = lengths.agg((F.try_divide(seconds, F.sum("rides")) / 60.0).alias("minutes")).scalar()
    return (
        report_part(counts, "day")
        .agg(
            F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("total_rides"),
            F.count(F.lit(1)).alias("day_groups"),
            F.try_divide(F.sum("rides").cast("double"), F.count(F.lit(1))).alias("mean_daily_rides"),
        )
        .withColumns({"mean_trip_minutes": minutes, "_top": top})
        .select(
            "total_rides",
            "day_groups",
            "mean_daily_rides",
            "mean_trip_minutes",
            F.col("_top.start_station_name").alias("top_station"),
            F.col("_top.rides").alias("top_station_rides"),
        )
    )
