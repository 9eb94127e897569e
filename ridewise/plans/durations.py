"""Trip duration reports over clean rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators import durations
from ridewise.plans.tables import clean_rides, with_rides

_IN_RANGE_SQL = "seconds > 0 AND seconds <= 7200"

TRIP_DURATIONS_SQL = with_rides(
    f"""SELECT start_time, end_time, start_station_name, member_casual, seconds, seconds / 60.0 AS minutes
FROM rides WHERE {_IN_RANGE_SQL}"""
)


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ride durations of clean rides lasting more than 0 and at most 120 minutes."""
    return durations.trip_durations(clean_rides(spark, tables_dir))


MEAN_TRIP_DURATION_SQL = with_rides(
    f"SELECT count(*) AS rides, sum(seconds) / count(*) / 60.0 AS mean_minutes FROM rides WHERE {_IN_RANGE_SQL}"
)


def mean_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range rides and their mean duration in minutes."""
    return durations.mean_duration(clean_rides(spark, tables_dir))


DURATION_BY_RIDER_TYPE_SQL = with_rides(
    f"""SELECT member_casual, count(*) AS rides, sum(seconds) / count(*) / 60.0 AS mean_minutes
FROM rides WHERE {_IN_RANGE_SQL} GROUP BY member_casual"""
)


def duration_by_rider_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range rides and mean minutes per rider type."""
    return durations.duration_by_rider_type(clean_rides(spark, tables_dir))


DURATION_BY_BIKE_TYPE_SQL = with_rides(
    f"""SELECT rideable_type, count(*) AS rides, sum(seconds) / count(*) / 60.0 AS mean_minutes
FROM rides WHERE {_IN_RANGE_SQL} GROUP BY rideable_type"""
)


def duration_by_bike_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range rides and mean minutes per bike type."""
    return durations.duration_by_bike_type(clean_rides(spark, tables_dir))


DURATION_CLASS_COUNTS_SQL = with_rides(
    """SELECT c.duration_class, count(r.cls) AS rides
FROM (VALUES ('unknown'), ('negative'), ('zero'), ('in_range'), ('over_max')) c(duration_class)
LEFT JOIN (
  SELECT CASE WHEN seconds IS NULL THEN 'unknown' WHEN seconds < 0 THEN 'negative'
              WHEN seconds = 0 THEN 'zero' WHEN seconds <= 7200 THEN 'in_range' ELSE 'over_max' END AS cls
  FROM rides
) r ON r.cls = c.duration_class
GROUP BY c.duration_class"""
)


def duration_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per duration class; all five classes, 0 when empty."""
    return durations.duration_class_counts(clean_rides(spark, tables_dir))


_RANGE_SQL = f"""kept AS (SELECT seconds, member_casual FROM rides WHERE {_IN_RANGE_SQL}),
stats AS (SELECT min(seconds) AS lo, max(seconds) AS hi FROM kept),
binned AS (
  SELECT k.member_casual,
         CASE WHEN s.hi = s.lo THEN 25
              ELSE least(49, CAST(floor((k.seconds - s.lo) * 50 / (s.hi - s.lo)) AS INTEGER)) END AS bin
  FROM kept k, stats s
)"""

TRIP_DURATION_HISTOGRAM_SQL = with_rides(
    f""", {_RANGE_SQL}
SELECT CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN s.hi = s.lo THEN s.lo / 60.0 - 0.5 + b.bin / 50.0
            ELSE (s.lo + b.bin * (s.hi - s.lo) / 50) / 60.0 END AS lower,
       CASE WHEN s.hi = s.lo THEN s.lo / 60.0 - 0.5 + b.bin / 50.0 + 1.0 / 50
            ELSE (s.lo + b.bin * (s.hi - s.lo) / 50) / 60.0 + (s.hi - s.lo) / 3000.0 END AS upper,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS rides
FROM range(50) b(bin), stats s WHERE s.lo IS NOT NULL"""
)


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range durations in 50 equal-width bins over the observed range."""
    return durations.duration_histogram(clean_rides(spark, tables_dir))


DURATION_HISTOGRAM_BY_TYPE_SQL = with_rides(
    f""", {_RANGE_SQL}
SELECT CAST(b.bin AS INTEGER) AS bin, t.member_casual,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin AND x.member_casual IS NOT DISTINCT FROM t.member_casual) AS rides
FROM range(50) b(bin), (SELECT DISTINCT member_casual FROM kept) t"""
)


def duration_histogram_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-bin in-range duration histogram split by rider type."""
    return durations.duration_histogram_by_type(clean_rides(spark, tables_dir))


def trip_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of in-range durations, in minutes."""
    return durations.duration_percentiles(clean_rides(spark, tables_dir))
