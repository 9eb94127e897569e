"""Jobs on days: stored daily summaries, shifts in demand, and rides beside weather and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators import events, summaries
from ridewise.operators.cleaning import clean_trips
from ridewise.plans.tables import clean_rides, raw_trips, table_path, with_rides
from ridewise.sources.storage import run_dir

FEED_DAY = "2025-01-31"  # the day that the station feed covers

_IDENTIFIED_RIDES_SQL = """SELECT ride_id, start_station_name,
    CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?')
         THEN try_cast(started_at AS TIMESTAMP) END AS start_time
  FROM trips_raw WHERE trim(start_station_name, ' ') <> '' AND started_at IS NOT NULL AND ended_at IS NOT NULL"""


INCREMENTAL_DAILY_LOAD_SQL = with_rides(
    """SELECT start_date, start_station_name, count(*) AS rides,
  count(*) FILTER (WHERE seconds > 0 AND seconds <= 7200) AS timed_rides,
  CAST(coalesce(sum(seconds) FILTER (WHERE seconds > 0 AND seconds <= 7200), 0) AS BIGINT) AS total_seconds
FROM rides GROUP BY start_date, start_station_name"""
)


def incremental_daily_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Rides per day and station, brought up to date with the export files not loaded before.

    ``folder`` keeps the summary between loads; without it a new one is started.
    """
    summary = summaries.DailySummary(spark, folder or run_dir(spark, "daily-summary"))
    summary.load(table_path(tables_dir, "trips_raw"), clean_trips)
    return summary.read()


def stations_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of stations in use between any two days, from one stored summary per day."""
    folder = run_dir(spark, "station-sketches")
    summaries.daily_sketches(clean_rides(spark, tables_dir)).write.parquet(folder)
    return summaries.stations_in_ranges(spark.read.parquet(folder))


LARGEST_DEMAND_SHIFT_SQL = with_rides(
    """, counted AS (
  SELECT start_station_name AS s, CAST(start_time AS DATE) AS day, count(*) AS n FROM rides WHERE start_time IS NOT NULL GROUP BY ALL
), days AS (
  SELECT s, unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY))::DATE AS day
  FROM counted GROUP BY s
), series AS (SELECT s, day, coalesce(n, 0) AS n FROM days LEFT JOIN counted USING (s, day)
), splits AS (
  SELECT a.s, a.day AS shift_date, avg(b.n) FILTER (WHERE b.day < a.day) AS before, avg(b.n) FILTER (WHERE b.day >= a.day) AS after,
         var_pop(b.n) FILTER (WHERE b.day < a.day) * count(*) FILTER (WHERE b.day < a.day)
       + var_pop(b.n) FILTER (WHERE b.day >= a.day) * count(*) FILTER (WHERE b.day >= a.day) AS error
  FROM series a JOIN series b USING (s) GROUP BY a.s, a.day
  HAVING count(*) FILTER (WHERE b.day < a.day) >= 7 AND count(*) FILTER (WHERE b.day >= a.day) >= 7
), ranked AS (SELECT *, min(error) OVER (PARTITION BY s) AS least FROM splits)
SELECT s AS start_station_name, min(shift_date) AS shift_date, arg_min(before, shift_date) AS mean_before,
       arg_min(after, shift_date) AS mean_after
FROM ranked WHERE error < least + 0.000001 GROUP BY s"""
)


def largest_demand_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each station's daily demand changed most."""
    return events.largest_shift(clean_rides(spark, tables_dir))


RIDE_WEATHER_SQL = f"""WITH r AS ({_IDENTIFIED_RIDES_SQL}), w AS (
  SELECT observed_at, min(temperature_c) FILTER (WHERE NOT isnan(temperature_c)) AS temperature_c,
         max(precipitation_mm) FILTER (WHERE NOT isnan(precipitation_mm)) AS precipitation_mm
  FROM weather GROUP BY observed_at
)
SELECT r.ride_id, r.start_station_name, r.start_time, w.observed_at, w.temperature_c, w.precipitation_mm
FROM r ASOF LEFT JOIN w ON r.start_time >= w.observed_at"""


def ride_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean ride with the latest weather reading before it began."""
    readings = spark.read.parquet(table_path(tables_dir, "weather"))
    return events.weather_at_start(events.identified_rides(raw_trips(spark, tables_dir)), readings)


RIDES_MISSING_FROM_FEED_SQL = f"""SELECT * FROM ({_IDENTIFIED_RIDES_SQL}) r
WHERE CAST(start_time AS DATE) = DATE '{FEED_DAY}' AND NOT EXISTS (
  SELECT 1 FROM station_events e WHERE e.station = r.start_station_name
    AND abs(epoch_us(e.event_time) - epoch_us(r.start_time)) <= 60000000)"""


def rides_missing_from_feed(spark: SparkSession, tables_dir: str, day: str = FEED_DAY) -> DataFrame:
    """Clean rides of the feed's day that no message of their station reports."""
    rides = events.identified_rides(raw_trips(spark, tables_dir))
    on_day = rides.where(F.col("start_time").cast("date") == F.lit(day).cast("date"))
    return events.rides_without_message(on_day, spark.read.parquet(table_path(tables_dir, "station_events")))
