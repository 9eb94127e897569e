"""Jobs on stations: rides given to the nearest one, and stations with the same daily rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators import nearest, rhythms
from ridewise.plans.tables import clean_rides, raw_trips

STATIONLESS_RIDE_ASSIGNMENT_SQL = r"""WITH located AS (
  SELECT *, CAST(start_lat AS DOUBLE) AS lat, CAST(start_lng AS DOUBLE) AS lng,
         regexp_full_match(coalesce(start_station_id, ''), '\s*') AS no_id
  FROM trips_raw WHERE abs(try_cast(start_lat AS DOUBLE)) <= 90 AND abs(try_cast(start_lng AS DOUBLE)) <= 180
), stations AS (
  SELECT start_station_id AS station_id, median(lat) AS to_lat, median(lng) AS to_lng FROM located WHERE NOT no_id GROUP BY ALL
), points AS (
  SELECT DISTINCT lat, lng FROM located WHERE no_id AND trim(coalesce(start_station_name, ''), ' ') = ''
), measured AS (
  SELECT lat, lng, station_id, 2 * 6371000 * asin(sqrt(pow(sin(radians(to_lat - lat) / 2), 2)
         + cos(radians(lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lng - lng) / 2), 2))) AS metres
  FROM points, stations
), ranked AS (SELECT *, min(metres) OVER (PARTITION BY lat, lng) AS least FROM measured
), found AS (
  SELECT lat, lng, min(station_id) AS station_id, arg_min(metres, station_id) AS metres
  FROM ranked WHERE metres < least + 0.01 GROUP BY lat, lng
)
SELECT ride_id, station_id, round(metres, 3) AS distance_m
FROM located LEFT JOIN found USING (lat, lng) WHERE no_id AND trim(coalesce(start_station_name, ''), ' ') = ''"""


def stationless_ride_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that name no start station, each with the nearest station and its distance."""
    return nearest.assign_stations(raw_trips(spark, tables_dir))


def station_rhythm_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four groups of stations with a similar share of rides in each hour of day."""
    return rhythms.group_by_rhythm(rhythms.hourly_profiles(clean_rides(spark, tables_dir)))
