"""Data-quality reports over the raw export and the clean rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators import quality
from ridewise.plans.tables import clean_rides, raw_trips, with_rides

DUPLICATE_RIDE_IDS_SQL = """SELECT ride_id, sum(copies) AS lines, count(*) AS distinct_lines FROM (
  SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
         end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
         count(*) AS copies
  FROM trips_raw GROUP BY ALL
) GROUP BY ride_id HAVING sum(copies) >= 2"""


def duplicate_ride_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride ids on more than one raw line, with line and distinct-content counts."""
    return quality.duplicate_ride_ids(raw_trips(spark, tables_dir))


def station_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station names that differ only by case, edge white space or Unicode form."""
    return quality.station_name_variants(clean_rides(spark, tables_dir))


STATION_NAME_VARIANTS_SQL = with_rides(
    """, names AS (SELECT start_station_name AS variant, count(*) AS rides FROM rides GROUP BY 1),
normal AS (
  SELECT trim(lower(nfc_normalize(variant)), ' ' || chr(9) || chr(13) || chr(10)) AS normal_name, variant, rides
  FROM names
)
SELECT normal_name, variant, rides FROM normal
WHERE normal_name IN (SELECT normal_name FROM normal GROUP BY 1 HAVING count(*) >= 2)"""
)
