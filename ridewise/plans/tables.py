"""Table locations and the shared clean-ride definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators.cleaning import clean_trips
from ridewise.sources.trips import load_trips, read_target_stations, read_trips_parquet

# Session setting that names a clean table written earlier, for jobs to start from.
CLEAN_TABLE = "spark.ridewise.cleanTable"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip export, thirteen string columns."""
    return read_trips_parquet(spark, table_path(tables_dir, "trips_raw"))


def clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rides: a stored clean table if the session names one, else the raw export cleaned."""
    table = spark.conf.get(CLEAN_TABLE, None)
    return load_trips(spark, table) if table else clean_trips(raw_trips(spark, tables_dir))


def target_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stations chosen for forecasting."""
    return read_target_stations(spark, table_path(tables_dir, "target_stations"))


# Clean rides in DuckDB SQL: the same validation and typing as
# ``clean_trips``, plus the derived hour, hour start and whole-second
# duration used by many reports.
CLEAN_RIDES_SQL = r"""
clean AS (
  SELECT
    CASE WHEN regexp_full_match(started_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?')
         THEN try_cast(started_at AS TIMESTAMP) END AS start_time,
    CASE WHEN regexp_full_match(ended_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3})?')
         THEN try_cast(ended_at AS TIMESTAMP) END AS end_time,
    started_at, ended_at, start_station_name, rideable_type, member_casual
  FROM trips_raw
  WHERE start_station_name IS NOT NULL AND trim(start_station_name, ' ') <> ''
    AND started_at IS NOT NULL AND ended_at IS NOT NULL
),
rides AS (
  SELECT start_time, end_time,
    CAST(hour(start_time) AS INTEGER) AS start_hour,
    strftime(start_time, '%Y%m%d') AS start_date,
    start_station_name, rideable_type, member_casual,
    date_trunc('hour', start_time) AS hour_ts,
    CAST(epoch(date_trunc('second', end_time)) - epoch(date_trunc('second', start_time)) AS BIGINT) AS seconds
  FROM clean
)"""


def with_rides(body: str) -> str:
    """A DuckDB query over the clean rides CTE (``rides``)."""
    return f"WITH {CLEAN_RIDES_SQL}\n{body}"
