"""The cleaning job: raw trip files to the typed clean table and a quarantine table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridewise.operators.cleaning import clean_trips, rejected_trips
from ridewise.plans.tables import table_path, with_rides
from ridewise.sources import trips as trip_tables
from ridewise.sources.storage import run_dir

DEFAULT_DATABASE = "ridewise"


@dataclass(frozen=True)
class LoadedTables:
    """Names of the tables the cleaning job maintains."""

    raw: str
    clean: str
    rejected: str


def load_trips(
    spark: SparkSession,
    raw_path: str,
    raw_format: str = "csv",
    database: str = DEFAULT_DATABASE,
    database_location: str | None = None,
    write: tuple[str, ...] = ("clean", "rejected"),
) -> LoadedTables:
    """Register the raw files, then write the clean and the rejected tables.

    * creates the database if absent (at ``database_location``, or a new
      folder under the shared folder);
    * registers the raw files anew as an external table, so that every load sees
      the files that are there now (they are never owned or removed);
    * writes ``trips_clean`` (Parquet) with every clean ride, sorted by
      station and start time inside each file so station filters skip row
      groups, and ``trips_rejected`` beside it with every failing line and
      its reason, or only those that ``write`` names.

    Both writes replace all rows: new files are written first, then the table is
    pointed at them, so a failed load leaves the table as it was.
    """
    location = database_location
    if location is None and not spark.catalog.databaseExists(database):
        location = run_dir(spark, "warehouse")
    trip_tables.ensure_database(spark, database, location)
    names = LoadedTables(f"{database}.trips_raw", f"{database}.trips_clean", f"{database}.trips_rejected")
    # External table: dropping it removes only the catalog entry.
    spark.sql(f"DROP TABLE IF EXISTS {names.raw}")
    trip_tables.register_raw_table(spark, names.raw, raw_path, raw_format)
    raw = trip_tables.read_raw_table(spark, names.raw)
    if "clean" in write:
        trip_tables.write_trips(clean_trips(raw), names.clean, sort_by=("start_station_name", "start_time"))
    if "rejected" in write:
        trip_tables.write_trips(rejected_trips(raw), names.rejected)
    return names


CLEAN_TRIP_LOAD_SQL = with_rides(
    "SELECT start_time, end_time, start_hour, start_date, start_station_name, rideable_type, member_casual FROM rides"
)


def clean_trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean a folder's raw trip table and store it; return the clean table."""
    names = load_trips(spark, table_path(tables_dir, "trips_raw"), raw_format="parquet", write=("clean",))
    return trip_tables.load_trips(spark, names.clean)


REJECTED_TRIP_ROWS_SQL = """SELECT *,
  CASE WHEN start_station_name IS NULL THEN 'missing_station'
       WHEN trim(start_station_name, ' ') = '' THEN 'blank_station'
       WHEN started_at IS NULL THEN 'missing_start'
       WHEN ended_at IS NULL THEN 'missing_end' END AS reason
FROM trips_raw
WHERE start_station_name IS NULL OR trim(start_station_name, ' ') = ''
   OR started_at IS NULL OR ended_at IS NULL"""


def rejected_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a folder's quarantined raw lines with their reasons; return them."""
    names = load_trips(spark, table_path(tables_dir, "trips_raw"), raw_format="parquet", write=("rejected",))
    return spark.table(names.rejected)
