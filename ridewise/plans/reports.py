"""Offline ride reports over the clean rides of a raw trip export."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators import cleaning, durations, ranking, reports
from ridewise.plans import load
from ridewise.plans.tables import clean_rides, raw_trips, table_path, target_stations, with_rides
from ridewise.sources import trips as trip_tables
from ridewise.sources.storage import run_dir, shared_dir

# --- ride counts -----------------------------------------------------------

TOTAL_RIDES_SQL = with_rides("SELECT count(*) AS total_rides FROM rides")


def total_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of clean rides, repeated rows counted each time."""
    return reports.total_rides(clean_rides(spark, tables_dir))


RIDES_BY_RIDER_TYPE_SQL = with_rides(
    "SELECT member_casual, count(*) AS rides FROM rides GROUP BY member_casual"
)


def rides_by_rider_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per exact rider type value, null a group."""
    return reports.rides_by_rider_type(clean_rides(spark, tables_dir))


RIDER_TYPE_SHARE_SQL = with_rides(
    """SELECT member_casual, count(*) AS rides,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM rides GROUP BY member_casual"""
)


def rider_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rider type's rides and percentage share of all clean rides."""
    return reports.rider_type_share(clean_rides(spark, tables_dir))


RIDES_BY_HOUR_SQL = with_rides(
    "SELECT start_hour, count(*) AS rides FROM rides GROUP BY start_hour ORDER BY start_hour NULLS FIRST"
)


def rides_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per start hour of day, null hour first."""
    return reports.rides_by_hour(clean_rides(spark, tables_dir))


RIDES_BY_HOUR_AND_TYPE_SQL = with_rides(
    """SELECT start_hour, member_casual, count(*) AS rides FROM rides
GROUP BY start_hour, member_casual ORDER BY start_hour NULLS FIRST, member_casual NULLS FIRST"""
)


def rides_by_hour_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per start hour and rider type."""
    return reports.rides_by_hour_and_type(clean_rides(spark, tables_dir))


HOURLY_TYPE_PIVOT_SQL = with_rides(
    """SELECT start_hour,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual,
       count(*) FILTER (WHERE member_casual = 'member') AS member
FROM rides GROUP BY start_hour ORDER BY start_hour NULLS FIRST"""
)


def hourly_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casual and member rides side by side for each start hour."""
    return reports.hourly_type_pivot(clean_rides(spark, tables_dir))


RIDES_BY_DAY_SQL = with_rides(
    "SELECT start_date, count(*) AS rides FROM rides GROUP BY start_date ORDER BY start_date NULLS FIRST"
)


def rides_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per start day, null first, no calendar clipping."""
    return reports.rides_by_day(clean_rides(spark, tables_dir))


DAILY_RIDES_BY_TYPE_SQL = with_rides(
    "SELECT start_date, member_casual, count(*) AS rides FROM rides GROUP BY start_date, member_casual"
)


def daily_rides_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per start day and rider type."""
    return reports.daily_rides_by_type(clean_rides(spark, tables_dir))


RIDES_BY_BIKE_TYPE_SQL = with_rides(
    "SELECT rideable_type, count(*) AS rides FROM rides GROUP BY rideable_type"
)


def rides_by_bike_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per bike type."""
    return reports.rides_by_bike_type(clean_rides(spark, tables_dir))


MEAN_DAILY_RIDES_SQL = with_rides(
    """SELECT count(*) AS day_groups, sum(rides) / count(*) AS mean_daily_rides
FROM (SELECT start_date, count(*) AS rides FROM rides GROUP BY start_date)"""
)


def mean_daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clean rides per observed start day (a null day is one group)."""
    return reports.mean_daily_rides(clean_rides(spark, tables_dir))


STATION_DIRECTORY_SQL = with_rides("SELECT DISTINCT start_station_name FROM rides")


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct start station names of clean rides, the list a live feed draws from."""
    return reports.distinct_stations(clean_rides(spark, tables_dir))


STATION_DAILY_RIDES_SQL = with_rides(
    "SELECT start_station_name, start_date, count(*) AS rides FROM rides GROUP BY 1, 2"
)


def station_daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per station per start day."""
    return reports.station_daily_rides(clean_rides(spark, tables_dir))


STATION_HOUR_PROFILE_SQL = with_rides(
    "SELECT start_station_name, start_hour, count(*) AS rides FROM rides GROUP BY 1, 2"
)


def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per station and hour of day: each station's daily rhythm."""
    return reports.station_hour_profile(clean_rides(spark, tables_dir))


STATION_RIDER_MIX_SQL = with_rides(
    """SELECT start_station_name, count(*) AS rides,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual,
       count(*) FILTER (WHERE member_casual = 'member') AS member,
       100.0 * count(*) FILTER (WHERE member_casual = 'casual') / count(*) AS casual_pct
FROM rides GROUP BY start_station_name"""
)


def station_rider_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: rides, member and casual rides, and the casual share."""
    return reports.station_rider_mix(clean_rides(spark, tables_dir))


RIDES_BY_WEEKDAY_AND_HOUR_SQL = with_rides(
    "SELECT CAST(isodow(start_time) AS INTEGER) AS iso_weekday, start_hour, count(*) AS rides FROM rides GROUP BY 1, 2"
)


def rides_by_weekday_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides per ISO weekday and start hour: commuting versus leisure rhythm."""
    return reports.rides_by_weekday_and_hour(clean_rides(spark, tables_dir))


HOURLY_SYSTEM_DEMAND_SQL = with_rides("SELECT hour_ts, count(*) AS rides FROM rides GROUP BY hour_ts")


def hourly_system_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride starts per clock hour across all stations."""
    return reports.hourly_system_demand(clean_rides(spark, tables_dir))


# --- busiest stations ------------------------------------------------------

TOP_START_STATIONS_SQL = with_rides(
    """SELECT start_station_name, count(*) AS rides FROM rides
GROUP BY start_station_name ORDER BY rides DESC, start_station_name LIMIT 10"""
)


def top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten start stations with the most clean rides."""
    return ranking.top_stations(clean_rides(spark, tables_dir), 10)


_TOP_PER_GROUP_SQL = """SELECT {g}, CAST(rank AS INTEGER) AS rank, start_station_name, rides FROM (
  SELECT {g}, start_station_name, rides,
         row_number() OVER (PARTITION BY {g} ORDER BY rides DESC, start_station_name) AS rank
  FROM (SELECT {g}, start_station_name, count(*) AS rides FROM rides GROUP BY 1, 2)
) WHERE rank <= 10"""

TOP_STATIONS_BY_DAY_SQL = with_rides(_TOP_PER_GROUP_SQL.format(g="start_date"))


def top_stations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest start stations on each day."""
    return ranking.top_stations_per_group(clean_rides(spark, tables_dir), "start_date", 10)


TOP_STATIONS_BY_HOUR_SQL = with_rides(_TOP_PER_GROUP_SQL.format(g="start_hour"))


def top_stations_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest start stations for each hour of the day."""
    return ranking.top_stations_per_group(clean_rides(spark, tables_dir), "start_hour", 10)


PEAK_HOUR_BY_STATION_SQL = with_rides(
    """SELECT start_station_name, start_hour AS peak_hour, rides FROM (
  SELECT start_station_name, start_hour, rides,
         row_number() OVER (PARTITION BY start_station_name ORDER BY rides DESC, start_hour) AS rn
  FROM (SELECT start_station_name, start_hour, count(*) AS rides FROM rides
        WHERE start_hour IS NOT NULL GROUP BY 1, 2)
) WHERE rn = 1"""
)


def peak_hour_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's busiest hour of day and its rides."""
    return ranking.peak_hour_by_station(clean_rides(spark, tables_dir))


_BUSIEST_SQL = "(SELECT start_station_name FROM rides GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
_CLEAN_COLUMNS_SQL = (
    "start_time, end_time, start_hour, start_date, start_station_name, rideable_type, member_casual"
)

BUSIEST_STATION_TRIPS_SQL = with_rides(
    f"SELECT {_CLEAN_COLUMNS_SQL} FROM rides WHERE start_station_name IN {_BUSIEST_SQL}"
)


def busiest_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rides of the single busiest start station, the forecast target."""
    return ranking.busiest_station_trips(clean_rides(spark, tables_dir), 1)


STATION_TRIPS_SQL = with_rides(
    f"""SELECT {_CLEAN_COLUMNS_SQL} FROM rides
WHERE start_station_name IN (SELECT station_name FROM target_stations)"""
)


def station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rides starting at any listed target station."""
    return ranking.station_trips(clean_rides(spark, tables_dir), target_stations(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct start station names (HyperLogLog++)."""
    return ranking.approx_distinct_stations(clean_rides(spark, tables_dir))


def approx_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ten busiest start stations, with bounded memory per task."""
    return ranking.approx_top_stations(clean_rides(spark, tables_dir), 10)


# --- the report job --------------------------------------------------------

TRIP_REPORT_SUMMARY_SQL = with_rides(
    f"""SELECT
  (SELECT count(*) FROM rides) AS total_rides,
  (SELECT count(*) FROM (SELECT start_date FROM rides GROUP BY 1)) AS day_groups,
  (SELECT count(*) FROM rides) / (SELECT count(*) FROM (SELECT start_date FROM rides GROUP BY 1)) AS mean_daily_rides,
  (SELECT sum(seconds) / count(*) / 60.0 FROM rides WHERE seconds > 0 AND seconds <= 7200) AS mean_trip_minutes,
  {_BUSIEST_SQL} AS top_station,
  (SELECT count(*) FROM rides WHERE start_station_name = {_BUSIEST_SQL}) AS top_station_rides"""
)


def report_tables(counts: DataFrame) -> dict[str, DataFrame]:
    """The six ride reports: top stations, rider types, hours, durations, hours by type, days.

    All are read from one :func:`~ridewise.operators.reports.report_counts` table.
    """
    lengths = reports.report_part(counts, "length").where(F.col("length").isNotNull())
    tables = reports.count_reports(counts, 10)
    tables["trip_duration_histogram"] = durations.histogram_from_lengths(lengths.withColumnRenamed("length", "seconds"))
    order = [
        "top_start_stations",
        "rides_by_rider_type",
        "rides_by_hour",
        "trip_duration_histogram",
        "rides_by_hour_and_type",
        "rides_by_day",
    ]
    return {name: tables[name] for name in order}


def write_reports(tables: dict[str, DataFrame], output_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write report tables as Parquet folders under ``output_dir``; returns their paths.

    Each report is small (bounded by stations, hours, days or bins), so it is
    written as a single file.  The writes are submitted from separate threads
    so Spark runs the small jobs side by side.  By default an existing report
    folder is an error; pass ``mode="overwrite"`` to replace it.
    """
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in tables}

    def write(name: str) -> None:
        tables[name].coalesce(1).write.mode(mode).parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    return paths


def _report_counts(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """The report job's counts, written once: all reports read the stored table."""
    shared_dir(spark)
    return reports.report_counts(trips).checkpoint(eager=True)


def trip_report_summary(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the offline report job: write the six reports, return the headline numbers.

    The reports go to ``output_dir``, or else to a new folder under the shared
    one, and their paths are printed.  The rides are scanned once.
    """
    counts = _report_counts(spark, clean_rides(spark, tables_dir))
    for name, path in write_reports(report_tables(counts), output_dir or run_dir(spark, "trip_reports")).items():
        print(f"{name}: {path}")
    return reports.count_summary(counts)


def clean_table_reports(spark: SparkSession, tables_dir: str, clean_table: str | None = None) -> DataFrame:
    """All rows of the six ride reports in one table, answered from the stored clean rides.

    Cleans the folder's raw export and stores it first, unless ``clean_table`` names
    a clean table written earlier.  ``report`` names the report of a row; columns
    that a report lacks are null.
    """
    table = clean_table or load.load_trips(spark, table_path(tables_dir, "trips_raw"), "parquet", write=("clean",)).clean
    tables = report_tables(_report_counts(spark, trip_tables.load_trips(spark, table)))
    merged = None
    for name, rows in tables.items():
        rows = rows.withColumn("report", F.lit(name))
        merged = rows if merged is None else merged.unionByName(rows, allowMissingColumns=True)
    return merged.select(
        "report", "start_station_name", "member_casual", "start_hour", "start_date", "bin", "lower", "upper", "rides"
    )


# --- cleaning and quality --------------------------------------------------

CLEAN_TRIP_NULL_PROFILE_SQL = with_rides(
    """SELECT count(*) AS rides,
       count(*) FILTER (WHERE start_time IS NULL) AS null_start_time,
       count(*) FILTER (WHERE end_time IS NULL) AS null_end_time,
       count(*) FILTER (WHERE member_casual IS NULL) AS null_member_casual,
       count(*) FILTER (WHERE rideable_type IS NULL) AS null_rideable_type
FROM rides"""
)


def clean_trip_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides and the nulls in each typed or copied column."""
    return cleaning.null_profile(clean_rides(spark, tables_dir))


UNPARSABLE_TIME_RIDES_SQL = with_rides(
    """SELECT started_at, ended_at, start_station_name, member_casual, start_time, end_time
FROM clean WHERE start_time IS NULL OR end_time IS NULL"""
)


def unparsable_time_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rides kept despite a start or end time that does not parse."""
    return cleaning.unparsable_time_rides(raw_trips(spark, tables_dir))
