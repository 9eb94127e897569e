"""Raw trip exports, the clean ride table and the forecast target list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.schemas import RAW_TRIP_COLUMNS, RAW_TRIPS_SCHEMA
from ridewise.sources.storage import OwnFolders, hadoop_files, run_dir, shared_dir

# CSV dialect of the raw exports: comma separated, double quotes, backslash
# escape, one header line per file.
RAW_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
}

_versions = OwnFolders(keep=2)


def _empty_times_as_text(raw: DataFrame) -> DataFrame:
    # A CSV reader that keeps empty fields as '' lets a ride with an empty
    # time pass the not-null check; Spark reads unquoted empties as null, so
    # restore the empty text for the two time columns.
    return raw.withColumns(
        {c: F.coalesce(F.col(c), F.lit("")) for c in ("started_at", "ended_at")}
    )


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw trip CSV files as the thirteen string columns, by position.

    Empty start and end times read as empty text, not null, so that such
    rides survive cleaning with a null parsed time.  Lines too short to hold
    a column give null for it.
    """
    raw = spark.read.schema(RAW_TRIPS_SCHEMA).options(**RAW_CSV_OPTIONS).csv(path)
    return _empty_times_as_text(raw)


def bind_raw_columns(df: DataFrame) -> DataFrame:
    """Bind the first thirteen columns, by position, to the raw names as strings."""
    if len(df.columns) < len(RAW_TRIP_COLUMNS):
        raise ValueError(
            f"a raw trip table needs {len(RAW_TRIP_COLUMNS)} columns, got {len(df.columns)}"
        )
    return df.select(
        [F.col(f"`{src}`").cast("string").alias(name) for src, name in zip(df.columns, RAW_TRIP_COLUMNS)]
    )


def read_trips_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw trip export stored as Parquet, bound by position."""
    return bind_raw_columns(spark.read.parquet(path))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it is absent."""
    where = f" LOCATION '{_sql_text(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def register_raw_table(
    spark: SparkSession, table: str, path: str, file_format: str = "csv"
) -> None:
    """Make raw files queryable by name without owning them.

    The table is external: dropping it leaves the files in place.  Running it
    again is a no-op.
    """
    options = {"path": path}
    if file_format == "csv":
        options.update(RAW_CSV_OPTIONS)
        columns = ", ".join(f"`{c}` STRING" for c in RAW_TRIP_COLUMNS)
        schema = f"({columns}) "
    else:
        schema = ""
    opts = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {schema}USING {file_format} OPTIONS ({opts})")


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """Scan a registered raw table, bound by position."""
    raw = bind_raw_columns(spark.table(table))
    if _is_csv(spark, table):
        raw = _empty_times_as_text(raw)
    return raw


def _is_csv(spark: SparkSession, table: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").collect()
    return bool(rows) and rows[0]["data_type"].lower() == "csv"


def write_trips(
    trips: DataFrame,
    table: str,
    sort_by: tuple[str, ...] = (),
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write a Parquet table, replacing all of its rows.

    The rows go to a new folder under the shared one, and the table is pointed at it
    once they are all written: a failed write changes nothing, and whoever still
    reads the rows before finds their files.  Of the versions that this session wrote,
    the current one and the one before stay; older ones are removed, so a query on a
    table has the time of one more load to finish.  :func:`unused_versions` lists what
    earlier sessions left.  ``sort_by`` sorts rows inside
    each written file (no shuffle), so Parquet min/max statistics let later
    filters on those columns skip row groups; ``partition_by`` writes one
    folder per value (partition columns then come last in the table).
    """
    spark = trips.sparkSession
    if sort_by:
        trips = trips.sortWithinPartitions(*sort_by)
    path = run_dir(spark, "tables", table)
    trips.write.partitionBy(*partition_by).parquet(path) if partition_by else trips.write.parquet(path)
    location = _sql_text(path)
    if spark.catalog.tableExists(table) and _same_columns(spark.table(table), spark.read.parquet(path)):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    _versions.add(spark, table, path)


def unused_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders with earlier versions of a written table, which may be removed once no query reads them."""
    current = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    files, versions = hadoop_files(spark, f"{shared_dir(spark)}/ridewise/tables/{table}/*")
    found = [status.getPath() for status in files.globStatus(versions) or []]
    return sorted(path.toString() for path in found if path.getName() != current.rstrip("/").rsplit("/", 1)[-1])


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return a.dtypes == b.dtypes


def load_trips(spark: SparkSession, table: str) -> DataFrame:
    """Scan the clean ride table by name."""
    return spark.table(table)


def read_target_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of stations chosen for forecasting (``station_name``)."""
    return spark.read.parquet(path).select(F.col("station_name").cast("string"))


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def write_station_list(stations: DataFrame, path: str, name_col: str = "start_station_name") -> None:
    """Write station names as a text file, one name per line.

    This is the form a bare live feed takes (see
    ``ridewise.streaming.sources.event_stream`` with the ``text`` format).
    The list is one row per station, so it is written as a single file; an
    existing ``path`` is an error.
    """
    stations.select(F.col(name_col).alias("value")).coalesce(1).write.text(path)
