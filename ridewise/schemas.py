"""Schemas of the raw, clean and streaming tables."""

from pyspark.sql import types as T

# The thirteen columns of a raw trip export, in file order.
RAW_TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

RAW_TRIPS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TRIP_COLUMNS])

# The seven columns of the clean ride table, in table order.
CLEAN_TRIP_COLUMNS = (
    "start_time",
    "end_time",
    "start_hour",
    "start_date",
    "start_station_name",
    "rideable_type",
    "member_casual",
)

STATION_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("station", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

STATION_FEED_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

LAG_COUNT = 6
LAG_COLUMNS = tuple(f"lag_{k}" for k in range(1, LAG_COUNT + 1))
