"""Validation of raw trip lines and the typed clean ride table.

A raw line is a clean ride when its start station is present and not blank
after trimming spaces (a tab is not trimmed) and both raw times are present;
an empty time passes.  The test is on the raw text, so a malformed time keeps
its ride with a null parsed time.  Rides are never merged or deduplicated,
and the station name and other copied text are kept exactly as exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions.text import is_blank
from ridewise.functions.time import date_key, hour_of_day, parse_time
from ridewise.schemas import RAW_TRIP_COLUMNS

# Reasons a raw line is rejected, in the order they are checked.
REJECT_REASONS = ("missing_station", "blank_station", "missing_start", "missing_end")


def rejection_reason() -> Column:
    """The first failed check of a raw line, or null for a clean ride."""
    name = F.col("start_station_name")
    return (
        F.when(name.isNull(), F.lit("missing_station"))
        .when(is_blank(name), F.lit("blank_station"))
        .when(F.col("started_at").isNull(), F.lit("missing_start"))
        .when(F.col("ended_at").isNull(), F.lit("missing_end"))
    )


def is_valid_trip() -> Column:
    """True for a raw line that passes the station and time checks."""
    name = F.col("start_station_name")
    return (
        name.isNotNull()
        & ~is_blank(name)
        & F.col("started_at").isNotNull()
        & F.col("ended_at").isNotNull()
    )


def valid_trips(raw: DataFrame) -> DataFrame:
    """Raw lines that pass validation, unchanged."""
    return raw.where(is_valid_trip())


def clean_trips(raw: DataFrame) -> DataFrame:
    """Validate raw lines and type them into the seven clean columns."""
    start = parse_time("started_at")
    return valid_trips(raw).select(
        start.alias("start_time"),
        parse_time("ended_at").alias("end_time"),
        hour_of_day(start).alias("start_hour"),
        date_key(start).alias("start_date"),
        "start_station_name",
        "rideable_type",
        "member_casual",
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw lines that fail validation, unchanged, with the reason they failed."""
    reason = rejection_reason()
    return raw.select(*RAW_TRIP_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def unparsable_time_rides(raw: DataFrame) -> DataFrame:
    """Clean rides whose start or end time text did not parse."""
    return (
        valid_trips(raw)
        .select(
            "started_at",
            "ended_at",
            "start_station_name",
            "member_casual",
            parse_time("started_at").alias("start_time"),
            parse_time("ended_at").alias("end_time"),
        )
        .where(F.col("start_time").isNull() | F.col("end_time").isNull())
    )


def null_profile(trips: DataFrame) -> DataFrame:
    """One row: clean rides and the nulls in each typed or copied column."""

    def nulls(c: str) -> Column:
        return F.count_if(F.col(c).isNull()).alias(f"null_{c}")

    return trips.agg(
        F.count(F.lit(1)).alias("rides"),
        nulls("start_time"),
        nulls("end_time"),
        nulls("member_casual"),
        nulls("rideable_type"),
    )


__all__ = [
    "REJECT_REASONS",
    "clean_trips",
    "is_valid_trip",
    "null_profile",
    "rejected_trips",
    "rejection_reason",
    "unparsable_time_rides",
    "valid_trips",
]
