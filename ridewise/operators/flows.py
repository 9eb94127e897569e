"""Where rides go: flows between stations and the bikes each station must hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.text import is_blank
from ridewise.functions.time import date_key, duration_seconds, parse_time
from ridewise.operators.cleaning import valid_trips


def station_pair_flows(raw: DataFrame, max_minutes: int = 120) -> DataFrame:
    """``(start_station_name, end_station_name, rides, mean_minutes)`` per observed pair.

    A null end station is a value of its own.  The mean is over rides of more than
    zero and at most ``max_minutes``, null if a pair has none.
    """
    seconds = duration_seconds(parse_time("started_at"), parse_time("ended_at"))
    in_range = F.when((seconds > 0) & (seconds <= max_minutes * 60), seconds)
    return valid_trips(raw).groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("rides"),
        (F.try_divide(F.sum(in_range).cast("double"), F.count(in_range)) / 60.0).alias("mean_minutes"),
    )


def station_rebalancing_need(raw: DataFrame) -> DataFrame:
    """Departures, arrivals and the bikes a station must hold at midnight, per station and day.

    ``bikes_needed`` is the most by which departures lead arrivals at any moment of
    the day.  Rides are first counted per station and moment, so the running sum
    sees at most one row per moment of a station's day, however busy it is.
    """
    moves = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_name").alias("station"), parse_time("started_at").alias("at"), F.lit(1).alias("out")),
                F.struct(F.col("end_station_name").alias("station"), parse_time("ended_at").alias("at"), F.lit(0).alias("out")),
            )
        ).alias("move")
    ).select("move.*")
    moments = (
        moves.where(F.col("station").isNotNull() & ~is_blank(F.col("station")) & F.col("at").isNotNull())
        .groupBy("station", date_key("at").alias("ride_date"), "at")
        .agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
    )
    so_far = Window.partitionBy("station", "ride_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    lead = F.sum(F.col("departures") - F.col("arrivals")).over(so_far)
    return (
        moments.withColumn("lead", lead)
        .groupBy("station", "ride_date")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.sum(F.col("arrivals") - F.col("departures")).alias("net"),
            F.greatest(F.max("lead"), F.lit(0)).cast("bigint").alias("bikes_needed"),
        )
    )
