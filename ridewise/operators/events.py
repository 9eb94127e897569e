"""Rides beside what else is known of their moment: weather readings and live messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.time import epoch_seconds, hour_start, parse_time
from ridewise.operators.cleaning import valid_trips

RIDE = ("ride_id", "start_station_name", "start_time")


def identified_rides(raw: DataFrame) -> DataFrame:
    """``ride_id, start_station_name, start_time`` of every clean ride."""
    return valid_trips(raw).withColumn("start_time", parse_time("started_at")).select(*RIDE)


def utc_wall_clock(moment: Column | str) -> Column:
    """An instant as a wall clock in UTC shows it, whatever the session's time zone."""
    seconds = (F.unix_micros(moment) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def weather_at_start(rides: DataFrame, readings: DataFrame) -> DataFrame:
    """``rides`` with ``observed_at, temperature_c, precipitation_mm`` of the latest reading before each.

    A reading holds until the next one.  It is repeated for every clock hour in between,
    so rides meet it in a join on the hour, and no ride is compared with all readings.
    Readings of one moment count as one: the lowest temperature and the most rain.
    """
    number = lambda name: F.when(~F.isnan(name), F.col(name))
    moments = (
        readings.where(F.col("observed_at").isNotNull())
        .groupBy("observed_at")
        .agg(F.min(number("temperature_c")).alias("temperature_c"), F.max(number("precipitation_mm")).alias("precipitation_mm"))
    )
    last_ride = F.lit(rides.agg(F.max("start_time")).first()[0]).cast("timestamp_ntz")
    # One city has a few readings an hour, so they fit one task for centuries.
    held = moments.withColumn("_next", F.lead("observed_at").over(Window.orderBy("observed_at")))
    until = F.least(F.coalesce("_next", last_ride), last_ride)
    hours = held.where(F.col("observed_at") <= last_ride).withColumn(
        "_hour", F.explode(F.sequence(hour_start("observed_at"), hour_start(until), F.expr("INTERVAL 1 HOUR")))
    )
    within = (
        (hour_start("start_time") == F.col("_hour"))
        & (F.col("start_time") >= F.col("observed_at"))
        & (F.col("_next").isNull() | (F.col("start_time") < F.col("_next")))
    )
    return rides.join(hours, within, "left").select(*rides.columns, "observed_at", "temperature_c", "precipitation_mm")


def rides_without_message(rides: DataFrame, events: DataFrame, seconds: int = 60) -> DataFrame:
    """``rides`` for which no message of their station came within ``seconds`` of the start.

    Time is cut into spans of ``seconds``; a message is offered to its own span and both
    neighbours, so the join is on station and span, and a busy station is split by time.
    """
    span = lambda time: F.floor(epoch_seconds(time) / seconds)
    messages = (
        events.where(F.col("station").isNotNull() & F.col("event_time").isNotNull())
        .select("station", utc_wall_clock("event_time").alias("_sent"))
        .distinct()
        .withColumn("_span", F.explode(F.sequence(span("_sent") - 1, span("_sent") + 1)))
    )
    reach = F.make_dt_interval(secs=F.lit(seconds))
    confirmed = (
        (F.col("start_station_name") == F.col("station"))
        & (span("start_time") == F.col("_span"))
        & F.col("start_time").between(F.col("_sent") - reach, F.col("_sent") + reach)
    )
    return rides.join(messages, confirmed, "left_anti")


def largest_shift(trips: DataFrame, least_days: int = 7) -> DataFrame:
    """Per station: the day that best splits its daily rides into two levels.

    ``start_station_name, shift_date, mean_before, mean_after``.  Days without rides count
    as 0, and both parts have at least ``least_days`` days.  The split has the smallest
    sum of squared differences from the parts' means; differences under a millionth are
    ties, which go to the earliest day.
    """
    station = Window.partitionBy("start_station_name")
    day = F.col("start_time").cast("date")
    rides = trips.where(F.col("start_time").isNotNull()).groupBy("start_station_name", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    after = F.lead("day").over(station.orderBy("day"))
    # Each day with rides is followed by the quiet days up to the next one.
    daily = rides.withColumn("_until", F.coalesce(F.date_sub(after, 1), F.col("day"))).select(
        "start_station_name", F.posexplode(F.sequence("day", "_until")).alias("_quiet", "day"), "n"
    )
    daily = daily.withColumn("n", F.when(F.col("_quiet") == 0, F.col("n")).otherwise(0))
    earlier = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select(
        "start_station_name",
        F.col("day").alias("shift_date"),
        F.count("n").over(earlier).alias("_days"),
        F.sum("n").over(earlier).alias("_rides"),
        F.count("n").over(station).alias("_all_days"),
        F.sum("n").over(station).alias("_all_rides"),
        F.sum(F.col("n") * F.col("n")).over(station).alias("_squares"),
    ).where((F.col("_days") >= least_days) & (F.col("_all_days") - F.col("_days") >= least_days))
    days, total = F.col("_all_days") - F.col("_days"), F.col("_all_rides") - F.col("_rides")
    error = F.col("_squares") - F.col("_rides") * F.col("_rides") / F.col("_days") - total * total / days
    splits = sums.select(
        "start_station_name",
        "shift_date",
        (F.col("_rides") / F.col("_days")).alias("mean_before"),
        (total / days).alias("mean_after"),
        error.alias("_error"),
    )
    best = splits.withColumn("_least", F.min("_error").over(station)).where(F.col("_error") < F.col("_least") + 1e-6)
    first = best.groupBy("start_station_name").agg(F.min(F.struct("shift_date", "mean_before", "mean_after")).alias("s"))
    return first.select("start_station_name", "s.*")
