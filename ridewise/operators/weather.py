"""Weather and holidays beside hourly demand samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions.time import date_key, hour_start

WEATHER_COLUMNS = ("temperature_c", "precipitation_mm", "holiday")


def _number(name: str) -> Column:
    """The column without NaN, which would otherwise count as the largest value."""
    return F.when(~F.isnan(name), F.col(name))


def hourly_weather(readings: DataFrame) -> DataFrame:
    """``(hour, temperature_c, precipitation_mm)``: the coldest and wettest reading of each hour.

    Missing values are ignored, so a measure is null only if its whole hour has none.
    """
    return readings.groupBy(hour_start("observed_at").alias("hour")).agg(
        F.min(_number("temperature_c")).alias("temperature_c"),
        F.max(_number("precipitation_mm")).alias("precipitation_mm"),
    )


def add_weather(samples: DataFrame, readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """``samples`` with the weather of their hour and whether their day is a holiday.

    Samples without a temperature or a precipitation are left out.
    """
    weather = hourly_weather(readings).dropna()
    days = holidays.select(F.col("holiday_date").alias("_day")).distinct()
    return (
        samples.join(weather, F.col("hour_ts") == F.col("hour"))
        .join(days, date_key("hour_ts") == F.col("_day"), "left")
        .withColumn("holiday", F.col("_day").isNotNull())
        .drop("hour", "_day")
    )
