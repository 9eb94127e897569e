"""Hourly station demand series, lag features and the train/holdout split.

A series holds one row per station and start hour (``hour_ts``) with the
number of rides started in it.  Rides whose start time did not parse form a
null hour, which sorts first.  All stations are processed at once: every
window is partitioned by station, so one station's rows never feed another's
lags, and a partition holds at most one row per hour of the station's life,
however many rides a busy station has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.time import epoch_seconds, hour_start
from ridewise.schemas import LAG_COLUMNS, LAG_COUNT

STATION = "start_station_name"
DEFAULT_TRAIN_FRACTION = 0.8


def _series_window():
    return Window.partitionBy(STATION).orderBy(F.col("hour_ts").asc_nulls_first())


def hourly_demand(trips: DataFrame, fill: bool = False) -> DataFrame:
    """``(start_station_name, hour_ts, demand)`` per station and start hour.

    By default only observed hours have rows, and the null hour of rides
    without a parsed start is a row of its own.  With ``fill`` every hour
    between a station's first and last ride gets a row (see :func:`fill_gaps`).
    """
    series = trips.groupBy(STATION, hour_start("start_time").alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("demand")
    )
    return fill_gaps(series) if fill else series


def fill_gaps(series: DataFrame) -> DataFrame:
    """Add a zero-demand row for every quiet hour between a station's first and last.

    The null hour is dropped.  Each observed hour is repeated up to the next one
    of its station, with no demand after the first, so the series is read once and
    a lag window over the result reuses its partitioning.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    observed = series.where(F.col("hour_ts").isNotNull()).withColumn("_next", F.lead("hour_ts").over(_series_window()))
    until = F.coalesce(F.col("_next") - hour, F.col("hour_ts"))
    return observed.select(
        STATION, F.posexplode(F.sequence("hour_ts", until, hour)).alias("_quiet", "hour_ts"), F.col("demand").alias("_demand")
    ).select(STATION, "hour_ts", F.when(F.col("_quiet") == 0, F.col("_demand")).otherwise(F.lit(0)).cast("bigint").alias("demand"))


def number_rows(series: DataFrame) -> DataFrame:
    """Add ``row_id``: the 1-based position in the station's series, null hour first."""
    return series.withColumn("row_id", F.row_number().over(_series_window()))


def lag_features(series: DataFrame, lags: int = LAG_COUNT) -> DataFrame:
    """Add ``lag_1`` .. ``lag_<lags>``: demand 1..lags rows earlier in the station's series.

    Lags count rows, not clock hours: on an observed-only series a quiet hour
    is skipped.  All lags share one window, so Spark sorts once.
    """
    w = _series_window()
    return series.withColumns({f"lag_{k}": F.lag("demand", k).over(w) for k in range(1, lags + 1)})


def day_ago_samples(filled: DataFrame, hours: int = 24) -> DataFrame:
    """Gap-filled rows with ``day_ago``: the demand ``hours`` clock hours earlier.

    Rows without such an hour in the station's series are left out.  Use it
    on a gap-filled series, where one row is one clock hour.
    """
    with_lag = filled.withColumn("day_ago", F.lag("demand", hours).over(_series_window()))
    return with_lag.where(F.col("day_ago").isNotNull())


def complete_samples(lagged: DataFrame, lags: int = LAG_COUNT) -> DataFrame:
    """Rows with an hour and all lags present: the model's samples."""
    cond = F.col("hour_ts").isNotNull()
    for k in range(1, lags + 1):
        cond = cond & F.col(f"lag_{k}").isNotNull()
    return lagged.where(cond)


def lag_samples(series: DataFrame) -> DataFrame:
    """Complete six-lag samples of a demand series."""
    cols = [STATION, "hour_ts", "demand", *LAG_COLUMNS]
    return complete_samples(lag_features(series)).select(*cols)


def mark_train(samples: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """Add ``is_train``: the first floor(fraction * n) of each station's n samples by hour."""
    ordered = Window.partitionBy(STATION).orderBy("hour_ts")
    station = Window.partitionBy(STATION)
    position = F.row_number().over(ordered)
    size = F.count(F.lit(1)).over(station)
    return samples.withColumn("is_train", position <= F.floor(size * F.lit(fraction)))


def mark_parts(samples: DataFrame, percents: tuple[int, ...]) -> DataFrame:
    """Add ``part``: 0 for the first ``percents[0]`` % of a station's samples by hour, 1 up to the next, and so on."""
    position = F.row_number().over(Window.partitionBy(STATION).orderBy("hour_ts"))
    size = F.count(F.lit(1)).over(Window.partitionBy(STATION))
    part = F.lit(0)
    for percent in percents:
        part = part + (position > F.floor(size * percent / 100)).cast("int")
    return samples.withColumn("part", part)


def mark_weeks(samples: DataFrame) -> DataFrame:
    """Add ``week_start``: the first day of the sample's seven-day span, counted from the earliest sample's day."""
    first = F.lit(samples.agg(F.min("hour_ts").cast("date")).first()[0])
    days = F.datediff(F.col("hour_ts").cast("date"), first)
    return samples.withColumn("week_start", F.date_add(first, (days - days % 7).cast("int")).cast("timestamp_ntz"))


def train_rows(marked: DataFrame) -> DataFrame:
    """The training samples of a marked sample table."""
    return marked.where("is_train").drop("is_train")


def train_split(samples: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """The first floor(fraction * n) of each station's n samples by hour."""
    return train_rows(mark_train(samples, fraction))


def holdout_split(samples: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION, mode: str = "distinct") -> DataFrame:
    """The evaluation rows left after :func:`train_split`.

    ``mode='distinct'`` gives distinct (station, lags, demand) combinations
    equal to no training row of the station, without ``hour_ts``;
    ``mode='chronological'`` gives every later sample.
    """
    marked = mark_train(samples, fraction)
    if mode == "distinct":
        return holdout_distinct(marked)
    if mode == "chronological":
        return holdout_chronological(marked)
    raise ValueError(f"mode must be 'distinct' or 'chronological', not {mode!r}")


def holdout_chronological(marked: DataFrame) -> DataFrame:
    """Every sample after its station's training rows, equal rows kept."""
    return marked.where(~F.col("is_train")).drop("is_train")


def holdout_distinct(marked: DataFrame) -> DataFrame:
    """Distinct (station, lags, demand) combinations equal to no training row of the station.

    The set difference is one aggregate on the combination: a combination is
    kept when none of its rows is a training row.  It has no ``hour_ts``.
    """
    key = [STATION, *LAG_COLUMNS, "demand"]
    return (
        marked.groupBy(*key)
        .agg(F.max(F.col("is_train").cast("int")).alias("_in_train"))
        .where(F.col("_in_train") == 0)
        .select(*key)
    )


def split_sizes(series: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """Per station: complete samples, training rows and distinct holdout rows (0 when none).

    One pipeline over the series: the lag window also carries a running
    count of complete samples, so every station (with or without samples)
    keeps its rows until the final per-station aggregate.
    """
    lagged = lag_features(series)
    complete = F.col("hour_ts").isNotNull()
    for k in range(1, LAG_COUNT + 1):
        complete = complete & F.col(f"lag_{k}").isNotNull()
    ordered = _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    station = Window.partitionBy(STATION)
    flagged = lagged.withColumn("_complete", complete).withColumns(
        {
            "_position": F.count_if("_complete").over(ordered),
            "_size": F.count_if("_complete").over(station),
        }
    )
    is_train = F.col("_complete") & (F.col("_position") <= F.floor(F.col("_size") * F.lit(fraction)))
    combos = (
        flagged.withColumn("_train", is_train)
        .groupBy(STATION, *LAG_COLUMNS, "demand", "_complete")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_train").alias("_train_rows"))
    )
    return combos.groupBy(STATION).agg(
        F.coalesce(F.sum(F.when(F.col("_complete"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_total"),
        F.sum("_train_rows").cast("bigint").alias("n_train"),
        F.count_if(F.col("_complete") & (F.col("_train_rows") == 0)).alias("n_test"),
    )


def demand_gap_report(series: DataFrame) -> DataFrame:
    """Per station: first and last hour, observed hours and quiet hours between them."""
    observed = series.where(F.col("hour_ts").isNotNull())
    spans = observed.groupBy(STATION).agg(
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
        F.count(F.lit(1)).alias("observed_hours"),
    )
    hours = (epoch_seconds("last_hour") - epoch_seconds("first_hour")) / 3600 + 1
    return spans.withColumn("quiet_hours", (hours - F.col("observed_hours")).cast("bigint"))


def station_demand_stats(series: DataFrame) -> DataFrame:
    """Per station: observed hours, total rides, mean and peak hourly demand."""
    observed = series.where(F.col("hour_ts").isNotNull())
    return observed.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.sum("demand").alias("total_rides"),
        (F.sum("demand") / F.count(F.lit(1))).alias("mean_demand"),
        F.max("demand").alias("max_demand"),
    )


def latest_lags(series: DataFrame, lags: int = LAG_COUNT) -> DataFrame:
    """Per station with at least ``lags`` series rows: the next hour and its lags.

    ``forecast_hour`` is the latest hour plus one; ``lag_k`` is the demand of
    the k-th latest row (the null hour, sorted first, is the oldest row).
    """
    newest_first = Window.partitionBy(STATION).orderBy(F.col("hour_ts").desc_nulls_last())
    station = Window.partitionBy(STATION)
    ranked = series.withColumns(
        {"_rn": F.row_number().over(newest_first), "_n": F.count(F.lit(1)).over(station)}
    ).where((F.col("_rn") <= lags) & (F.col("_n") >= lags))
    picks: list[Column] = [F.max(F.when(F.col("_rn") == k, F.col("demand"))).alias(f"lag_{k}") for k in range(1, lags + 1)]
    return ranked.groupBy(STATION).agg(
        (F.max("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"), *picks
    )
