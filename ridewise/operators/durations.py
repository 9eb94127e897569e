"""Trip durations: the in-range filter, means, classes and histograms.

Duration is the difference of whole epoch seconds of the two ends.  A ride
is in range when 0 < seconds <= max_minutes * 60.  In-range seconds are
integers in a bounded domain (at most 7,200 values by default), so the
histograms first collapse rides to one row per distinct length with a
map-side aggregate; everything after that works on a table whose size does
not grow with the rides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.time import duration_seconds
from ridewise.sources.storage import shared_dir

DEFAULT_MAX_MINUTES = 120
DEFAULT_BINS = 50

# Duration classes of a clean ride, in report order.
DURATION_CLASSES = ("unknown", "negative", "zero", "in_range", "over_max")


def _seconds() -> Column:
    return duration_seconds("start_time", "end_time")


def _in_range(seconds: Column, max_minutes: int) -> Column:
    return (seconds > 0) & (seconds <= max_minutes * 60)


def trip_durations(trips: DataFrame, max_minutes: int = DEFAULT_MAX_MINUTES) -> DataFrame:
    """In-range rides with ``seconds`` and ``minutes`` (repeats kept)."""
    s = _seconds()
    return (
        trips.select("start_time", "end_time", "start_station_name", "member_casual", s.alias("seconds"))
        .where(_in_range(F.col("seconds"), max_minutes))
        .withColumn("minutes", F.col("seconds") / 60.0)
    )


def mean_duration(trips: DataFrame, max_minutes: int = DEFAULT_MAX_MINUTES) -> DataFrame:
    """One row: in-range ``rides`` and ``mean_minutes`` (null when none)."""
    d = trip_durations(trips, max_minutes)
    return d.agg(
        F.count(F.lit(1)).alias("rides"),
        (F.try_divide(F.sum("seconds").cast("double"), F.count(F.lit(1))) / 60.0).alias("mean_minutes"),
    )


def duration_by_rider_type(trips: DataFrame, max_minutes: int = DEFAULT_MAX_MINUTES) -> DataFrame:
    """``(member_casual, rides, mean_minutes)`` over in-range rides."""
    d = trip_durations(trips, max_minutes)
    return d.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("rides"),
        (F.sum("seconds").cast("double") / F.count(F.lit(1)) / 60.0).alias("mean_minutes"),
    )


def duration_by_bike_type(trips: DataFrame, max_minutes: int = DEFAULT_MAX_MINUTES) -> DataFrame:
    """``(rideable_type, rides, mean_minutes)`` over in-range rides."""
    d = trips.select("rideable_type", _seconds().alias("seconds")).where(_in_range(F.col("seconds"), max_minutes))
    return d.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("rides"),
        (F.sum("seconds").cast("double") / F.count(F.lit(1)) / 60.0).alias("mean_minutes"),
    )


def duration_class_counts(trips: DataFrame, max_minutes: int = DEFAULT_MAX_MINUTES) -> DataFrame:
    """``(duration_class, rides)`` for all five classes, 0 when empty.

    The counts are one global aggregate; the five class rows are unpivoted
    from it, so no class can go missing.
    """
    s = _seconds()
    cls = (
        F.when(s.isNull(), "unknown")
        .when(s < 0, "negative")
        .when(s == 0, "zero")
        .when(s <= max_minutes * 60, "in_range")
        .otherwise("over_max")
    )
    classed = trips.select(cls.alias("duration_class"))
    counts = classed.agg(*[F.count_if(F.col("duration_class") == c).alias(c) for c in DURATION_CLASSES])
    return counts.unpivot([], list(DURATION_CLASSES), "duration_class", "rides")


def _length_counts(trips: DataFrame, max_minutes: int, by: list[str]) -> DataFrame:
    """In-range rides collapsed to one row per (seconds, *by) with its count."""
    return (
        trips.select(*by, _seconds().alias("seconds"))
        .where(_in_range(F.col("seconds"), max_minutes))
        .groupBy("seconds", *by)
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def _stored_lengths(lengths: DataFrame) -> DataFrame:
    # The bin edges and the bin counts both derive from the length table.
    # Storing it once (it has at most one row per length and rider value)
    # keeps the rides from being scanned a second time for the edges.
    shared_dir(lengths.sparkSession)
    return lengths.checkpoint(eager=True)


def _bin_index(seconds: Column, lo: Column, hi: Column, bins: int) -> Column:
    span = hi - lo
    regular = F.least(F.lit(bins - 1), F.floor((seconds - lo) * bins / span))
    return F.when(span == 0, F.lit(bins // 2)).otherwise(regular).cast("int")


def _with_range(lengths: DataFrame) -> DataFrame:
    # The table has one row per distinct in-range length (bounded by the
    # range), so the unpartitioned window stays small at any input size.
    everything = Window.partitionBy()
    return lengths.withColumns(
        {"lo": F.min("seconds").over(everything), "hi": F.max("seconds").over(everything)}
    )


def _bin_edges(lengths: DataFrame, bins: int) -> DataFrame:
    """``(bin, lower, upper)`` in minutes; no rows when there are no lengths."""
    stats = lengths.agg(F.min("seconds").alias("lo"), F.max("seconds").alias("hi"))
    stats = stats.where(F.col("lo").isNotNull())
    skeleton = stats.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo, hi, b = F.col("lo"), F.col("hi"), F.col("bin")
    equal = hi == lo
    lower = F.when(equal, lo / 60.0 - 0.5 + b / float(bins)).otherwise((lo + b * (hi - lo) / bins) / 60.0)
    width = F.when(equal, F.lit(1.0 / bins)).otherwise((hi - lo) / (bins * 60.0))
    return skeleton.select(b.cast("int").alias("bin"), lower.alias("lower"), (lower + width).alias("upper"))


def histogram_from_lengths(lengths: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """``(bin, lower, upper, rides)`` from a ``(seconds, rides)`` table of in-range lengths.

    ``lengths`` has one row per distinct length, so it is small; store it
    first when it is derived from rides, since both the edges and the counts
    read it.  See :func:`duration_histogram` for the bin rules.
    """
    binned = (
        _with_range(lengths)
        .withColumn("bin", _bin_index(F.col("seconds"), F.col("lo"), F.col("hi"), bins))
        .groupBy("bin")
        .agg(F.sum("rides").alias("rides"))
    )
    skeleton = _bin_edges(lengths, bins)
    return (
        skeleton.join(binned, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"))
        .orderBy("bin")
    )


def duration_histogram(
    trips: DataFrame, bins: int = DEFAULT_BINS, max_minutes: int = DEFAULT_MAX_MINUTES
) -> DataFrame:
    """``(bin, lower, upper, rides)``: equal-width bins over the observed in-range lengths.

    Bins span the least to the greatest in-range length; the last bin is
    closed.  When every ride has the same length, the range is widened by
    half a minute each way and all rides fall in the middle bin.  Empty bins
    are 0; no ride in range gives no rows.
    """
    return histogram_from_lengths(_stored_lengths(_length_counts(trips, max_minutes, [])), bins)


def duration_histogram_by_type(
    trips: DataFrame, bins: int = DEFAULT_BINS, max_minutes: int = DEFAULT_MAX_MINUTES
) -> DataFrame:
    """``(bin, member_casual, rides)``: the histogram's bins split by rider type.

    Bin edges come from all in-range rides together.  Every rider value with
    an in-range ride gets all bins, 0 where empty.
    """
    lengths = _stored_lengths(_length_counts(trips, max_minutes, ["member_casual"]))
    binned = (
        _with_range(lengths)
        .withColumn("bin", _bin_index(F.col("seconds"), F.col("lo"), F.col("hi"), bins))
        .groupBy("bin", "member_casual")
        .agg(F.sum("rides").alias("rides"))
    )
    # Every rider value gets every bin: a generator per value, not a join.
    values = lengths.select("member_casual").distinct()
    skeleton = values.select(
        "member_casual", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    cond = (skeleton["bin"] == binned["bin"]) & skeleton["member_casual"].eqNullSafe(binned["member_casual"])
    return skeleton.join(binned, cond, "left").select(
        skeleton["bin"].cast("int").alias("bin"),
        skeleton["member_casual"],
        F.coalesce(binned["rides"], F.lit(0)).cast("bigint").alias("rides"),
    )


def duration_percentiles(
    trips: DataFrame,
    percentages: tuple[float, ...] = (0.5, 0.9, 0.99),
    max_minutes: int = DEFAULT_MAX_MINUTES,
    accuracy: int = 10000,
) -> DataFrame:
    """One row of approximate duration percentiles in minutes.

    Uses Spark's mergeable quantile summaries (``percentile_approx``), so
    memory per task is bounded by ``accuracy``; the rank error is at most
    1 / ``accuracy`` of the rides.  Returned values are actual ride lengths.
    """
    d = trip_durations(trips, max_minutes)
    q = F.percentile_approx(F.col("seconds"), list(percentages), accuracy).alias("q")
    names = [f"p{round(p * 100):d}_minutes" for p in percentages]
    return d.agg(q).select(*[(F.col("q")[i] / 60.0).alias(n) for i, n in enumerate(names)])
