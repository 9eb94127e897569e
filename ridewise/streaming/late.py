"""Which events a watermarked windowed count drops as too late.

A streaming query cannot report the rows it drops, so this replays the
stream's rule over the recorded events as a batch job.  Events are cut into
micro-batches by arrival time (``received_at``), one batch per ``trigger``.
As in Structured Streaming, a batch's watermark is the greatest event time
of all earlier batches minus the delay, and a row of a windowed count is
dropped when the end of its window is at or before the watermark of the
batch before its own (late rows are judged one batch behind eviction).

The per-batch table has one row per trigger interval of the feed (8,640 for
a day at 10 seconds), so the running maximum over it is computed in one
partition and joined back to the events on the batch number.  Events that the
windowed count leaves out, having no time or station, move no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.streaming.counts import countable


def mark_late_events(
    events: DataFrame,
    delay_seconds: int = 30,
    window: str = "10 seconds",
    trigger_seconds: int = 10,
) -> DataFrame:
    """Events with ``batch``, the ``watermark`` their batch judges lateness by, and ``is_late``."""
    timed = countable(events).withColumn(
        "batch", F.floor(F.unix_micros("received_at") / F.lit(trigger_seconds * 1_000_000))
    )
    per_batch = timed.groupBy("batch").agg(F.max("event_time").alias("batch_max"))
    # The late-row threshold of a batch is the previous batch's watermark,
    # which saw the events of all batches before that one.
    two_back = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -2)
    marks = per_batch.select(
        "batch",
        (F.max("batch_max").over(two_back) - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("watermark"),
    )
    joined = timed.join(marks, "batch")
    window_end = F.window("event_time", window).end
    late = F.coalesce(window_end <= F.col("watermark"), F.lit(False))
    return joined.withColumn("is_late", late)


def late_event_report(
    events: DataFrame,
    delay_seconds: int = 30,
    window: str = "10 seconds",
    trigger_seconds: int = 10,
) -> DataFrame:
    """``(station, events, late_events)`` for stations with at least one late event."""
    marked = mark_late_events(events, delay_seconds, window, trigger_seconds)
    report = marked.groupBy("station").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_late").alias("late_events")
    )
    return report.where(F.col("late_events") > 0)
