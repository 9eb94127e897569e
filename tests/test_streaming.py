"""Live counts: complete and append output, late rows, restarts, stream equals batch."""

import datetime as dt
import json
import os
import time
from ridewise.streaming import late

EPOCH = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Four arrival files of (seconds after 2025-01-01 00:00:00 UTC, station):
# a window boundary, an out-of-order row that moves the watermark, a row
# that lets it take effect, and one row too late plus one window left open.
FILES = [
    [(1, "A"), (4, "A"), (9, "B"), (10, "B")],
    [(5, "A"), (60, "C")],
    [(61, "C")],
    [(2, "A"), (120, "D")],
]


def write_events(folder, files, start_id=0):
    os.makedirs(folder, exist_ok=True)
    event_id = start_id
    now = time.time() - 1000
    for i, events in enumerate(files):
        path = os.path.join(folder, f"part-{start_id + i:03d}.json")
        with open(path, "w") as f:
            for seconds, station in events:
                event_id += 1
                t = (EPOCH + dt.timedelta(seconds=seconds)).isoformat()
                f.write(json.dumps({"event_id": event_id, "event_time": t, "station": station, "received_at": t}) + "\n")
        os.utime(path, (now + 10 * (start_id + i), now + 10 * (start_id + i)))
    return folder


def window_rows(df):
    base = EPOCH.replace(tzinfo=None)
    return sorted(
        (int((r.window_start - base).total_seconds()), r.station, r.rides) for r in df.collect()
    )


def test_late_event_replay(spark):
    def at(s):
        return EPOCH + dt.timedelta(seconds=s)

    # (event second, station, arrival second)
    rows = [(1, "A", 1), (60, "C", 61), (62, "B", 72), (5, "A", 85), (65, "C", 86), (33, "B", 95)]
    df = spark.createDataFrame(
        [(i, at(e), s, at(r)) for i, (e, s, r) in enumerate(rows)],
        "event_id long, event_time timestamp, station string, received_at timestamp",
    )
    report = {r.station: r.late_events for r in late.late_event_report(df).collect()}
    # Batches by arrival: [0,10), [60,70), [70,80), [80,90), [90,100).  The
    # batch at 80 s judges lateness by the watermark of the batch at 70 s,
    # 60 - 30 = 30 s: A's row at 5 s (window end 10 s) is late, C's is not.
    # The batch at 90 s uses 62 - 30 = 32 s: B's row at 33 s is not late.
    assert report == {"A": 1}


def test_station_trips_takes_a_list(spark):
    from ridewise.operators.ranking import station_trips

    trips = spark.createDataFrame([("Oak",), ("O'Neil",), ("Elm",)], "start_station_name string")
    got = sorted(r.start_station_name for r in station_trips(trips, ["O'Neil", "Oak", "Oak"]).collect())
    assert got == ["O'Neil", "Oak"]
