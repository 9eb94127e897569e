"""Durations: whole-second differences, the in-range filter, histograms, percentiles."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ridewise.operators import durations
from ridewise.plans.durations import trip_duration_percentiles
from ridewise.plans.tables import clean_rides

T0 = dt.datetime(2025, 1, 6, 10, 0, 0)


def rides(spark, pairs, rider="member"):
    rows = [(s, e, "Oak", rider) for s, e in pairs]
    return spark.createDataFrame(
        rows, "start_time timestamp_ntz, end_time timestamp_ntz, start_station_name string, member_casual string"
    )


def at(seconds, micros=0):
    return T0 + dt.timedelta(seconds=seconds, microseconds=micros)


# (start, end) pairs around the range edges; each end is cut to whole seconds.
EDGE_CASES = [
    (at(0), at(-60)),  # -60 s, out
    (at(0, 100000), at(0, 900000)),  # 0 s, out
    (at(0, 900000), at(1, 100000)),  # 1 s, bin 0
    (at(0), at(3600)),  # 3600 s, bin 24
    (at(0), at(7200, 999000)),  # 7200 s, bin 49
    (at(0), at(7201)),  # 7201 s, out
]


def test_in_range_filter_and_seconds(spark):
    got = sorted(r.seconds for r in durations.trip_durations(rides(spark, EDGE_CASES)).collect())
    assert got == [1, 3600, 7200]


def test_histogram_bins_over_observed_range(spark):
    hist = durations.duration_histogram(rides(spark, EDGE_CASES)).collect()
    assert len(hist) == 50
    counts = {r.bin: r.rides for r in hist if r.rides}
    assert counts == {0: 1, 24: 1, 49: 1}
    assert abs(hist[0].lower - 1 / 60) < 1e-12
    assert abs(hist[49].upper - 120.0) < 1e-9
    assert sum(r.rides for r in hist) == 3


def test_histogram_single_length_is_centered(spark):
    five = [(at(0), at(300))] * 4
    hist = durations.duration_histogram(rides(spark, five)).collect()
    assert [r.bin for r in hist if r.rides] == [25]
    assert abs(hist[0].lower - 4.5) < 1e-12 and abs(hist[49].upper - 5.5) < 1e-12


def test_histogram_empty_input_has_no_rows(spark):
    assert durations.duration_histogram(rides(spark, [(at(0), at(-5))])).count() == 0


def test_histogram_matches_numpy(spark, data_root):
    trips = clean_rides(spark, f"{data_root}/sf0.01")
    secs = np.array([r.seconds for r in durations.trip_durations(trips).collect()], dtype=float)
    want, _ = np.histogram(secs / 60.0, bins=50)
    got = [r.rides for r in durations.duration_histogram(trips).collect()]
    assert sum(got) == len(secs)
    assert np.abs(np.array(got) - want).sum() <= 2  # a value on an inner edge may round either way


def test_histogram_by_type_sums_to_histogram(spark, data_root):
    trips = clean_rides(spark, f"{data_root}/odd")
    total = {r.bin: r.rides for r in durations.duration_histogram(trips).collect()}
    split = {}
    for r in durations.duration_histogram_by_type(trips).collect():
        split[r.bin] = split.get(r.bin, 0) + r.rides
    assert split == total


def test_classes_cover_every_ride(spark):
    df = rides(spark, EDGE_CASES + [(None, at(5))])
    got = {r.duration_class: r.rides for r in durations.duration_class_counts(df).collect()}
    assert got == {"unknown": 1, "negative": 1, "zero": 1, "in_range": 3, "over_max": 1}


def test_mean_duration_null_without_rides(spark):
    row = durations.mean_duration(rides(spark, [(at(0), at(0))])).first()
    assert row.rides == 0 and row.mean_minutes is None


def test_percentiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    secs = sorted(r.seconds for r in durations.trip_durations(clean_rides(spark, tables)).collect())
    n = len(secs)
    got = trip_duration_percentiles(spark, tables).first()
    for p, value in zip((0.5, 0.9, 0.99), got):
        target = int(np.ceil(p * n))
        s = round(value * 60)
        assert s in secs
        lo = secs.index(s) + 1
        hi = n - secs[::-1].index(s)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_duration_minutes_uses_whole_seconds(spark):
    from ridewise.functions.time import duration_minutes

    df = rides(spark, [(at(0, 900000), at(90, 100000))])
    assert df.select(duration_minutes("start_time", "end_time")).first()[0] == 1.5


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=-100, max_value=7300), min_size=1, max_size=60))
def test_histogram_matches_brute_force(spark, lengths):
    df = rides(spark, [(at(0), at(s)) for s in lengths])
    kept = [s for s in lengths if 0 < s <= 7200]
    got = {r.bin: r.rides for r in durations.duration_histogram(df).collect()}
    if not kept:
        assert got == {}
        return
    lo, hi = min(kept), max(kept)
    want = dict.fromkeys(range(50), 0)
    for s in kept:
        want[25 if hi == lo else min(49, (s - lo) * 50 // (hi - lo))] += 1
    assert got == want
