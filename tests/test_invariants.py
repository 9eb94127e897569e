"""Laws that tie the reports together, checked on the dirty sample tables."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridewise.functions.time import parse_time
from ridewise.operators import demand, durations, ranking, reports
from ridewise.plans.tables import clean_rides


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return clean_rides(spark, f"{data_root}/odd")


def total(df, col="rides"):
    return sum(r[col] for r in df.collect())


def test_count_reports_sum_to_total(trips):
    n = reports.total_rides(trips).first().total_rides
    for report in (
        reports.rides_by_rider_type(trips),
        reports.rides_by_hour(trips),
        reports.rides_by_hour_and_type(trips),
        reports.rides_by_day(trips),
        reports.daily_rides_by_type(trips),
        reports.rides_by_bike_type(trips),
        reports.station_hour_profile(trips),
        reports.hourly_system_demand(trips),
        durations.duration_class_counts(trips),
    ):
        assert total(report) == n
    assert total(demand.hourly_demand(trips), "demand") == n
    assert abs(sum(r.pct for r in reports.rider_type_share(trips).collect()) - 100.0) < 1e-9


def test_histogram_sums_to_in_range_rides(trips):
    assert total(durations.duration_histogram(trips)) == durations.trip_durations(trips).count()


def test_chronological_split_loses_no_row(trips):
    samples = demand.lag_samples(demand.hourly_demand(trips))
    marked = demand.mark_train(samples)
    assert demand.train_rows(marked).count() + demand.holdout_chronological(marked).count() == samples.count()


def test_one_station_alone_equals_the_filtered_all_station_result(spark, trips):
    station = ranking.busiest_station(trips).first().start_station_name
    alone = demand.lag_samples(demand.hourly_demand(trips.where(trips.start_station_name == station)))
    everything = demand.lag_samples(demand.hourly_demand(trips))
    everything = everything.where(everything.start_station_name == station)
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, everything.collect()))


def test_filled_series_keeps_observed_hours(trips):
    observed = {(r.start_station_name, r.hour_ts): r.demand for r in demand.hourly_demand(trips).collect() if r.hour_ts}
    filled = demand.fill_gaps(demand.hourly_demand(trips)).collect()
    assert {(r.start_station_name, r.hour_ts): r.demand for r in filled if r.demand} == observed
    gaps = {r.start_station_name: r for r in demand.demand_gap_report(demand.hourly_demand(trips)).collect()}
    per_station = {}
    for r in filled:
        per_station[r.start_station_name] = per_station.get(r.start_station_name, 0) + 1
    assert all(per_station[s] == g.observed_hours + g.quiet_hours for s, g in gaps.items())


def test_top_stations_never_increase(trips):
    rides = [r.rides for r in ranking.top_stations(trips, 10).collect()]
    assert rides == sorted(rides, reverse=True)


DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=4)


@settings(max_examples=40, deadline=None)
@given(st.tuples(DIGITS, DIGITS, DIGITS, DIGITS, DIGITS, DIGITS), st.sampled_from(["", ".123", ".5", "Z"]))
def test_parse_time_matches_a_strict_parser(spark, parts, tail):
    text = "{}-{}-{} {}:{}:{}".format(*parts) + tail
    try:
        fmt = "%Y-%m-%d %H:%M:%S.%f" if tail.startswith(".") else "%Y-%m-%d %H:%M:%S"
        shape_ok = [len(p) for p in parts] == [4, 2, 2, 2, 2, 2] and tail in ("", ".123")
        want = dt.datetime.strptime(text, fmt) if shape_ok else None
    except ValueError:
        want = None
    got = spark.createDataFrame([(text,)], "s string").select(parse_time("s")).first()[0]
    assert got == want


def test_report_job_tables_equal_direct_reports(spark, trips, scratch):
    from ridewise.plans import reports as report_jobs

    counts = reports.report_counts(trips)
    paths = report_jobs.write_reports(report_jobs.report_tables(counts), f"{scratch}/reports")
    direct = {
        "top_start_stations": ranking.top_stations(trips, 10),
        "rides_by_rider_type": reports.rides_by_rider_type(trips),
        "rides_by_hour": reports.rides_by_hour(trips),
        "trip_duration_histogram": durations.duration_histogram(trips),
        "rides_by_hour_and_type": reports.rides_by_hour_and_type(trips),
        "rides_by_day": reports.rides_by_day(trips),
    }
    assert list(paths) == list(direct)
    for name, path in paths.items():
        written = spark.read.parquet(path)
        assert written.columns == direct[name].columns
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, direct[name].collect()), key=repr)
    summary = reports.count_summary(counts).first()
    assert summary.total_rides == reports.total_rides(trips).first().total_rides
    assert summary.top_station == ranking.busiest_station(trips).first().start_station_name
