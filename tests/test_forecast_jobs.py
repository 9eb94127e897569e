"""Forecast and live jobs without a SQL answer, checked against brute force."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from ridewise.plans import demand as demand_jobs
from ridewise.plans import forecast as forecast_jobs
from ridewise.plans.tables import clean_rides, target_stations

LAGS = [f"lag_{k}" for k in range(1, 7)]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def brute_series(rows):
    """Per station: list of (hour, demand) in hour order, null hour first."""
    counts = defaultdict(int)
    for r in rows:
        hour = r.start_time.replace(minute=0, second=0, microsecond=0) if r.start_time else None
        counts[(r.start_station_name, hour)] += 1
    series = defaultdict(list)
    for (station, hour), n in counts.items():
        series[station].append((hour, n))
    for station in series:
        series[station].sort(key=lambda x: (x[0] is not None, x[0]))
    return series


def brute_samples(series):
    out = {}
    for station, rows in series.items():
        samples = []
        for i, (hour, n) in enumerate(rows):
            if hour is not None and i >= 6:
                samples.append((hour, n, tuple(rows[i - k][1] for k in range(1, 7))))
        out[station] = samples
    return out


@pytest.fixture(scope="module")
def target_rows(spark, tables):
    names = {r.station_name for r in target_stations(spark, tables).collect()}
    return [r for r in clean_rides(spark, tables).collect() if r.start_station_name in names]


def test_station_forecast_scores_the_distinct_holdout(spark, tables, target_rows):
    samples = brute_samples(brute_series(target_rows))
    expected, train_labels = set(), []
    for station, rows in samples.items():
        n_train = math.floor(0.8 * len(rows))
        train = {(lags, n) for _, n, lags in rows[:n_train]}
        train_labels += [n for _, n, _ in rows[:n_train]]
        expected |= {(station, lags, n) for _, n, lags in rows[n_train:] if (lags, n) not in train}
    scored = forecast_jobs.station_demand_forecast(spark, tables).collect()
    assert {(r.start_station_name, tuple(r[c] for c in LAGS), r.label) for r in scored} == expected
    assert all(min(train_labels) <= r.prediction <= max(train_labels) for r in scored)


def test_next_hour_forecast_uses_the_latest_rows(spark, tables, target_rows):
    series = brute_series(target_rows)
    got = {r.start_station_name: r for r in forecast_jobs.next_hour_demand_forecast(spark, tables).collect()}
    assert set(got) == {s for s, rows in series.items() if len(rows) >= 6}
    for station, row in got.items():
        rows = series[station]
        assert [row[c] for c in LAGS] == [rows[-k][1] for k in range(1, 7)]
        assert (row.forecast_hour - rows[-1][0]).total_seconds() == 3600


def test_filled_forecast_scores_every_later_sample(spark, tables, target_rows):
    series = brute_series([r for r in target_rows if r.start_time is not None])
    expected = set()
    for station, rows in series.items():
        first, last = rows[0][0], rows[-1][0]
        demand = dict(rows)
        hours = [first]
        while hours[-1] < last:
            hours.append(hours[-1] + dt.timedelta(hours=1))
        filled = [demand.get(h, 0) for h in hours]
        samples = [(hours[i], filled[i]) for i in range(6, len(hours))]
        n_train = math.floor(0.8 * len(samples))
        expected |= {(station, h, n) for h, n in samples[n_train:]}
    scored = forecast_jobs.filled_series_forecast(spark, tables).collect()
    assert {(r.start_station_name, r.hour_ts, r.label) for r in scored} == expected


def test_per_station_metrics_match_their_own_holdout(spark, tables):
    metrics = {r.start_station_name: r for r in forecast_jobs.per_station_forecast_metrics(spark, tables).collect()}
    sizes = {r.start_station_name: r for r in demand_jobs.split_sizes(spark, tables).collect()}
    assert set(metrics) == set(sizes)
    for station, m in metrics.items():
        assert (m.n_train, m.n_test) == (sizes[station].n_train, sizes[station].n_test)
        assert (m.rmse is None) == (m.n_test == 0)
        assert m.r2 is None or m.r2 <= 1


def test_weather_forecast_scores_samples_with_weather(spark, data_root, capsys):
    tables = f"{data_root}/odd"
    rows = forecast_jobs.weather_demand_forecast(spark, tables).collect()
    assert "lags, weather, holidays" in capsys.readouterr().out
    weather = defaultdict(lambda: ([], []))
    for r in spark.read.parquet(f"{tables}/weather.parquet").collect():
        for values, value in zip(weather[r.observed_at.replace(minute=0, second=0, microsecond=0)], r[1:]):
            if value is not None and not math.isnan(value):
                values.append(value)
    days = {r.holiday_date for r in spark.read.parquet(f"{tables}/holidays.parquet").collect()}
    names = {r.station_name for r in target_stations(spark, tables).collect()}
    rides = [r for r in clean_rides(spark, tables).collect() if r.start_station_name in names and r.start_time]
    expected, train_labels = {}, []
    for station, series in brute_series(rides).items():
        observed, samples = dict(series), []
        hour = series[0][0] + dt.timedelta(hours=6)
        while hour <= series[-1][0]:
            cold, wet = weather[hour]
            if cold and wet:
                lags = tuple(observed.get(hour - dt.timedelta(hours=k), 0) for k in range(1, 7))
                samples.append((hour, (*lags, min(cold), max(wet), f"{hour:%Y%m%d}" in days, observed.get(hour, 0))))
            hour += dt.timedelta(hours=1)
        n_train = math.floor(0.8 * len(samples))
        train_labels += [s[1][-1] for s in samples[:n_train]]
        expected |= {(station, h): values for h, values in samples[n_train:]}
    columns = [*LAGS, "temperature_c", "precipitation_mm", "holiday", "label"]
    assert {(r.start_station_name, r.hour_ts): tuple(r[c] for c in columns) for r in rows} == expected
    assert len(rows) == len(expected) > 0
    assert all(min(train_labels) <= r.prediction <= max(train_labels) for r in rows)
