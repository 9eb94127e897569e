"""Forecasts over a day, week by week and with ranges, against plain Python versions."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from ridewise.operators import forecast
from ridewise.plans import forecast as jobs
from ridewise.plans.tables import clean_rides, target_stations

LAGS = [f"lag_{k}" for k in range(1, 7)]
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def series(spark, tables):
    """Per target station: the demand of every hour from its first ride to its last."""
    names = {r.station_name for r in target_stations(spark, tables).collect()}
    counts = defaultdict(lambda: defaultdict(int))
    for r in clean_rides(spark, tables).collect():
        if r.start_station_name in names and r.start_time:
            counts[r.start_station_name][r.start_time.replace(minute=0, second=0, microsecond=0)] += 1
    return {
        name: [(at, hours.get(at, 0)) for at in (min(hours) + i * HOUR for i in range((max(hours) - min(hours)) // HOUR + 1))]
        for name, hours in counts.items()
    }


@pytest.fixture(scope="module")
def samples(series):
    return {
        name: [(rows[i][0], rows[i][1], tuple(rows[i - k][1] for k in range(1, 7))) for i in range(6, len(rows))]
        for name, rows in series.items()
    }


def test_next_day_feeds_on_its_own_predictions(spark, tables, series, samples):
    rows = defaultdict(dict)
    for r in jobs.next_day_demand_forecast(spark, tables).collect():
        rows[r.start_station_name][r.step] = r
    assert set(rows) == {name for name, hours in series.items() if len(hours) >= 6}
    labels = [n for station in samples.values() for _, n, _ in station]
    answers = {}
    for name, steps in rows.items():
        known = [float(n) for _, n in series[name]]
        assert sorted(steps) == list(range(1, 25))
        for step in range(1, 25):
            r = steps[step]
            assert r.forecast_hour == series[name][-1][0] + step * HOUR
            assert [r[c] for c in LAGS] == known[:-7:-1]
            assert min(labels) <= r.prediction <= max(labels)
            assert answers.setdefault(tuple(r[c] for c in LAGS), r.prediction) == r.prediction
            known.append(r.prediction)


def test_rolling_weeks_never_see_the_future(spark, tables, samples):
    times = sorted(at for station in samples.values() for at, *_ in station)
    start = dt.datetime.combine(times[0].date(), dt.time())
    per_week = defaultdict(int)
    for at in times:
        per_week[start + (at - start) // dt.timedelta(days=7) * dt.timedelta(days=7)] += 1
    got = sorted(jobs.rolling_forecast_evaluation(spark, tables).collect())
    weeks = sorted(per_week)
    assert [(r.week_start, r.n_train, r.n_test) for r in got] == [
        (w, sum(per_week[v] for v in weeks[:i]), per_week[w]) for i, w in enumerate(weeks) if i
    ]
    assert all(r.rmse >= 0 and (r.r2 is None or r.r2 <= 1) for r in got)


def test_ranges_come_from_the_calibration_rows(spark, tables, samples, capsys):
    rows = jobs.demand_forecast_intervals(spark, tables).collect()
    assert "share_inside" in capsys.readouterr().out
    holdout = {(name, at): n for name, station in samples.items() for at, n, _ in station[len(station) * 8 // 10 :]}
    assert {(r.start_station_name, r.hour_ts): r.label for r in rows} == holdout
    margins = {round(r.upper - r.prediction, 9) for r in rows}
    assert len(margins) == 1 and all(r.lower == pytest.approx(max(0, r.prediction - min(margins))) for r in rows)
    inside = sum(r.lower <= r.label <= r.upper for r in rows) / len(rows)
    assert inside > 0.7


@pytest.mark.parametrize("n", [1, 8, 9, 10, 29, 100])
def test_error_margin_is_a_rank(spark, n):
    errors = [(i * 37 % 101) / 4 for i in range(n)]
    scored = spark.createDataFrame([(10, 10 - e if i % 2 else 10 + e) for i, e in enumerate(errors)], "label long, prediction double")
    rank = math.ceil(9 * (n + 1) / 10)
    assert forecast.error_margin(scored) == (sorted(errors)[rank - 1] if rank <= n else None)


def test_preview_is_the_start_of_the_sorted_holdout(spark, tables):
    scored = jobs.station_demand_forecast(spark, tables).collect()
    ordered = sorted(scored, key=lambda r: (r.start_station_name.encode(), *(r[c] for c in LAGS), r.label))
    preview = [(r.label, r.prediction) for r in jobs.prediction_preview(spark, tables).collect()]
    assert len(preview) == min(20, len(scored)) > 0
    assert preview == [(r.label, r.prediction) for r in ordered[:20]]


def test_metrics_equal_the_scored_rows(spark, tables, capsys):
    """The busiest station's forest is refitted here, so a changed seed or split would show."""
    row = jobs.forecast_metrics(spark, tables).first()
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|") and "label" not in line]
    series = jobs._busiest_series(jobs._stored_series(spark, clean_rides(spark, tables)))
    _, scored = jobs.forecast_holdout(spark, series)
    pairs = [(r.label, r.prediction) for r in scored.collect()]
    squares = sum((a - b) ** 2 for a, b in pairs)
    mean = sum(a for a, _ in pairs) / len(pairs)
    assert len(printed) == min(20, len(pairs))
    assert row.n_test == len(pairs) and row.rmse == pytest.approx(math.sqrt(squares / len(pairs)))
    assert row.r2 == pytest.approx(1 - squares / sum((a - mean) ** 2 for a, _ in pairs))
