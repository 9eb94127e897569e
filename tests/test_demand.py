"""Demand series, row lags, gap filling and the train/holdout split."""

import datetime as dt

from ridewise.operators import demand

DAY = dt.datetime(2025, 1, 6)


def series(spark):
    """Three stations on one day: Gap skips hours 7 and 8, Flat is steady, Short is short."""
    rows = []
    for i, h in enumerate([0, 1, 2, 3, 4, 5, 6, 9, 10]):
        rows.append(("Gap", DAY + dt.timedelta(hours=h), i + 1))
    rows += [("Flat", DAY + dt.timedelta(hours=h), 1) for h in range(16)]
    rows += [("Short", DAY + dt.timedelta(hours=h), 2) for h in range(6)]
    return spark.createDataFrame(rows, "start_station_name string, hour_ts timestamp_ntz, demand bigint")


def by_station(df):
    out = {}
    for r in df.collect():
        out[r.start_station_name] = out.get(r.start_station_name, 0) + 1
    return out


def test_row_lags_skip_quiet_hours(spark):
    lagged = demand.lag_features(series(spark))
    nine = lagged.where("start_station_name = 'Gap' AND hour(hour_ts) = 9").first()
    assert [nine[f"lag_{k}"] for k in range(1, 7)] == [7, 6, 5, 4, 3, 2]
    assert by_station(demand.lag_samples(series(spark))) == {"Gap": 3, "Flat": 10}


def test_split_sizes_both_modes(spark):
    marked = demand.mark_train(demand.lag_samples(series(spark)))
    assert by_station(demand.train_rows(marked)) == {"Gap": 2, "Flat": 8}
    assert by_station(demand.holdout_distinct(marked)) == {"Gap": 1}
    assert by_station(demand.holdout_chronological(marked)) == {"Gap": 1, "Flat": 2}
    sizes = {r.start_station_name: (r.n_total, r.n_train, r.n_test) for r in demand.split_sizes(series(spark)).collect()}
    assert sizes == {"Gap": (3, 2, 1), "Flat": (10, 8, 0), "Short": (0, 0, 0)}


def test_train_precedes_holdout(spark):
    marked = demand.mark_train(demand.lag_samples(series(spark))).collect()
    for station in ("Gap", "Flat"):
        train = [r.hour_ts for r in marked if r.start_station_name == station and r.is_train]
        rest = [r.hour_ts for r in marked if r.start_station_name == station and not r.is_train]
        assert max(train) < min(rest)


def test_filled_lags_are_clock_hours(spark):
    filled = demand.fill_gaps(series(spark))
    assert by_station(filled) == {"Gap": 11, "Flat": 16, "Short": 6}
    lagged = demand.lag_features(filled)
    nine = lagged.where("start_station_name = 'Gap' AND hour(hour_ts) = 9").first()
    assert [nine[f"lag_{k}"] for k in range(1, 7)] == [0, 0, 7, 6, 5, 4]
    assert by_station(demand.lag_samples(filled))["Gap"] == 5


def test_null_hour_sorts_first_and_feeds_lags(spark):
    rows = [("A", None, 5)] + [("A", DAY + dt.timedelta(hours=h), 1) for h in range(6)]
    df = spark.createDataFrame(rows, "start_station_name string, hour_ts timestamp_ntz, demand bigint")
    numbered = sorted(demand.number_rows(df).collect(), key=lambda r: r.row_id)
    assert numbered[0].hour_ts is None
    samples = demand.lag_samples(df).collect()
    assert len(samples) == 1 and samples[0].lag_6 == 5
    gaps = demand.demand_gap_report(df).first()
    assert (gaps.observed_hours, gaps.quiet_hours) == (6, 0)


def test_latest_lags(spark):
    latest = {r.start_station_name: r for r in demand.latest_lags(series(spark)).collect()}
    assert set(latest) == {"Gap", "Flat", "Short"}
    gap = latest["Gap"]
    assert gap.forecast_hour == DAY + dt.timedelta(hours=11)
    assert [gap[f"lag_{k}"] for k in range(1, 7)] == [9, 8, 7, 6, 5, 4]


def test_split_helpers_agree_with_marking(spark):
    samples = demand.lag_samples(series(spark))
    assert by_station(demand.train_split(samples)) == {"Gap": 2, "Flat": 8}
    assert by_station(demand.holdout_split(samples, mode="distinct")) == {"Gap": 1}
    assert by_station(demand.holdout_split(samples, mode="chronological")) == {"Gap": 1, "Flat": 2}
    rows = [("A", DAY + dt.timedelta(hours=h)) for h in (0, 0, 3)]
    trips = spark.createDataFrame(rows, "start_station_name string, start_time timestamp_ntz")
    filled = sorted((r.hour_ts.hour, r.demand) for r in demand.hourly_demand(trips, fill=True).collect())
    assert filled == [(0, 2), (1, 0), (2, 0), (3, 1)]


def test_wall_clock_hours_ignore_the_session_time_zone(spark):
    from ridewise.operators.cleaning import clean_trips

    # Made-up rides; 02:30 on 9 March 2025 does not exist in US Central time.
    rows = [("2025-03-09 02:30:00", "2025-03-09 03:10:00", "Oak"), ("2025-01-06 23:59:59.999", "2025-01-07 00:00:00", "Oak")]
    raw = spark.createDataFrame(rows, "started_at string, ended_at string, start_station_name string").selectExpr(
        "*", "cast(null as string) as rideable_type", "cast(null as string) as member_casual"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        trips = clean_trips(raw)
        got = sorted((r.start_date, r.start_hour) for r in trips.collect())
        hours = sorted(r.hour_ts for r in demand.hourly_demand(trips).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("20250106", 23), ("20250309", 2)]
    assert hours == [dt.datetime(2025, 1, 6, 23), dt.datetime(2025, 3, 9, 2)]


def test_day_ago_samples_use_clock_hours(spark):
    rows = [("A", DAY + dt.timedelta(hours=h), h + 1) for h in (0, 1, 5, 24, 25, 30)]
    series = spark.createDataFrame(rows, "start_station_name string, hour_ts timestamp_ntz, demand bigint")
    got = sorted((r.hour_ts.hour, r.demand, r.day_ago) for r in demand.day_ago_samples(demand.fill_gaps(series)).collect())
    # 31 filled hours (0..30); hours 24..30 have a value a day earlier.
    assert got == [(0, 25, 1), (1, 26, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 6), (6, 31, 0)]
