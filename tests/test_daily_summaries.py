"""Summaries kept up to date file by file, sketches of stations, and table versions."""

import datetime as dt
import os
import random
import shutil
import uuid
from collections import Counter, defaultdict

import pytest

from ridewise.operators import summaries
from ridewise.operators.cleaning import clean_trips
from ridewise.plans import daily
from ridewise.plans.tables import clean_rides, raw_trips
from ridewise.sources import trips as trip_tables


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


def totals(df):
    return Counter(tuple(r) for r in df.collect())


def export(spark, tables, folder, parts):
    """The raw trips dealt at random to several files, as exports arrive."""
    rows = raw_trips(spark, tables)
    paths = []
    for i, part in enumerate(rows.randomSplit([1.0] * parts, seed=3)):
        part.coalesce(1).write.parquet(f"{folder}/made-{i}")
        paths.append(next(f"{folder}/made-{i}/{f}" for f in os.listdir(f"{folder}/made-{i}") if f.endswith(".parquet")))
    return paths


def test_files_are_loaded_once_in_any_order(spark, tables, scratch):
    files = export(spark, tables, scratch, 4)
    random.Random(1).shuffle(files)
    arrived = f"{scratch}/arrived"
    os.mkdir(arrived)
    summary = summaries.DailySummary(spark, f"{scratch}/summary")
    assert summary.read().count() == 0
    loaded = []
    for i, file in enumerate(files):
        shutil.copy(file, f"{arrived}/{i}.parquet")
        if i != 1:  # two files arrive before the second load
            loaded.append(summary.load(arrived, clean_trips))
    assert loaded == [1, 2, 1] and summary.load(arrived, clean_trips) == 0
    want = summaries.daily_station_rides(clean_rides(spark, tables))
    assert totals(summary.read()) == totals(want)


def test_a_failed_load_leaves_no_trace(spark, tables, scratch, monkeypatch):
    first, second = export(spark, tables, scratch, 2)
    arrived = f"{scratch}/arrived"
    os.mkdir(arrived)
    shutil.copy(first, f"{arrived}/a.parquet")
    summary = summaries.DailySummary(spark, f"{scratch}/summary")
    summary.load(arrived, clean_trips)
    before = totals(summary.read())
    shutil.copy(second, f"{arrived}/b.parquet")
    create = spark.createDataFrame

    def fail_at_index(rows, *args, **more):
        if rows and rows[0][0] == "file":
            raise RuntimeError("the machine stopped after the days were written")
        return create(rows, *args, **more)

    monkeypatch.setattr(spark, "createDataFrame", fail_at_index)
    with pytest.raises(RuntimeError):
        summary.load(arrived, clean_trips)
    monkeypatch.undo()
    assert totals(summary.read()) == before
    assert summary.load(arrived, clean_trips) == 1
    assert totals(summary.read()) == totals(summaries.daily_station_rides(clean_rides(spark, tables)))


def test_only_touched_days_are_rewritten(spark, scratch, tables):
    raw = raw_trips(spark, tables)
    old, new = raw.where("started_at < '2025-01-15'"), raw.where("started_at LIKE '2025-01-20%'")
    old.write.parquet(f"{scratch}/arrived")
    summary = summaries.DailySummary(spark, f"{scratch}/summary")
    summary.load(f"{scratch}/arrived", clean_trips)
    new.write.mode("append").parquet(f"{scratch}/arrived")
    summary.load(f"{scratch}/arrived", clean_trips)
    latest = max(os.listdir(f"{scratch}/summary/days"))
    assert {r[0] for r in spark.read.parquet(f"{scratch}/summary/days/{latest}").select("start_date").collect()} == {"20250120"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stations_in_any_date_range(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    days = defaultdict(set)
    for r in clean_rides(spark, tables).where("start_date IS NOT NULL").select("start_date", "start_station_name").distinct().collect():
        days[r.start_date].add(r.start_station_name)
    got = {(r.from_date, r.to_date): r.stations for r in daily.stations_by_date_range(spark, tables).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), estimate in got.items():
        exact = len(set().union(*(names for day, names in days.items() if first <= day <= last)))
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_tables_keep_two_versions_of_this_session(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS versions_test")
    table = f"versions_test.t{uuid.uuid4().hex}"  # the shared folder may hold other runs' tables
    for n in range(4):
        trip_tables.write_trips(spark.range(n + 1), table)
        assert spark.table(table).count() == n + 1
    left = trip_tables.unused_versions(spark, table)
    assert len(left) == 1 and spark.read.parquet(left[0]).count() == 3
