"""Cleaning raw trip lines: validation, typing, rejects and the load job."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ridewise.functions.time import parse_time
from ridewise.operators import cleaning, ranking, reports
from ridewise.plans.load import load_trips
from ridewise.sources.trips import read_trips_csv

# A small raw export made up for the test: exact repeats, padded and quoted
# names, blank stations, a bad time, a missing end and a truncated line.
DIRTY_CSV = r"""ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual
r01,classic_bike,2025-01-06 08:00:00.250,2025-01-06 08:10:00.750,Oak,,,,,,,,member
r01,classic_bike,2025-01-06 08:00:00.250,2025-01-06 08:10:00.750,Oak,,,,,,,,member
r02,classic_bike,2024-12-31 23:55:00,2025-01-01 00:05:00," Oak ",,,,,,,,casual
r03,electric_bike,2025-01-06 09:00:00,2025-01-06 09:05:00,"O'Neil, \"North\"",,,,,,,,casual
r04,classic_bike,2025-01-06 09:00:00,2025-01-06 09:05:00,,,,,,,,,member
r05,classic_bike,2025-01-06 09:00:00,2025-01-06 09:05:00,"  ",,,,,,,,member
r06,classic_bike,junk,2025-01-06 09:05:00,Oak,,,,,,,,member
r07,classic_bike,2025-01-06 09:00:00,,Oak,,,,,,,,member
r08,classic_bike
"""


def write_csv(folder):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "trips.csv"), "w", encoding="utf-8") as f:
        f.write(DIRTY_CSV)
    return folder


def test_parse_time_accepts_only_the_export_format(spark):
    texts = [
        ("2025-01-06 08:00:00", dt.datetime(2025, 1, 6, 8, 0)),
        ("2025-01-06 08:00:00.250", dt.datetime(2025, 1, 6, 8, 0, 0, 250000)),
        ("2025-01-32 08:15:00", None),
        ("01/14/2025 07:42", None),
        ("N/A", None),
        ("#VALUE!", None),
        ("2025", None),
        ("", None),
        (" 2025-01-06 08:00:00", None),
        ("2025-01-06 08:00:00.25", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [want for _, want in texts]


def test_dirty_csv_cleans_to_six_rides(spark, scratch):
    raw = read_trips_csv(spark, write_csv(f"{scratch}/raw"))
    assert raw.count() == 9
    clean = cleaning.clean_trips(raw)
    rows = clean.collect()
    assert len(rows) == 6
    names = sorted(r.start_station_name for r in rows)
    assert names == [" Oak ", "O'Neil, \"North\"", "Oak", "Oak", "Oak", "Oak"]
    r02 = [r for r in rows if r.start_station_name == " Oak "][0]
    assert r02.start_date == "20241231" and r02.start_hour == 23
    bad_start = [r for r in rows if r.start_time is None]
    assert len(bad_start) == 1 and bad_start[0].start_hour is None and bad_start[0].start_date is None
    # The empty end time of r07 passes the check and parses to null.
    assert len([r for r in rows if r.end_time is None]) == 1


def test_dirty_csv_reports(spark, scratch):
    clean = cleaning.clean_trips(read_trips_csv(spark, write_csv(f"{scratch}/raw")))
    top = [(r.start_station_name, r.rides) for r in ranking.top_stations(clean, 10).collect()]
    assert top == [("Oak", 4), (" Oak ", 1), ("O'Neil, \"North\"", 1)]
    daily = reports.mean_daily_rides(clean).first()
    assert daily.day_groups == 3 and daily.mean_daily_rides == 2.0
    pivot = [tuple(r) for r in reports.hourly_type_pivot(clean).collect()]
    assert pivot == [(None, 0, 1), (8, 0, 2), (9, 1, 1), (23, 1, 0)]
    quoted = ranking.station_trips(clean, spark.createDataFrame([("O'Neil, \"North\"",)], "station_name string"))
    assert quoted.count() == 1


def test_rejected_and_clean_rows_partition_the_export(spark, scratch):
    raw = read_trips_csv(spark, write_csv(f"{scratch}/raw"))
    rejected = cleaning.rejected_trips(raw)
    reasons = sorted((r.ride_id, r.reason) for r in rejected.collect())
    assert reasons == [("r04", "missing_station"), ("r05", "blank_station"), ("r08", "missing_station")]
    assert rejected.count() + cleaning.valid_trips(raw).count() == raw.count()


def test_rejection_order_and_tab_names(spark):
    rows = [
        ("a", None, None, None),
        ("b", " ", None, "x"),
        ("c", "S", None, "x"),
        ("d", "S", "x", None),
        ("e", "\t", "x", "x"),
        ("f", "S", "", ""),
    ]
    raw = spark.createDataFrame(rows, "ride_id string, start_station_name string, started_at string, ended_at string")
    got = dict((r.ride_id, r.r) for r in raw.select("ride_id", cleaning.rejection_reason().alias("r")).collect())
    assert got == {
        "a": "missing_station",
        "b": "blank_station",
        "c": "missing_start",
        "d": "missing_end",
        "e": None,
        "f": None,
    }


def test_load_job_is_idempotent(spark, scratch):
    folder = write_csv(f"{scratch}/raw")
    names = load_trips(spark, folder, raw_format="csv", database="ridewise_test_load", database_location=f"{scratch}/wh")
    first = spark.table(names.clean).count()
    names = load_trips(spark, folder, raw_format="csv", database="ridewise_test_load")
    assert spark.table(names.clean).count() == first == 6
    assert spark.table(names.rejected).count() == 3
    schema = dict((f.name, f.dataType.simpleString()) for f in spark.table(names.clean).schema.fields)
    assert schema["start_time"] == "timestamp_ntz" and schema["start_hour"] == "int"
    # The raw table is external: the files stay where they were.
    assert os.path.exists(os.path.join(folder, "trips.csv"))


def test_null_profile_counts_empty_text_as_present(spark):
    rows = [("2025-01-06 08:00:00", "", "Oak", None, ""), ("x", "2025-01-06 08:00:00", "Oak", "member", None)]
    raw = spark.createDataFrame(rows, "started_at string, ended_at string, start_station_name string, member_casual string, rideable_type string")
    profile = cleaning.null_profile(cleaning.clean_trips(raw)).first()
    assert tuple(profile) == (2, 1, 1, 1, 1)
    assert cleaning.unparsable_time_rides(raw).count() == 2
    assert raw.where(F.col("ended_at") == "").count() == 1


def test_load_job_follows_a_new_raw_folder(spark, data_root):
    from ridewise.plans.load import clean_trip_load, rejected_trip_rows

    for folder in ("sf0.001", "odd", "sf0.001"):
        tables = f"{data_root}/{folder}"
        clean = clean_trip_load(spark, tables).count()
        rejected = rejected_trip_rows(spark, tables).count()
        assert clean + rejected == spark.read.parquet(f"{tables}/trips_raw.parquet").count()
