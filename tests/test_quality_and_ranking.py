"""Repeated ride ids, name variants, top-k ties and the approximate reports."""

import unicodedata
from collections import Counter

from ridewise.operators import quality, ranking
from ridewise.plans import reports
from ridewise.plans.tables import clean_rides
from ridewise.schemas import RAW_TRIP_COLUMNS


def raw_rows(spark, rows):
    full = [tuple(list(r) + [None] * (len(RAW_TRIP_COLUMNS) - len(r))) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_TRIP_COLUMNS))


def test_duplicate_ride_ids_count_lines_and_contents(spark):
    raw = raw_rows(
        spark,
        [
            ("X1", "classic_bike", "a", "b"),
            ("X1", "classic_bike", "a", "b"),
            ("X2", None, "a", "b"),
            ("X2", None, "a", "c"),
            ("X2", None, "a", "c"),
            ("X3", "classic_bike", "a", "b"),
        ],
    )
    got = {r.ride_id: (r.lines, r.distinct_lines) for r in quality.duplicate_ride_ids(raw).collect()}
    assert got == {"X1": (2, 1), "X2": (3, 2)}


def test_name_variants_cover_case_space_and_unicode_form(spark):
    composed = unicodedata.normalize("NFC", "Café Rd")
    decomposed = unicodedata.normalize("NFD", "Café Rd")
    names = [composed, decomposed, "CAFÉ RD", " Café Rd ", "Oak", "Oak", "\t"]
    trips = spark.createDataFrame([(n,) for n in names], "start_station_name string")
    got = {r.variant: (r.normal_name, r.rides) for r in quality.station_name_variants(trips).collect()}
    normal = composed.lower()
    assert got == {composed: (normal, 1), decomposed: (normal, 1), "CAFÉ RD": (normal, 1), " Café Rd ": (normal, 1)}


def test_top_stations_break_ties_by_code_point(spark):
    names = ["b", "a", "B", "a", "b", "é", "z"]
    trips = spark.createDataFrame([(n,) for n in names], "start_station_name string")
    got = [(r.start_station_name, r.rides) for r in ranking.top_stations(trips, 4).collect()]
    assert got == [("a", 2), ("b", 2), ("B", 1), ("z", 1)]


def test_approximate_reports_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    names = [r.start_station_name for r in clean_rides(spark, tables).select("start_station_name").collect()]
    exact = Counter(n for n in names if n is not None)
    est = reports.approx_distinct_stations(spark, tables).first().stations
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    n = sum(exact.values())
    top = reports.approx_top_stations(spark, tables).collect()
    assert len(top) == 10
    for r in top:
        assert abs(r.rides - exact[r.start_station_name]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {s for s, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= {r.start_station_name for r in top}


def test_peak_hour_ties_go_to_earliest(spark):
    rows = [("A", 9), ("A", 9), ("A", 7), ("A", 7), ("A", None), ("A", None), ("A", None), ("B", None)]
    trips = spark.createDataFrame(rows, "start_station_name string, start_hour int")
    got = [tuple(r) for r in ranking.peak_hour_by_station(trips).collect()]
    assert got == [("A", 7, 2)]
