"""Nearest stations against a comparison with all of them, and settled rhythm groups."""

import math
import random

import numpy as np
import pytest

from ridewise.operators import nearest, rhythms
from ridewise.plans import stations
from ridewise.plans.tables import clean_rides


def metres(a, b):
    def place(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return np.array([math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)])

    p, q = place(*a), place(*b)
    return math.atan2(np.linalg.norm(np.cross(p, q)), p @ q) * 6_371_000


def test_nearest_station_anywhere(spark):
    rng = random.Random(3)
    city = [(f"c{i}", 41.8 + rng.gauss(0, 0.05), -87.6 + rng.gauss(0, 0.05)) for i in range(150)]
    world = [(f"w{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(25)]
    sites = [*city, *world, ("edge", 0.0, 180.0), ("pole", 90.0, 17.0), ("twin b", 10.0, 10.0), ("twin a", 10.0, 10.00000001)]
    points = [(41.8 + rng.gauss(0, 0.1), -87.6 + rng.gauss(0, 0.1)) for _ in range(60)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(0.0, -180.0), (0.01, -179.99), (90.0, -100.0), (-90.0, 0.0), (10.0, 10.0), (10.0, 10.0)]
    for some in (sites, city, sites[:1]):
        got = nearest.nearest_station(spark.createDataFrame(points, "lat double, lng double"), spark.createDataFrame(some, "station_id string, lat double, lng double"))
        rows = got.collect()
        assert len(rows) == len(set(points))
        for r in rows:
            far = {s: metres((r["lat"], r["lng"]), (lat, lng)) for s, lat, lng in some}
            assert r["station_id"] == min(s for s, d in far.items() if d < min(far.values()) + 0.01)
            assert abs(r["distance_m"] - far[r["station_id"]]) < 0.005


def test_which_rides_get_a_station(spark):
    schema = "ride_id string, start_station_name string, start_station_id string, start_lat string, start_lng string"
    rows = [
        ("named", "A St", "7", "1.0", "1.0"), ("named", "A St", "7", "3.0", "1"), ("id only", None, "7", "2", "1"),
        ("lost", None, None, "2.0", "1.0"), ("lost", "  ", " \t", "2.0", "1.0"), ("tab", "\t", None, "2.0", "1.0"),
        ("no point", None, None, None, "1.0"), ("word", None, None, "north", "1.0"), ("nan", None, None, "NaN", "1.0"),
        ("too far", None, None, "91", "1.0"), ("name only", "A St", "", "2.0", "1.0"),
    ]
    raw = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in nearest.assign_stations(raw).collect()] == [("lost", "7", 0.0)] * 2
    unknown = nearest.assign_stations(raw.where("ride_id = 'lost'")).collect()
    assert [tuple(r) for r in unknown] == [("lost", None, None)] * 2


def check_settled(profiles, groups):
    """Every station is nearest to the mean of its own group, and equal profiles share one."""
    group = {r["start_station_name"]: r["group_id"] for r in groups.collect()}
    rows = profiles.collect()
    assert len(group) == len(rows)
    points = np.array([r["profile"] for r in rows])
    mine = np.array([group[r["start_station_name"]] for r in rows])
    different = {tuple(p) for p in points.tolist()}
    assert sorted(set(mine.tolist())) == list(range(min(4, len(different))))
    centres = np.array([points[mine == g].mean(axis=0) for g in range(mine.max() + 1)])
    distance = np.linalg.norm(points[:, None] - centres[None], axis=2)
    assert (distance[np.arange(len(rows)), mine] <= distance.min(axis=1) + 1e-6).all()
    assert len({(*p, g) for p, g in zip(points.tolist(), mine.tolist())}) == len(different)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rhythm_groups_are_settled(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    check_settled(rhythms.hourly_profiles(clean_rides(spark, tables_dir)), stations.station_rhythm_groups(spark, tables_dir))


@pytest.mark.parametrize("kinds", [1, 2, 3, 4, 5])
def test_few_rhythms(spark, kinds):
    rides = [(f"{kind} {i}", hour) for kind in range(kinds) for i in range(1 + 9 * (kind == 0)) for hour in (kind, 12, None)]
    profiles = rhythms.hourly_profiles(spark.createDataFrame(rides, "start_station_name string, start_hour int"))
    check_settled(profiles, rhythms.group_by_rhythm(profiles))
    assert rhythms.group_by_rhythm(profiles.limit(0)).count() == 0
