"""Find the nearest station of any point on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.functions.text import is_blank
from ridewise.sources.storage import shared_dir

EARTH_RADIUS_M = 6_371_000
TIE_M = 0.01  # stations whose distances differ by less are equally near
DEGREES = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Sides of the cubes that hold stations, from coarse to fine, in Earth radii.  The
# finest are 3 km wide.
CUBE_SIDES = (1 / 4, 1 / 32, 1 / 256, 1 / 2048)
CUBES_PER_AXIS = 1 << 13  # more than twice the finest scale
SLACK = 1e-8  # Earth radii, above the tie distance and rounding


def degrees(text: str, limit: int) -> Column:
    """A coordinate from its text; null unless it is a decimal number within ``limit`` of zero."""
    number = F.when(F.col(text).rlike(DEGREES), F.col(text).try_cast("double"))
    return F.when(F.abs(number) <= limit, number)


def located_lines(raw: DataFrame) -> DataFrame:
    """Raw trip lines that have a start point, with ``lat`` and ``lng`` as numbers."""
    return raw.withColumns({"lat": degrees("start_lat", 90), "lng": degrees("start_lng", 180)}).where("lat IS NOT NULL AND lng IS NOT NULL")


def _no_id() -> Column:
    return F.col("start_station_id").isNull() | F.col("start_station_id").rlike(r"(?U)\A\s*\z")


def station_positions(raw: DataFrame) -> DataFrame:
    """``station_id, lat, lng``: the median start point of each station id's rides.

    Rides are folded to distinct coordinates before the shuffle, so a busy station costs
    no more than the precision of its coordinates allows.
    """
    return (
        located_lines(raw)
        .where(~_no_id())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))
    )


def stationless_rides(raw: DataFrame) -> DataFrame:
    """``ride_id, lat, lng`` of the rides with a start point that name no start station in any way."""
    name = F.col("start_station_name")
    return located_lines(raw).where(_no_id() & (name.isNull() | is_blank(name))).select("ride_id", "lat", "lng")


def great_circle_m(lat: str, lng: str, to_lat: str, to_lng: str) -> Column:
    """Metres between two points on a sphere, exact for near and for opposite points alike."""
    a, b = F.radians(lat), F.radians(to_lat)
    turn = F.radians(F.col(to_lng) - F.col(lng))
    across = F.hypot(F.cos(b) * F.sin(turn), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn))
    return F.atan2(across, F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(turn)) * EARTH_RADIUS_M


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    return points.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cube(side: float) -> Column:
    x, y, z = (F.floor((F.col(c) + 1) / side).cast("long") for c in "xyz")
    return (x * CUBES_PER_AXIS + y) * CUBES_PER_AXIS + z


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_station(points: DataFrame, stations: DataFrame) -> DataFrame:
    """``lat, lng, station_id, distance_m`` for each different point, however far its station is.

    Stations lie in cubes within larger cubes.  A point starts with the largest cubes and
    keeps only those that can hold its nearest station; the next step looks at the smaller
    cubes inside.  So a point meets a few cubes of each size and the stations of a few of
    the smallest, never all of them.  Stations less than a centimetre apart in distance
    tie, and the smallest id wins.  Without stations there are no rows.
    """
    shared_dir(stations.sparkSession)
    placed = _on_sphere(stations).checkpoint(eager=True)  # one row per station, read once per cube size
    largest = [r[0] for r in placed.select(_cube(CUBE_SIDES[0])).distinct().collect()]  # a few hundred cover the globe
    point = Window.partitionBy("lat", "lng")
    left = _on_sphere(points.select("lat", "lng").distinct()).withColumn("cube", F.explode(F.lit(largest).cast("array<bigint>")))
    for outer, side in zip(CUBE_SIDES, CUBE_SIDES[1:]):
        bounds = [f(c).alias(f"{name}_{c}") for c in "xyz" for name, f in (("low", F.min), ("high", F.max))]
        inner = placed.groupBy(_cube(outer).alias("cube"), _cube(side).alias("inner")).agg(*bounds)
        gaps = [F.greatest(F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"), F.lit(0.0)) for c in "xyz"]
        spans = [F.greatest(F.abs(F.col(f"low_{c}") - F.col(c)), F.abs(F.col(f"high_{c}") - F.col(c))) for c in "xyz"]
        left = (
            left.join(inner, "cube")
            .withColumns({"least": _length(gaps), "reach": F.min(_length(spans)).over(point)})
            .where(F.col("least") <= F.col("reach") + SLACK)
            .select("lat", "lng", "x", "y", "z", F.col("inner").alias("cube"))
        )
    candidates = placed.select(_cube(CUBE_SIDES[-1]).alias("cube"), "station_id", F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"))
    measured = left.join(candidates, "cube").withColumn("distance_m", great_circle_m("lat", "lng", "to_lat", "to_lng"))
    return (
        measured.withColumn("least", F.min("distance_m").over(point))
        .where(F.col("distance_m") < F.col("least") + TIE_M)
        .groupBy("lat", "lng")
        .agg(F.min(F.struct("station_id", "distance_m")).alias("nearest"))
        .select("lat", "lng", "nearest.*")
    )


def assign_stations(raw: DataFrame) -> DataFrame:
    """``ride_id, station_id, distance_m`` of every ride that names no start station but has a start point.

    Many such rides share a rounded point, so each point is looked up once.  If no ride
    names a station, the last two columns are null.
    """
    rides = stationless_rides(raw)
    found = nearest_station(rides, station_positions(raw))
    return rides.join(found, ["lat", "lng"], "left").select("ride_id", "station_id", F.round("distance_m", 3).alias("distance_m"))
