"""Group stations by the hours at which their rides start."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.sources.storage import shared_dir

HOURS = range(24)
SETTLED = 4e-7  # a centre that moves less leaves no station nearer to another by twice as much


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """``start_station_name, rides, profile``: the share of a station's rides in each hour of day.

    Rides without a start hour are left out.
    """
    counts = (
        trips.where(F.col("start_hour").isNotNull())
        .groupBy("start_station_name")
        .agg(F.count(F.lit(1)).alias("rides"), *(F.count_if(F.col("start_hour") == h).alias(f"h{h}") for h in HOURS))
    )
    return counts.select("start_station_name", "rides", F.array(*(F.col(f"h{h}") / F.col("rides") for h in HOURS)).alias("profile"))


def _nearest(centres: list[list[float]]) -> Column:
    """``struct(distance, group_id)`` of the centre nearest to ``profile``."""

    def distance(centre: list[float]) -> Column:
        squares = F.zip_with("profile", F.lit(centre), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("group_id")) for i, c in enumerate(centres))))


def group_by_rhythm(profiles: DataFrame, groups: int = 4, seed: int = 42) -> DataFrame:
    """``start_station_name, rides, group_id``: stations with a similar rhythm share a group.

    MLlib's k-means gives the first centres.  They then move to the mean of their stations
    until none moves any more, so in the end no station is nearer to another group's
    centre.  A centre left without stations starts anew at the station farthest from its
    own.  With fewer different profiles than ``groups``, each has a group of its own.
    Each step is one aggregate that returns a row per group.
    """
    shared_dir(profiles.sparkSession)
    profiles = profiles.checkpoint(eager=True)
    groups = profiles.select("profile").distinct().limit(groups).count()
    if groups == 0:
        return profiles.select("start_station_name", "rides", F.lit(0).alias("group_id"))
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    centres = [[0.0] * len(HOURS)]
    if groups > 1:
        centres = [c.tolist() for c in KMeans(k=groups, seed=seed).fit(vectors).clusterCenters()]
    moved = math.inf
    while moved > SETTLED:
        placed = profiles.select("profile", _nearest(centres).alias("near"))
        found = (
            placed.groupBy("near.group_id")
            .agg(F.array(*(F.avg(F.col("profile")[h]) for h in HOURS)).alias("mean"), F.max(F.struct("near.distance", "profile")).alias("farthest"))
            .orderBy("group_id")
            .collect()
        )
        means = [r["mean"] for r in found]
        if len(found) < groups:
            centres = [*means, max(r["farthest"] for r in found)["profile"]]
        else:
            moved = max(math.dist(centres[r["group_id"]], r["mean"]) for r in found)
            if moved > SETTLED:
                centres = means
    return profiles.select("start_station_name", "rides", _nearest(centres)["group_id"].alias("group_id"))
