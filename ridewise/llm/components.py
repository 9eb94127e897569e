"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.common import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``least``, the smallest of u and its neighbours.

    The minimum is an aggregate joined back, not a window, so a node with very
    many neighbours is combined inside the map tasks first.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("w"), F.least("u", "m").alias("least")
    )
    return edges.join(least, F.col("u") == F.col("w")).select("u", "v", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (u, v) but the roots themselves.

    ``root`` is the smallest node that can be reached.  Each pass hangs the
    larger neighbours of a node, then its smaller ones, below the smallest of
    them, and ends when a pass changes nothing; passes grow with the logarithm
    of a component's size.  Every pass is written to the shared folder.
    """
    current = stored(
        edges.where("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct(),
        "components",
    )
    seen = None
    while True:
        signature = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if signature == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = signature
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _with_least(large.distinct())
        links = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(
            small.select("u", F.col("least").alias("v"))
        )
        current = stored(links.where("u <> v").distinct(), "components")
