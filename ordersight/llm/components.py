"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(left, right)``; component is its smallest node.

    Each pass moves every node to the neighbour with the lowest hash, when that is lower
    than its own, and rewrites the links between the new places. The links shrink
    geometrically; a star is done after two passes, a long chain after about the
    logarithm of its length. Repeated links and links of a node to itself do no harm; a
    link with a null end is ignored.
    """
    edges = stored(
        links.select(F.col("left").cast("long"), F.col("right").cast("long"))
        .where("left is not null and right is not null").distinct(), "links"
    )
    places = edges.select(F.explode(F.array("left", "right")).alias("node")).distinct().withColumn("place", F.col("node"))
    edges = edges.where("left <> right")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("right").alias("left"), F.col("left").alias("right")))
        lowest = both.groupBy("left").agg(F.min(F.struct(F.xxhash64("right").alias("rank"), "right")).alias("best"))
        moves = stored(lowest.select(
            F.col("left").alias("old"),
            F.when(F.col("best.rank") < F.xxhash64("left"), F.col("best.right")).otherwise(F.col("left")).alias("new"),
        ), "moves")
        places = stored(
            places.join(moves, F.col("place") == F.col("old"), "left")
            .select("node", F.coalesce("new", "place").alias("place")), "places"
        )
        edges = stored(
            edges.join(moves, F.col("left") == F.col("old")).select(F.col("new").alias("left"), "right")
            .join(moves, F.col("right") == F.col("old")).select("left", F.col("new").alias("right"))
            .where("left <> right")
            .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct(),
            "links",
        )
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
