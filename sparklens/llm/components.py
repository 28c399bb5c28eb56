"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import WorkFolder


def connected_components(edges: DataFrame, folder: WorkFolder) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``edges`` (a, b: long).

    Stars are joined in alternating passes: each node links its larger
    neighbours, then its smaller ones, to the smallest node near it.  The number
    of passes grows with the logarithm of a component's size.  Each pass is
    written to ``folder``, so lineage stays short and a lost executor costs one
    pass at most.  An empty table gives an empty result.
    """
    links = folder.save(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links-0")
    turn, seen = 0, None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.union(links.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(nearest).where("u <> v").distinct()
        turn += 1
        links = folder.save(small, f"links-{turn}")
        folder.drop(f"links-{turn - 1}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v")).distinct()
