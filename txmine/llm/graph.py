"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmine.workspace import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its links (``a``, ``b``)
    reach, for each node that is not itself a root.

    Alternates two steps until nothing changes: each node hands its larger, then
    its smaller neighbours to the smallest one. Minima are formed before the
    shuffle and no neighbour list is gathered, so a node may have any degree.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        handed = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(handed.union(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
