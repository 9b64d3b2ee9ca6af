"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import new_folder


def _stored(edges: DataFrame) -> DataFrame:
    """The edges written to the shared folder and read again, which also cuts their lineage."""
    folder = new_folder(edges.sparkSession, "edges")
    edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (longs ``a, b``) that is not its component's smallest.

    Alternates large-star and small-star steps: each node hands its neighbours
    its smallest neighbour, until every edge leads to a root.  The rounds grow
    with the logarithm of the graph's diameter.
    """
    links = _stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .where("node > root").distinct())
    state = None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        links = _stored(small.select("node", F.col("low").alias("root"))
                        .union(small.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root")))
                        .distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
