"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercube.llm.common import keep_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node hands itself and its smaller
    neighbours to the smallest. Each round is two joins of narrow rows, written
    to the shared folder; the number of rounds grows with the logarithm of the
    longest chain. Returns node, component for nodes with an edge to another.
    """
    links = keep_table(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select("b", "low")
                 .union(lowest.select("a", "low")).toDF("a", "b"))
        links = keep_table(small.distinct(), "links")
