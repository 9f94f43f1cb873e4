"""Connected components of a graph given as links, by random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``links`` (a, b).

    In each round every node moves to the neighbour, or itself, that comes first
    in a random order, and links inside a merged node vanish.  A constant share
    of the nodes goes per round whatever the graph's shape, long chains
    included.  A node's moves are minima, which Spark combines before shuffling.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    merged = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("root", F.col("node")))
    turn = 0
    while not links.isEmpty():
        turn += 1
        first = lambda column: F.struct(F.xxhash64(F.lit(turn), column).alias("place"), column.alias("to"))
        both = links.union(links.select("b", "a"))
        moves = stored(both.groupBy(F.col("a").alias("root"))
                       .agg(F.least(F.min(first(F.col("b"))), F.first(first(F.col("a")))).alias("best"))
                       .select("root", F.col("best.to").alias("to")))
        merged = stored(merged.join(moves, "root", "left")
                        .select("node", F.coalesce("to", "root").alias("root")))
        renamed = links
        for end in ("a", "b"):
            renamed = (renamed.join(moves.withColumnRenamed("root", end), end)
                       .drop(end).withColumnRenamed("to", end))
        links = stored(renamed.select("a", "b").where("a <> b").distinct())
    least = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(least, "root").select("node", "component")
