"""Connected components of a graph given as links, by star contraction.

Every round links each node's larger neighbours to its smallest neighbour
(large star), then each node's smaller neighbours to the smallest of them
(small star).  Links only ever move towards smaller nodes, so the number of
links never grows and a chain of n nodes needs about log n rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "node"))
    least = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
    return (
        both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.where("node <> low").union(least.select("node", "least")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one ordered type, a link per row; direction,
    repeats and links from a node to itself don't matter.  Returns ``node``
    and ``component``, one row for each node with a link to another.  Each
    round is written to ``spark.checkpoint.dir``, so a lost executor costs a
    round at most.  A node with very many links is split by Spark's adaptive
    skew join.
    """
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = now
        links = _small_star(_large_star(links)).checkpoint()
