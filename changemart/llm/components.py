"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.tasks import settled


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u")
        .join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The component of every linked node, as ``node``, ``component`` (its smallest node).

    ``links`` has two columns of one orderable type; direction, repeats and links
    of a node to itself do not matter.  Nodes without links are not returned.
    Each round shrinks paths to stars, so long chains need few rounds; every join
    is keyed by node and left to adaptive skew handling, and each round's links
    are kept in the shared folder.  Fails rather than return unfinished groups.
    """
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    links, before = settled(links), None
    for _ in range(max_rounds):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if tuple(state) == before or not state[0]:
            roots = links.select(F.col("v").alias("node")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
        before = tuple(state)
        links = settled(_small_star(_large_star(links)))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
