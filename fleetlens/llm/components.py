"""Connected components of a link table, by alternating large-star and small-star steps.

No link or component leaves the cluster, and the number of steps grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def _with_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with the smallest neighbour of its node; a hub's links need not meet in one task."""
    return links.join(links.groupBy(node).agg(F.min(other).alias("least")), node)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high").toDF("high", "low")).toDF("node", "other")
    return (_with_least(both, "node", "other").where("other > node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")))


def _small_star(links: DataFrame) -> DataFrame:
    starred = _with_least(links, "high", "low")
    rest = starred.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return starred.select("high", F.col("least").alias("low")).union(rest).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link at most, to a smallest node."""
    ends = (links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(links.select("low", F.lit(0), F.lit(1))))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of a link; the component is its smallest node.

    ``links`` has two integer columns without nulls; order, repeats and links of a
    node to itself don't matter.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high <> low").distinct(), "links")
    while not _settled(links):
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
