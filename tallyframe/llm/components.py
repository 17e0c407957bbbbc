"""Connected components of a link table, by repeated star contraction.

Each round re-hangs every node's neighbours on the smallest of them, first the
larger neighbours and then the smaller ones, until every component is a star
around its smallest node. The number of rounds grows with the logarithm of the
longest chain. Links never leave the executors; the driver sees two numbers a
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, component being the smallest node reachable.

    Links have no direction and may repeat; a link of a node to itself and
    links with a null end are ignored. Nodes without links are not returned.
    """
    stars = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub"))
        .distinct()
    )
    state = _state(stars)
    while True:
        stars = saved(_small_star(_large_star(stars)))
        before, state = state, _state(stars)
        if state == before:
            return stars.select("node", F.col("hub").alias("component")).union(
                stars.select("hub", F.col("hub").alias("component")).distinct()
            )


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum, which stay the same once nothing moves."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node next to it."""
    both = stars.select("node", "hub").union(stars.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    lowest = both.groupBy("node").agg(F.least(F.min("hub"), F.col("node")).alias("low"))
    larger = stars.select(F.col("hub").alias("node"), F.col("node").alias("moved"))
    return larger.join(lowest, "node").select(F.col("moved").alias("node"), F.col("low").alias("hub")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("hub").alias("low"))
    moved = stars.join(lowest, "node").where("hub <> low").select(F.col("hub").alias("node"), F.col("low").alias("hub"))
    return moved.union(lowest.select("node", F.col("low").alias("hub"))).distinct()
