"""Connected components of large graphs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.llm.staging import discard, stage


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge with ``least``, the smallest neighbour of its node ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and on none that hangs itself."""
    ends = links.selectExpr("a AS node", "1 AS above", "0 AS below").union(links.selectExpr("b", "0", "1"))
    found = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return found.where("above + below > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected links ``a``, ``b``.

    Every round hangs nodes on the smallest node near them, which shortens paths by half or more. Only links
    are kept, never the pairs within a component. Links of a node with itself are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links, "components")
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        hung = _to_least(larger)
        smaller = hung.select("a", F.col("least").alias("b")).union(hung.where("b != least").select("b", "least"))
        before, links = links, stage(smaller.distinct(), "components")
        discard(before)
    found = stage(links.union(links.select("b", "b").distinct()).toDF("node", "component"), "components")
    discard(links)
    return found
