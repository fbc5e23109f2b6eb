"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmix.llm.common import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a long, b long)`` with the smallest node they can reach.

    Returns ``node, component`` for every node that is not itself the smallest of its component.
    Alternates large-star and small-star steps, which replace links by links to the smallest
    neighbour, until every component is a star.  Each step is two aggregations with map-side combine
    and two equi-joins, so a node with very many links is split by adaptive skew handling; no
    component is ever gathered in one place.  Null ends, loops and repeated edges are ignored.
    """
    links = settle(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    mark = _fingerprint(links)
    while mark[0]:
        links = settle(_small_star(_large_star(links)), "links")
        before, mark = mark, _fingerprint(links)
        if mark == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (
        both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash sum: equal for equal edge sets."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
