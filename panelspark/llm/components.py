"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """Smallest node of each component, for every node that has an edge and
    isn't that smallest node itself.

    ``edges`` holds two columns ``a`` and ``b`` of one ordered type; loops and
    nulls are ignored. Returns ``a`` (node) and ``b`` (root). Large-star and
    small-star rounds alternate until the edges no longer change. Each round
    is written to the shared work folder, so a lost executor repeats one round
    at most. Neighbour lists are never gathered: a round only takes minima,
    which combine before the shuffle.
    """
    now = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before = state
        now = cut_lineage(_small_star(_large_star(now)), "edges")
