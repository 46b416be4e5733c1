"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.common import saved


def connected(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b: longs) its ``component``, the smallest node it reaches.

    Every round links the larger neighbours of each node to the smallest one, then the
    smaller neighbours, until only links to the smallest node of each component are left.
    A round shuffles as many rows as there are edges; the number of rounds grows with the
    logarithm of the longest path. Each round is saved, so a lost executor costs little.
    """
    links = _round_end(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = saved(_nearest(both), "component_links")
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _round_end(larger)
        nearest = saved(_nearest(larger), "component_links")
        smaller = larger.join(nearest, "a")
        links = _round_end(
            smaller.where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(nearest.select("a", F.col("least").alias("b")))
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _round_end(links: DataFrame) -> DataFrame:
    return saved(links.distinct(), "component_links")


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
