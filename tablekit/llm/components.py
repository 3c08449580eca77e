"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and the nodes it has links to."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns a, b) its component's smallest node.

    Alternates two steps until the links stop changing: every node ties its
    larger neighbours to its smallest one, then its smaller neighbours. The
    links never outnumber the input, each step is one aggregation and one
    join, and the links are written to the shared folder between the steps.
    Returns node, component_id; nodes without links are not listed.
    """
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        larger = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = _nearest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        links = cut_lineage(smaller.where("a <> b").distinct(), "links")
