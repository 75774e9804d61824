"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.session import materialise


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("node", "peer").union(links.select(F.col("peer").alias("node"), F.col("node").alias("peer")))


def _towards_lowest(neighbours: DataFrame, keep) -> DataFrame:
    """Link the neighbours that ``keep`` selects to the lowest node of each neighbourhood."""
    lowest = neighbours.groupBy("node").agg(F.min("peer").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    joined = neighbours.join(lowest, "node")
    return joined.where(keep).select(F.col("peer").alias("node"), F.col("low").alias("peer"))


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Lowest reachable node for every node that has a link: (node, component).

    Alternates two steps until the links no longer change: every node passes
    its larger neighbours to the lowest node it sees, then does the same with
    its smaller ones. Each step shortens chains by a constant factor, so a
    chain of n nodes needs about log n passes, and the links never outgrow the
    input. Null ends and self links are ignored; nodes without any other link
    are not returned.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where(F.col("a") != F.col("b"))
    now = materialise(
        ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer")).distinct(), "links")
    before, after = None, _signature(now)
    while after != before:
        larger = _towards_lowest(_both_ways(now), F.col("peer") > F.col("node")).distinct()
        # Smaller neighbours: each link already points from the higher node down.
        lowest = larger.groupBy("node").agg(F.min("peer").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("peer", "low"), F.struct(F.col("node").alias("peer"), "low"))).alias("l"))
        now = materialise(
            smaller.select(F.col("l.peer").alias("node"), F.col("l.low").alias("peer"))
            .where("node != peer").distinct(), "links")
        before, after = after, _signature(now)
    roots = now.select(F.col("peer").alias("node"), "peer").distinct()
    return now.select("node", "peer").union(roots).withColumnRenamed("peer", "component")
