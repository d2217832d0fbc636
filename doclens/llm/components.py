"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclens.session import broadcast_if_small, cut_lineage


def _hang_on_lowest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the lowest of them all."""
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = links.join(lowest, "a")
    if larger_only:
        moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other only, on which nothing else but such nodes hang."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs")) \
                .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("links"))
    return nodes.filter("hangs > 0 AND links > 1").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the lowest node of its component) for each node in ``links`` (a, b) that isn't a root itself.

    Every round links whole neighbourhoods to their lowest member, so long chains fold up
    in about log2 of their length. Links of a node to itself and repeated links do no harm.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while not _are_stars(links):
        links = cut_lineage(_hang_on_lowest(_hang_on_lowest(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def merge_components(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components (node, root) after ``links`` (a, b) between their roots, or nodes outside them, are added."""
    moved = connected_components(links)
    if components is None:
        return moved
    target = broadcast_if_small(moved.select(F.col("node").alias("root"), F.col("root").alias("new_root")), moved.count() * 32)
    kept = components.join(target, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
    return cut_lineage(kept.unionByName(moved))
