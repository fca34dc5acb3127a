"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.lineage import cut_lineage

# Links that one task handles.  A graph of few links isn't spread over all shuffle partitions in every round.
LINKS_A_TASK = 200_000


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum over them, which tell whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of every node in ``links`` (``a``, ``b``).

    Each round points every node and its larger neighbours at the smallest node next to it, first for larger, then
    for smaller neighbours, until only stars are left; this takes about log2(n) rounds even for long chains.  Only
    minima per node are gathered, so a node with very many links costs one partial row per task.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, state = None, _state(links)
    while state != before:
        before, tasks = state, 1 + state[0] // LINKS_A_TASK
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.where("low < a").select("a", F.col("low").alias("b"))).coalesce(tasks).distinct())
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        links = cut_lineage(wide.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                        F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
                            .select("l.*").where("a <> b").coalesce(tasks).distinct().coalesce(tasks))
        state = _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def joined_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more ``links`` (``a``, ``b``) came to the graph whose components are ``groups``."""
    return components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
