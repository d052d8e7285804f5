"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.running import stored

LINK = ["node", "root"]


def _lowest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("node").agg(F.min("root").alias("low")), "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node it sees."""
    both = links.union(links.select(F.col("root"), F.col("node")))
    return (
        _lowest(both).filter("root > node")
        .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    ends = F.explode(F.array("node", "root")).alias("end")
    return _lowest(links).select("low", ends).filter("end > low").select(F.col("end").alias("node"), F.col("low").alias("root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (two columns of longs) but the smallest of its component.

    ``root`` is that smallest node.  Stars are contracted in turns, so the
    number of passes grows with the logarithm of the longest path.  Each pass
    is written to the shared folder.  Links with a null end are ignored.
    """
    a, b = links.columns
    clean = links.filter(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    now, seen = stored(clean.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64(*LINK).cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now
        now, seen = stored(_small_star(_large_star(now)), "links"), state
