"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.llm.common import saved


def _smallest(links: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest node among itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter. Returns ``node, root``, one row per node that has a
    link to another one. Each round hangs the larger neighbours of every node on
    the smallest one, then the smaller ones, until the links form stars. Only the
    smallest neighbour per node is aggregated, so a node with very many links
    needs no group in memory. An empty table gives an empty table.
    """
    a, b = links.columns
    ordered = lambda df: df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    edges = saved(ordered(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = ordered(larger)
        low = _smallest(edges)
        smaller = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(ordered(smaller.union(low.select("u", F.col("m").alias("v")))), "links")
