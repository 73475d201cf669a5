"""Connected components of a link table, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carelens.llm.tables import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One contraction of (high, low) links: every node's larger neighbours, then
    its smaller ones, are linked to the smallest of them all."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("best"))
    up = (both.where("low > high").join(smallest, "high")
          .select(F.col("low").alias("high"), F.least("high", "best").alias("low")).distinct())
    below = up.groupBy("high").agg(F.min("low").alias("best"))
    down = up.join(below, "high")
    return (down.select("high", F.col("best").alias("low"))
            .unionByName(down.where("low > best").select(F.col("low").alias("high"), F.col("best").alias("low")))
            .distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b; any order,
    repeats allowed) except those that are the smallest of their component.

    ``component`` is the smallest node reachable. Each pass is stored; the passes
    end when one changes nothing, after a number that grows with the logarithm of
    the longest chain. A node with very many links is one aggregated row per task
    before the shuffle, and adaptive execution splits its join partition.
    """
    current = (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
               .distinct())
    seen = None
    while True:
        seal = Observation()
        counted = current.observe(seal, F.count(F.lit(1)).alias("rows"),
                                  F.bit_xor(F.xxhash64("high", "low")).alias("mark"))
        current = stored(counted, "components")
        if seal.get == seen:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = seal.get
        current = _towards_smallest(current)
