"""Connected regions of counties that share ZIP areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def neighbour_links(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``members`` (fips) found in the same group
    (rows group, fips; repeats allowed): each to the smallest one there, not all pairs."""
    inside = groups.join(members.select("fips"), "fips", "left_semi")
    smallest = inside.groupBy("group").agg(F.min("fips").alias("a"))
    return inside.join(smallest, "group").where(F.col("fips") != F.col("a")).select("a", F.col("fips").alias("b")).distinct()


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, root) for every node; ``root`` is the smallest node that links (a, b) lead to.

    Each pass ties every root to the smallest root it touches, follows these ties to
    their end, doubling its steps, and keeps the links between roots that are still apart.
    No two of the roots that are left were linked before, so passes are few in long chains too.
    """
    roots = nodes.select("node", F.col("node").alias("root"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("up"))
        moved = True
        while moved:
            step = up.select(F.col("a").alias("up"), F.col("up").alias("further"))
            longer = up.join(step, "up").checkpoint()
            moved = not longer.where("further < up").isEmpty()
            up = longer.select("a", F.col("further").alias("up"))
        at = lambda table, column: (table.join(up.withColumnRenamed("a", column), column, "left")
                                    .withColumn(column, F.coalesce("up", column)).drop("up"))
        roots = at(roots, "root").select("node", "root").checkpoint()
        links = at(at(links, "a"), "b").where("a <> b").select("a", "b").distinct().checkpoint()
    return roots


def underserved_regions(screen: DataFrame, zcta_county: DataFrame, min_score: float) -> DataFrame:
    """Regions of neighbouring counties whose unit scores at least ``min_score``: region_id
    (the smallest fips), n_counties, counties, pop65. Counties that share a ZIP area are neighbours."""
    low = screen.where(F.col("screen_score") >= min_score).select("fips", "pop65").checkpoint()
    areas = (zcta_county.where(F.trim("GEOID_ZCTA5_20") != "")
             .select(F.col("GEOID_ZCTA5_20").alias("group"), F.col("GEOID_COUNTY_20").alias("fips")))
    found = connected(low.select(F.col("fips").alias("node")), neighbour_links(low, areas).checkpoint())
    return (low.join(found, F.col("fips") == F.col("node")).groupBy(F.col("root").alias("region_id"))
            .agg(F.count(F.lit(1)).alias("n_counties"), F.array_sort(F.collect_list("fips")).alias("counties"),
                 F.sum("pop65").alias("pop65")))
