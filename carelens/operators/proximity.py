"""Distance questions over points on the globe, answered through a grid.

Points are placed on a sphere of radius 1 in three dimensions and hashed to cubes of
a given side. A straight line between two points grows with their distance along the
surface, so all that lies within the side of a cube is in the same or a touching
cube: an equality join on cubes finds it, near the poles and the date line too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0088
AXES = ("x", "y", "z")

# Widths of the search for nearest points, in km. Cubes of the last cover the globe.
FIRST_REACH_KM = 100.0
WIDENING = 4


def on_globe(points: DataFrame) -> DataFrame:
    """Points (id, lat, lon in degrees) with valid coordinates, placed in space."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return (points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
            .withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points ``a`` and ``b``, given as structs with lat and lon."""
    half = lambda angle: F.pow(F.sin(F.radians(angle) / 2), 2)
    rise = half(F.col(f"{b}.lat") - F.col(f"{a}.lat"))
    turn = half(F.col(f"{b}.lon") - F.col(f"{a}.lon")) * F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat"))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(rise + turn, F.lit(1.0))))


def _side(reach_km: float) -> float:
    """The straight line that spans ``reach_km``, a trifle longer to allow for rounding."""
    return 2 * math.sin(min(reach_km / EARTH_KM, math.pi) / 2) * (1 + 1e-9)


def _candidates(points: DataFrame, targets: DataFrame, side: float) -> DataFrame:
    """(a, b, km) for every point and all targets in the cubes around it."""
    cell = lambda axis: F.floor(F.col(axis) / side)
    around = [F.explode(F.sequence(cell(axis) - 1, cell(axis) + 1)).alias(f"c{axis}") for axis in AXES]
    left = points.select(F.struct(*points.columns).alias("a"), *AXES)
    for axis, cells in zip(AXES, around):
        left = left.select("*", cells)
    right = targets.select(F.struct(*targets.columns).alias("b"), *[cell(axis).alias(f"c{axis}") for axis in AXES])
    return left.drop(*AXES).join(right, [f"c{axis}" for axis in AXES]).select("a", "b").withColumn("km", distance_km("a", "b"))


def pairs_within(points: DataFrame, targets: DataFrame, reach_km: float) -> DataFrame:
    """(a, b, km) for all points and targets at most ``reach_km`` apart; both from ``on_globe``."""
    return _candidates(points, targets, _side(reach_km)).where(F.col("km") <= reach_km)


def nearest(points: DataFrame, targets: DataFrame, k: int, first_reach_km: float = FIRST_REACH_KM) -> DataFrame:
    """(a, b, km, rank): the ``k`` nearest targets of every point, ties to the smaller target id.

    Each pass looks into the cubes around the points that are still open. A point is
    done when its k-th target is no further than a cube is wide, as nothing outside
    those cubes can be nearer; the others go on with cubes four times as wide. Fewer
    than ``k`` rows mean fewer than ``k`` targets. Both inputs come from ``on_globe``.
    """
    order = Window.partitionBy("a.id").orderBy("km", "b.id")
    reach, found, left = first_reach_km, [], points
    while True:
        whole_globe = _side(reach) >= 2
        side = max(2.0, _side(reach)) if whole_globe else _side(reach)
        ranked = (_candidates(left, targets, side).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= k).checkpoint())
        if whole_globe:
            found.append(ranked)
            break
        done = ranked.where((F.col("rank") == k) & (F.col("km") <= reach)).select(F.col("a.id").alias("id"))
        found.append(ranked.join(done, F.col("a.id") == F.col("id"), "left_semi"))
        left = left.join(done, "id", "left_anti")
        if left.isEmpty():
            break
        reach *= WIDENING
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
