"""The nearest earlier points on a sphere, found in growing grid cells instead of by comparing all pairs.

A point looks into the four cells around it, first of a fine grid. If the
points found there are nearer than anything outside can be, it is settled; the
others go on to cells four times as wide, in the end to a single one. So a
point in a town meets its neighbours, and only a remote one searches far. Time
is parted like space, so points that are too old do not travel.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, radians, sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.sources.staging import stage_shared

#: Logarithms of the number of cells around the equator: from cells some 150 m wide to a single one.
GRIDS = (18, 16, 14, 12, 10, 8, 6, 4, 0)


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """How far apart two points in degrees are: the squared half chord on a sphere of radius 1, which grows with the distance."""
    along, across = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    return along * along + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across


def cells(grid: int, around: bool) -> Column:
    """The cell of a point, or the four cells that reach at least half a width ``around`` it; columns wrap at 180 degrees."""
    if not grid:
        return F.array(F.lit(0).cast("long"))
    width, back, steps = 360 / 2**grid, 0.5 if around else 0, (0, 1) if around else (0,)
    column = [F.pmod(F.floor((F.col("lon") + 180) / width - back) + k, F.lit(2**grid)) for k in steps]
    row = [F.floor((F.col("lat") + 90) / width - back) + k for k in steps]
    return F.array(*((c * 2**32 + r).cast("long") for c in column for r in row))


def surely_seen(grid: int) -> Column:
    """The distance up to which the four cells around a point hold every other point."""
    if not grid:
        return F.lit(inf)
    aside = F.cos(F.radians("lat")) * sin(radians(180 / 2**grid))
    return (1 - F.sqrt(1 - aside * aside)) / 2


def nearest_earlier(
    points: DataFrame, group: str, owner: str, order: Sequence[str], values: Sequence[str], n: int, days: int
) -> DataFrame:
    """``points`` with ``near``: the ``n`` nearest others of the same ``group`` and another ``owner``, 1 to ``days`` days earlier.

    ``points`` has ``lat`` and ``lon`` in degrees and a date ``day``; none of
    them, the group and the owner is null. Of points equally far away, those
    with the greatest ``order`` come first. ``near`` has the ``values`` of each
    point, the nearest first; it is empty where no point fits.
    """
    period = F.floor(F.unix_date("day") / days)
    points = stage_shared(points.withColumn("_at", F.monotonically_increasing_id()), "points", None)
    own = dict.fromkeys([owner, "lat", "lon", "day", *order, *values])
    ranked = Window.partitionBy("_at").orderBy("apart", *(F.desc(f"near.{name}") for name in order))
    left, found = points.select("_at", group, owner, "lat", "lon", "day"), []
    for grid in GRIDS:
        asking = left.withColumn("period", period).withColumn("cell", F.explode(cells(grid, True)))
        others = points.select(group, F.explode(cells(grid, False)).alias("cell"), F.struct(*own).alias("near"), period.alias("period"))
        others = others.withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
        met = asking.join(others, [group, "period", "cell"]).withColumn("apart", distance(F.col("lat"), F.col("lon"), F.col("near.lat"), F.col("near.lon")))
        met = met.where((F.col(owner) != F.col(f"near.{owner}")) & F.datediff("day", "near.day").between(1, days))
        met = met.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)
        item = F.struct("rank", *(F.col(f"near.{name}").alias(name) for name in values))
        best = met.groupBy("_at").agg(F.array_sort(F.collect_list(item)).alias("near"), F.max("apart").alias("farthest"), F.any_value("lat").alias("lat"))
        if grid:
            best = best.where((F.size("near") == n) & (F.col("farthest") < surely_seen(grid)))
        found.append(stage_shared(best.select("_at", "near"), "nearest", None))
        left = left.join(found[-1], "_at", "left_anti")
    settled = found[0]
    for more in found[1:]:
        settled = settled.unionByName(more)
    none = F.array().cast(settled.schema["near"].dataType)
    return points.join(settled, "_at", "left").drop("_at").withColumn("near", F.coalesce("near", none))
