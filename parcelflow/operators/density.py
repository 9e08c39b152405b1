"""Clusters of points on a sphere by density, without comparing all pairs.

Space is cut into cubes so small that any two points in one are neighbours. A
cube with enough points needs no distances: all of them are core points. The
points of other cubes, a handful in each, are compared with those of the cubes
around. Two cubes belong together if a core point of one is near one of the
other; boxes around ever smaller parts settle that, and points are compared only
in parts that may or may not be near enough.
"""

from __future__ import annotations

from itertools import product
from math import sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.components import connected_components
from parcelflow.operators.nearest import distance
from parcelflow.sources.staging import stage_shared

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
#: How often the sides of a cube are halved for each round of boxes.
HALVINGS = (0, 2, 4)
#: Logarithm of the number of cubes along a side of a block.
BLOCK = 3


def on_sphere() -> list[Column]:
    """``lat`` and ``lon`` as coordinates in space on a sphere of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def cube(side: float) -> Column:
    """The cube of a point as one number; neighbours along an axis differ by a power of two."""
    x, y, z = (F.floor((F.col(axis) + 2) / side).cast("long") for axis in AXES)
    return (x * 2**42 + y * 2**21 + z).cast("long")


def cubes_around(cells: DataFrame) -> DataFrame:
    """``cell``, ``held`` and ``other`` for each two of ``cells`` at most two cubes apart along every axis, itself included.

    They meet in blocks of cubes: a cube travels to its own block and to those it lies near, not to each cube around it.
    """
    along = lambda name: [F.shiftright(name, 42), F.shiftright(name, 21).bitwiseAND(2**21 - 1), F.col(name).bitwiseAND(2**21 - 1)]
    block = lambda steps: sum((F.shiftright(k + step, BLOCK) * 2**shift for k, step, shift in zip(along("cell"), steps, (42, 21, 0), strict=True)), F.lit(0))
    others = cells.select(F.col("cell").alias("other"), F.explode(F.array_distinct(F.array(*map(block, product((-2, 2), repeat=3))))).alias("block"))
    met = cells.withColumn("block", block((0, 0, 0))).join(others, "block")
    for one, other in zip(along("cell"), along("other"), strict=True):
        met = met.where(F.abs(one - other) <= 2)
    return met.select("cell", "held", "other")


def between_boxes(least: bool) -> Column:
    """The squared distance of the nearest or farthest places that two boxes ``p`` and ``q`` may hold."""
    total = F.lit(0.0)
    for axis in AXES:
        up, down = F.col(f"q.{axis}1") - F.col(f"p.{axis}0"), F.col(f"p.{axis}1") - F.col(f"q.{axis}0")
        along = F.greatest(-up, -down, F.lit(0.0)) if least else F.greatest(up, down)
        total = total + along * along
    return total


def apart(p: str, q: str) -> Column:
    return distance(F.col(f"{p}.lat"), F.col(f"{p}.lon"), F.col(f"{q}.lat"), F.col(f"{q}.lon"))


def linked_cubes(cores: DataFrame, pairs: DataFrame, side: float, half_chord: float) -> DataFrame:
    """Those ``pairs`` of cubes (``cell``, ``other``) that hold core points near each other."""
    limit, parent, found = 4 * half_chord, "cell", []
    left = pairs.select("cell", "other", F.col("cell").alias("part"), F.col("other").alias("other_part"))
    for halvings in HALVINGS:
        parts = cores.withColumn("in", F.col(parent)).withColumn("part", cube(side / 2**halvings))
        ends = [end for axis in AXES for end in (F.min(axis).alias(f"{axis}0"), F.max(axis).alias(f"{axis}1"))]
        boxes = parts.groupBy("in", "part").agg(*ends)
        box = F.struct(*(f"{axis}{end}" for axis in AXES for end in (0, 1)))
        p = boxes.select(F.col("in").alias("part"), F.col("part").alias("p_part"), box.alias("p"))
        q = boxes.select(F.col("in").alias("other_part"), F.col("part").alias("q_part"), box.alias("q"))
        met = left.join(p, "part").join(q, "other_part").where(between_boxes(True) <= limit * (1 + 1e-9))
        met = met.select("cell", "other", F.col("p_part").alias("part"), F.col("q_part").alias("other_part"), (between_boxes(False) <= limit * (1 - 1e-9)).alias("near"))
        met = stage_shared(met, "cube_pairs", None)
        found.append(met.where("near").select("cell", "other").distinct())
        left = met.drop("near").join(found[-1], ["cell", "other"], "left_anti")
        parent = f"cube_{halvings}"
        cores = cores.withColumn(parent, cube(side / 2**halvings))
    points = cores.select(F.col(parent).alias("part"), F.struct("lat", "lon").alias("p"))
    others = points.select(F.col("part").alias("other_part"), F.col("p").alias("q"))
    last = left.join(points, "part").join(others, "other_part").where(apart("p", "q") <= half_chord)
    found.append(last.select("cell", "other").distinct())
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def density_clusters(points: DataFrame, order: list[str], km: float, at_least: int) -> DataFrame:
    """``points`` that belong to a cluster, with ``cluster``, the ``order`` columns of its least core point.

    ``points`` has ``lat`` and ``lon`` in degrees; those without a finite place
    are in no cluster. A core point has ``at_least`` points within ``km``, itself
    included. Core points that near each other, and chains of them, are one
    cluster. Another point joins the nearest core point in reach, of equally near
    ones the least by ``order``. Points at one place all count.
    """
    half_chord = sin(km / EARTH_KM / 2) ** 2
    side = 0.999 * 2 * sqrt(half_chord / 3)
    x, y, z = on_sphere()
    places = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*order)).alias("least"))
    places = places.select("*", x.alias("x"), y.alias("y"), z.alias("z")).where(~F.isnan(F.col("x") + F.col("y") + F.col("z")))
    places = stage_shared(places.withColumn("cell", cube(side)), "places", None)

    cells = places.groupBy("cell").agg(F.sum("n").alias("held"))
    around = stage_shared(cubes_around(cells), "cubes_around", None)

    crowded = places.join(cells.where(F.col("held") >= at_least), "cell", "left_semi")
    lonely = places.join(cells.where(F.col("held") < at_least), "cell", "left_semi")
    near = around.where(F.col("held") < at_least).select("cell", "other")

    def meeting(some: DataFrame, others: DataFrame) -> DataFrame:
        """``some`` places in cubes with few points beside each of ``others`` in reach."""
        asking = some.select("cell", F.struct("lat", "lon").alias("p")).join(near, "cell")
        met = asking.join(others.select(F.col("cell").alias("other"), F.struct("lat", "lon", "n", "least", "cell").alias("q")), "other")
        return met.withColumn("apart", apart("p", "q")).where(F.col("apart") <= half_chord)

    counted = meeting(lonely, places).groupBy("p").agg(F.sum("q.n").alias("near")).where(F.col("near") >= at_least)
    lonely_cores = lonely.join(counted.select("p.lat", "p.lon"), ["lat", "lon"], "left_semi")
    cores = stage_shared(crowded.unionByName(lonely_cores, allowMissingColumns=False), "core_places", None)

    core_cells = cores.select("cell").distinct()
    pairs = around.where("cell < other").select("cell", "other").join(core_cells, "cell", "left_semi")
    pairs = pairs.join(core_cells.withColumnRenamed("cell", "other"), "other", "left_semi")
    edges = linked_cubes(cores, pairs, side, half_chord).toDF("src", "dst")
    labels = connected_components(edges).toDF("cell", "label")
    labels = core_cells.join(labels, "cell", "left").select("cell", F.coalesce("label", "cell").alias("label"))
    least = cores.join(labels, "cell").groupBy("label").agg(F.min("least").alias("cluster"))
    named = labels.join(least, "label").select("cell", "cluster")

    border = meeting(lonely.join(cores, ["lat", "lon"], "left_anti"), cores)
    border = border.groupBy("p").agg(F.min(F.struct("apart", "q.least", "q.cell")).alias("best")).select("p.lat", "p.lon", F.col("best.cell").alias("cell"))
    members = cores.select("lat", "lon", "cell").unionByName(border).join(named, "cell").select("lat", "lon", "cluster")
    return points.join(members, ["lat", "lon"])
