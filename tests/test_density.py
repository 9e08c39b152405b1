"""Clusters of places against distances of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from parcelflow.operators.density import cubes_around, density_clusters
from parcelflow.plans import hot_spots
from parcelflow.sources.tables import load_tables


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, chord)))


def plainly(points, reach=2.0, at_least=5):
    """``{key: least core key of its cluster}`` of ``(key, place)`` pairs."""
    near = {k: [(round(km(a, b), 9), j) for j, b in points if km(a, b) <= reach] for k, a in points}
    cores, label = {k for k, found in near.items() if len(found) >= at_least}, {}
    for start in sorted(cores):
        todo = [] if start in label else [start]
        while todo:
            k = todo.pop()
            if k not in label:
                label[k] = start
                todo += [j for _, j in near[k] if j in cores]
    for k, found in near.items():
        if k not in cores and (reached := [x for x in found if x[1] in cores]):
            label[k] = label[min(reached)[1]]
    return label


@pytest.mark.parametrize("seed", range(3))
def test_clusters_everywhere(spark, seed):
    """Dense and thin towns, chains, repeated places, both sides of the date line, a pole, and places that are none."""
    draw = random.Random(seed)
    towns = [(40.7, -74.0, 0.02), (52.0, 180.0, 0.05), (89.99, 10.0, 0.02), (0.01, 0.01, 0.1), (-33.0, 151.0, 0.004)]
    spots = [(a + draw.gauss(0, w), b + draw.gauss(0, w)) for a, b, w in towns for _ in range(90)]
    spots += [(10 + k * 0.0179, 20.0) for k in range(12)] + [(11.0, 20.0)] * 4 + [(12.0, 20.0)] * 5 + [(12.01, 20.0)]
    spots = [(min(a, 90.0), (b + 180) % 360 - 180) for a, b in spots]
    rows = [(k, *spot) for k, spot in enumerate(draw.sample(spots, len(spots)))]
    odd = [(-1, math.inf, 1.0), (-2, None, 1.0), (-3, math.nan, 1.0)]
    points = spark.createDataFrame(rows + odd * 6, "id int, lat double, lon double")
    found = {r.id: r.cluster.id for r in density_clusters(points, ["id"], 2.0, 5).collect()}
    assert found == plainly([(k, spot) for k, *spot in rows])


def test_cubes_around_against_all_pairs(spark):
    draw = random.Random(5)
    cubes = sorted({tuple(draw.randrange(3000, 3020) for _ in range(3)) for _ in range(400)})
    number = {x * 2**42 + y * 2**21 + z: (x, y, z) for x, y, z in cubes}
    found = cubes_around(spark.createDataFrame([(k, 1) for k in number], "cell long, held long")).collect()
    near = {(a, b) for a, p in number.items() for b, q in number.items() if all(abs(i - j) <= 2 for i, j in zip(p, q, strict=True))}
    assert sorted((r.cell, r.other) for r in found) == sorted(near)


def test_no_points(spark):
    assert density_clusters(spark.createDataFrame([], "id int, lat double, lon double"), ["id"], 2.0, 5).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hot_spots_of_sales(spark, request, which):
    tables = load_tables(spark, request.getfixturevalue(which))
    sales = hot_spots.places_of_sales(tables).collect()
    wanted = plainly([((s.state_fips, s.trans_id, s.import_parcel_id), (s.lat, s.lon)) for s in sales])
    found = {(r.state_fips, r.trans_id, r.import_parcel_id): (r.hot_spot, r.n_sales) for r in hot_spots.sales_hot_spots(tables).collect()}
    named = ["-".join(map(str, spot)) for spot in wanted.values()]
    assert found == {k: (name, named.count(name)) for k, name in zip(wanted, named, strict=True)}
