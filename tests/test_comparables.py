"""Nearest sales against distances of all pairs."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from statistics import median

import pytest

from parcelflow.operators.nearest import nearest_earlier
from parcelflow.plans import comparables, hedonics
from parcelflow.sources.tables import load_tables


def apart(a, b):
    """Great-circle distance in radians between two (latitude, longitude) pairs."""
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    chord = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(1, chord)))


def test_nearest_earlier_points_everywhere(spark):
    """Towns, a single tower, remote points, both sides of the date line and places near a pole."""
    draw = random.Random(2)
    towns = [(40.7, -74.0), (52.0, 179.995), (52.0, -179.995), (89.5, 10.0), (0.0, 0.001)]
    spots = [(a + draw.gauss(0, 0.02), b + draw.gauss(0, 0.02)) for a, b in towns for _ in range(60)]
    spots += [(40.71, -74.01)] * 60 + [(draw.uniform(-80, 80), draw.uniform(-179, 179)) for _ in range(40)]
    spots = [(a, (b + 180) % 360 - 180) for a, b in spots]
    rows = [(draw.choice("ab"), draw.randrange(200), k, *spot, date(2001, 1, 1) + timedelta(draw.randrange(900))) for k, spot in enumerate(spots)]
    points = spark.createDataFrame(rows, "town string, owner int, id int, lat double, lon double, day date")
    found = {r.id: [x.id for x in r.near] for r in nearest_earlier(points, "town", "owner", ["day", "id"], ["id"], 3, 365).collect()}
    for town, owner, k, lat, lon, day in rows:
        fitting = [r for r in rows if r[0] == town and r[1] != owner and 1 <= (day - r[5]).days <= 365]
        fitting.sort(key=lambda r: (round(apart((lat, lon), r[3:5]), 13), -r[5].toordinal(), -r[2]))
        assert found[k] == [r[2] for r in fitting[:3]], k


@pytest.mark.parametrize("which", ["small", "odd"])
def test_valuation_matches_plain_search(spark, request, which):
    tables = load_tables(spark, request.getfixturevalue(which))
    sales = comparables.located_sales(tables).collect()
    found = {(r.state_fips, r.trans_id, r.property_sequence_number): (r.n_comparables, r.estimated_price) for r in comparables.comparable_sales_valuation(tables).collect()}
    assert len(found) == len(sales) > 20
    for s in sales:
        near = [r for r in sales if r.state_fips == s.state_fips and r.import_parcel_id != s.import_parcel_id and 1 <= (s.day - r.day).days <= 365]
        near.sort(key=lambda r: (apart((s.lat, s.lon), (r.lat, r.lon)), -r.day.toordinal(), -r.trans_id, -r.import_parcel_id))
        rates = [float(r.sales_price_amount) / r.total_sqfeet for r in near[:5]]
        n, estimate = found[s.state_fips, s.trans_id, s.property_sequence_number]
        assert n == len(rates) and estimate == (pytest.approx(s.total_sqfeet * median(rates)) if rates else None)


def test_current_parcels_are_looked_up_once(spark, small, monkeypatch):
    asked, latest = [], hedonics.latest_parcel
    monkeypatch.setattr(hedonics, "latest_parcel", lambda *some, **more: asked.append(1) or latest(*some, **more))
    comparables.located_sales(load_tables(spark, small))
    assert len(asked) == 1
