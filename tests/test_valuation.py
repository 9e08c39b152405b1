"""The robust price model against a dense solver, and with prices spoilt on purpose."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from parcelflow.plans import valuation
from parcelflow.sources.tables import load_tables


def dense_fit(x, y):
    """Huber's estimate by many reweighted least squares over all rows at once."""
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    for _ in range(5000):
        r = np.abs(y - design @ beta)
        w = np.sqrt(np.where(r <= valuation.BEND, 1, valuation.BEND / np.maximum(r, 1e-300)))
        beta = np.linalg.lstsq(design * w[:, None], y * w, rcond=None)[0]
    return beta


def test_fits_match_dense_solver_and_withstand_outliers(spark):
    draw = random.Random(4)
    rows = []
    for state in ("01", "02"):
        for k in range(300):
            size, year = draw.uniform(6, 9), float(draw.randint(1990, 2016))
            price = 3 + 0.9 * size + 0.03 * (year - 1990) + draw.gauss(0, 0.1)
            spoilt = state == "02" and k % 10 == 0
            rows.append((state, size, year, -2.0 if spoilt else price))
    rows += [("03", 7.0, float(k), 1.0) for k in range(50)] + [("04", float(k), k * 1.5, 1.0) for k in range(29)]
    df = spark.createDataFrame(rows, "state string, size double, year double, y double")
    fits = valuation.robust_fits(df, "state", ("size", "year"))
    assert set(fits) == {"01", "02"}
    for state, fit in fits.items():
        some = np.array([r[1:] for r in rows if r[0] == state])
        assert fit == pytest.approx(dense_fit(some[:, :2], some[:, 2]), rel=1e-6)
        assert fit[1:] == pytest.approx([0.9, 0.03], abs=0.05)


def test_estimates(spark, data_root):
    tables = load_tables(spark, str(data_root / "sf0.01"))
    rows = valuation.home_value_estimates(tables).collect()
    assert len({(r.state_fips, r.import_parcel_id) for r in rows}) == len(rows) > 100
    assert all(math.isfinite(r.estimated_value) and r.estimated_value > 0 for r in rows)
    assert len({(r.state_fips, r.value_year) for r in rows}) == len({r.state_fips for r in rows})
