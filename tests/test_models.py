"""Price models against brute-force least squares on the collected observations."""

from __future__ import annotations

import numpy as np
import pytest

from parcelflow.plans import models
from parcelflow.sources.tables import load_tables

FEATURES = list(models.FEATURES)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.01"))


def _ols(frame):
    x = np.column_stack([np.ones(len(frame))] + [frame[f].to_numpy(float) for f in FEATURES])
    y = frame["y"].to_numpy(float)
    if len(frame) < models.MIN_OBSERVATIONS or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, 1.0 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))


def test_regression_matches_lstsq(tables):
    obs = models.model_observations(tables).toPandas()
    fits = {r.state_fips: r for r in models.hedonic_price_regression(tables).collect()}
    expected = {s: _ols(g) for s, g in obs.groupby("state_fips")}
    expected = {s: v for s, v in expected.items() if v is not None}
    assert set(fits) == set(expected)
    for state, (beta, r2) in expected.items():
        got = fits[state]
        coef = [got.intercept, got.b_log_sqfeet, got.b_bedrooms, got.b_full_bath, got.b_age]
        assert np.allclose(coef, beta, rtol=1e-6, atol=1e-6)
        assert got.r2 == pytest.approx(r2, abs=1e-6)
        assert got.n_obs == int((obs.state_fips == state).sum())


def test_holdout_error_matches_lstsq(tables):
    obs = models.model_observations(tables).toPandas()
    got = {r.state_fips: r for r in models.hedonic_model_holdout_error(tables).collect()}
    for state, group in obs.groupby("state_fips"):
        train = group[group.year < models.HOLDOUT_FROM_YEAR]
        test = group[group.year >= models.HOLDOUT_FROM_YEAR]
        fit = _ols(train)
        if fit is None or test.empty:
            assert state not in got
            continue
        beta, _ = fit
        x = np.column_stack([np.ones(len(test))] + [test[f].to_numpy(float) for f in FEATURES])
        rmse = float(np.sqrt(np.mean((test["y"].to_numpy(float) - x @ beta) ** 2)))
        assert got[state].rmse == pytest.approx(rmse, rel=1e-6)
        assert (got[state].n_train, got[state].n_test) == (len(train), len(test))


def test_repeat_sales_index_matches_dense_lstsq(tables):
    pairs = models.repeat_sales_pairs(tables).toPandas()
    pairs = pairs[(pairs.first_price > 0) & (pairs.second_price > 0)]
    pairs["y1"] = pairs.first_date.str[:4].astype(int)
    pairs["y2"] = pairs.second_date.str[:4].astype(int)
    pairs = pairs[pairs.y1 != pairs.y2]
    got = {(r["state_fips"], r["year"]): r["index"] for r in models.repeat_sales_index(tables).collect()}
    for state, g in pairs.groupby("state_fips"):
        base = int(min(g.y1.min(), g.y2.min()))
        linked, grew = {base}, True
        while grew:
            grew = False
            for a, b in zip(g.y1, g.y2):
                if (a in linked) != (b in linked):
                    linked |= {a, b}
                    grew = True
        years = sorted(linked - {base})
        use = g[g.y1.isin(linked) & g.y2.isin(linked)]
        x = np.zeros((len(use), len(years)))
        for i, (a, b) in enumerate(zip(use.y1, use.y2)):
            if b in years:
                x[i, years.index(b)] += 1
            if a in years:
                x[i, years.index(a)] -= 1
        y = np.log(use.second_price.astype(float).to_numpy() / use.first_price.astype(float).to_numpy())
        beta = np.linalg.lstsq(x, y, rcond=None)[0] if years else []
        assert got[(state, base)] == pytest.approx(100.0)
        for year, b in zip(years, beta):
            assert got[(state, year)] == pytest.approx(100.0 * np.exp(b), rel=1e-6)
        assert {y for (s, y) in got if s == state} == linked


def test_hedonic_price_index_matches_dummy_regression(tables):
    obs = models.model_observations(tables).toPandas()
    got = {(r["state_fips"], r["year"]): (r["n_obs"], r["index"]) for r in models.hedonic_price_index(tables).collect()}
    for state, g in obs.groupby("state_fips"):
        years = sorted(g.year.unique())
        x = np.column_stack(
            [g[f].to_numpy(float) for f in FEATURES] + [(g.year == yr).to_numpy(float) for yr in years]
        )
        if len(g) < models.MIN_OBSERVATIONS or np.linalg.matrix_rank(x) < x.shape[1]:
            assert not any(s == state for s, _ in got)
            continue
        beta = np.linalg.lstsq(x, g["y"].to_numpy(float), rcond=None)[0]
        effects = beta[len(FEATURES):]
        for yr, eff in zip(years, effects):
            n_obs, index = got[(state, int(yr))]
            assert n_obs == int((g.year == yr).sum())
            assert index == pytest.approx(100.0 * np.exp(eff - effects[0]), rel=1e-6)
