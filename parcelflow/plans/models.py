"""Price models: a per-state hedonic regression and a repeat-sales price index.

Both are least-squares fits whose data grows with the sales while the fitted
system stays small. Spark reduces the observations to sufficient statistics
with built-in partial aggregates (covariances for the hedonic model, counts
and sums per pair of years for the index), so no state's sales ever gather in
one task. Only the small per-state system (5 x 5 or years x years) is solved
with numpy, in ``applyInPandas`` over one group of statistics per state.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import DEED, STATE
from parcelflow.functions.columns import parse_date
from parcelflow.plans import hedonics as h
from parcelflow.plans.market import repeat_sales_pairs
from parcelflow.session import ship_by_value
from parcelflow.sources.staging import stage_shared

ship_by_value(__name__)

Tables = Mapping[str, DataFrame]

PRICE = "sales_price_amount"
FEATURES = ("log_sqfeet", "bedrooms", "full_bath", "age")
COEFFICIENTS = ("intercept", "b_log_sqfeet", "b_bedrooms", "b_full_bath", "b_age")
MIN_OBSERVATIONS = 10
# Relative size below which a scaled eigenvalue counts as zero (rank deficiency).
RANK_TOLERANCE = 1e-9
# First recording year scored by the out-of-time check.
HOLDOUT_FROM_YEAR = 2014


def model_observations(tables: Tables) -> DataFrame:
    """One row per single-building deed sale with the model's variables.

    Columns: state_fips, trans_id, recording_date, year, y = ln(price), and the features
    ln(total floor area), bedrooms, full baths and age at sale.
    """
    rows = h.hedonics_by_transaction(tables, extra=("total_bedrooms", "full_bath"))
    year = F.year(parse_date("recording_date"))
    rows = rows.where(
        (F.col("data_class_stnd_code") == DEED)
        & (F.col(PRICE) > 0)
        & (F.col("n_buildings") == 1)
        & (F.col("total_sqfeet") > 0)
        & (F.col("min_year_built") > 0)
        & year.isNotNull()
        & F.col("total_bedrooms").isNotNull()
        & F.col("full_bath").isNotNull()
    )
    return rows.select(
        STATE,
        "trans_id",
        "recording_date",
        year.alias("year"),
        F.ln(F.col(PRICE).cast("double")).alias("y"),
        F.ln("total_sqfeet").alias("log_sqfeet"),
        F.col("total_bedrooms").cast("double").alias("bedrooms"),
        F.col("full_bath").cast("double").alias("full_bath"),
        (year - F.col("min_year_built")).cast("double").alias("age"),
    )


def moment_statistics(obs: DataFrame, keys: tuple[str, ...] = (STATE,)) -> DataFrame:
    """Per ``keys`` (the state by default): count, means, and population (co)variances of features and ``y``.

    Spark's ``covar_pop`` and ``var_pop`` update co-moments incrementally and
    merge partial results, which is both map-side combined and numerically
    stable where raw sums of squares would cancel.
    """
    names = list(FEATURES) + ["y"]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{c}") for c in names]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    return obs.groupBy(*keys).agg(*aggs)


def _cov(row: pd.Series, a: str, b: str) -> float:
    key = f"c_{a}__{b}" if f"c_{a}__{b}" in row.index else f"c_{b}__{a}"
    return float(row[key])


def _solve_one(row: pd.Series) -> dict | None:
    """OLS from moments, or None when the design is rank deficient."""
    k = len(FEATURES)
    sxx = np.array([[_cov(row, FEATURES[i], FEATURES[j]) for j in range(k)] for i in range(k)])
    sxy = np.array([_cov(row, f, "y") for f in FEATURES])
    scale = np.sqrt(np.diag(sxx))
    if not np.all(np.isfinite(sxx)) or np.any(scale <= 0):
        return None
    corr = sxx / np.outer(scale, scale)
    if np.linalg.eigvalsh(corr).min() <= RANK_TOLERANCE:
        return None
    slopes = np.linalg.solve(sxx, sxy)
    means = np.array([float(row[f"m_{f}"]) for f in FEATURES])
    intercept = float(row["m_y"]) - float(slopes @ means)
    var_y = _cov(row, "y", "y")
    r2 = float(slopes @ sxy / var_y) if var_y > 0 else float("nan")
    return {"intercept": intercept, **{c: float(b) for c, b in zip(COEFFICIENTS[1:], slopes)}, "r2": r2}


FIT_SCHEMA = (
    "state_fips string, n_obs bigint, intercept double, b_log_sqfeet double, b_bedrooms double, "
    "b_full_bath double, b_age double, r2 double"
)


def _fit_group(stats: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, row in stats.iterrows():
        if int(row["n"]) < MIN_OBSERVATIONS:
            continue
        fit = _solve_one(row)
        if fit is not None:
            out.append({STATE: row[STATE], "n_obs": int(row["n"]), **fit})
    columns = [c.split()[0] for c in FIT_SCHEMA.split(", ")]
    return pd.DataFrame(out, columns=columns)


def fit_by_state(obs: DataFrame) -> DataFrame:
    """Per-state OLS of ``y`` on the features with an intercept (states with enough data)."""
    stats = moment_statistics(obs)
    return stats.groupBy(STATE).applyInPandas(_fit_group, FIT_SCHEMA)


def hedonic_price_regression(tables: Tables) -> DataFrame:
    """Log-price hedonic regression per state: coefficients, observations and R squared."""
    return fit_by_state(model_observations(tables))


def hedonic_model_holdout_error(tables: Tables, from_year: int = HOLDOUT_FROM_YEAR) -> DataFrame:
    """Fit on sales before ``from_year``, score ln(price) on the later ones: RMSE per state.

    The observations are stored, as both steps read them. The coefficient table
    has one row per fitted state, a size bounded by the number of states, so it
    is broadcast to the scoring rows.
    """
    obs = stage_shared(model_observations(tables), "model_observations", None)
    train = obs.where(F.col("year") < from_year)
    test = obs.where(F.col("year") >= from_year)
    fits = fit_by_state(train)
    scored = test.join(F.broadcast(fits), STATE, "inner")
    pred = F.col("intercept") + sum(F.col(f"b_{f}") * F.col(f) for f in FEATURES)
    err = scored.select(STATE, "n_obs", F.pow(F.col("y") - pred, 2).alias("se"))
    out = err.groupBy(STATE).agg(
        F.first("n_obs").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.avg("se").alias("mse")
    )
    return out.select(STATE, F.col("n_train").cast("long"), "n_test", F.sqrt("mse").alias("rmse"))


# ------------------------------------------------------- hedonic price index

HEDONIC_INDEX_SCHEMA = "state_fips string, year int, n_obs bigint, index double"


def _hedonic_index_group(stats: pd.DataFrame) -> pd.DataFrame:
    """Year effects of one state from its per-year moments (fixed effects by demeaning).

    With a dummy per year, the feature slopes come from the pooled within-year
    (co)variances, sum over years of n_t * cov_t; each year's effect is then
    mean(y_t) - b . mean(x_t), and the index is exp of the effect relative to
    the state's first year.
    """
    state = stats[STATE].iloc[0]
    stats = stats.sort_values("year")
    k = len(FEATURES)
    n = stats["n"].to_numpy(float)
    wxx = np.zeros((k, k))
    wxy = np.zeros(k)
    for i, a in enumerate(FEATURES):
        wxy[i] = float((n * stats.apply(lambda r: _cov(r, a, "y"), axis=1).to_numpy(float)).sum())
        for j, b in enumerate(FEATURES):
            wxx[i, j] = float((n * stats.apply(lambda r: _cov(r, a, b), axis=1).to_numpy(float)).sum())
    scale = np.sqrt(np.diag(wxx))
    if not np.all(np.isfinite(wxx)) or np.any(scale <= 0):
        return pd.DataFrame(columns=["state_fips", "year", "n_obs", "index"])
    if np.linalg.eigvalsh(wxx / np.outer(scale, scale)).min() <= RANK_TOLERANCE:
        return pd.DataFrame(columns=["state_fips", "year", "n_obs", "index"])
    slopes = np.linalg.solve(wxx, wxy)
    means = stats[[f"m_{f}" for f in FEATURES]].to_numpy(float)
    effects = stats["m_y"].to_numpy(float) - means @ slopes
    index = 100.0 * np.exp(effects - effects[0])
    return pd.DataFrame(
        {STATE: state, "year": stats["year"].astype(int).to_numpy(), "n_obs": n.astype(int), "index": index}
    )


def hedonic_price_index(tables: Tables) -> DataFrame:
    """Quality-adjusted price index per state and year from a hedonic model with year effects.

    ln(price) is regressed on the hedonic features and a dummy per recording
    year. Spark reduces the sales to per (state, year) moments; only the small
    per-state system is solved in pandas. The state's first year is 100.
    """
    stats = moment_statistics(model_observations(tables), (STATE, "year"))
    return stats.groupBy(STATE).applyInPandas(_hedonic_index_group, HEDONIC_INDEX_SCHEMA)


# ----------------------------------------------------------- repeat-sales index

INDEX_SCHEMA = "state_fips string, year int, index double"


def pair_statistics(tables: Tables) -> DataFrame:
    """Per state and (first year, second year): pair count and sum of log price ratios."""
    pairs = repeat_sales_pairs(tables)
    y1 = F.year(parse_date("first_date"))
    y2 = F.year(parse_date("second_date"))
    rows = pairs.where((F.col("first_price") > 0) & (F.col("second_price") > 0)).select(
        STATE, y1.alias("y1"), y2.alias("y2"),
        F.ln(F.col("second_price").cast("double") / F.col("first_price").cast("double")).alias("r"),
    )
    rows = rows.where(F.col("y1").isNotNull() & F.col("y2").isNotNull() & (F.col("y1") != F.col("y2")))
    return rows.groupBy(STATE, "y1", "y2").agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("s"))


def _connected_to(base: int, edges: list[tuple[int, int]]) -> set[int]:
    adj: dict[int, set[int]] = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    seen, todo = {base}, [base]
    while todo:
        for nxt in adj.get(todo.pop(), ()):
            if nxt not in seen:
                seen.add(nxt)
                todo.append(nxt)
    return seen


def _index_group(stats: pd.DataFrame) -> pd.DataFrame:
    state = stats[STATE].iloc[0]
    y1 = stats["y1"].astype(int).to_numpy()
    y2 = stats["y2"].astype(int).to_numpy()
    base = int(min(y1.min(), y2.min()))
    years = sorted(_connected_to(base, list(zip(y1.tolist(), y2.tolist()))))
    free = [y for y in years if y != base]
    pos = {y: i for i, y in enumerate(free)}
    k = len(free)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for a, b, n, s in zip(y1, y2, stats["n"].to_numpy(float), stats["s"].to_numpy(float)):
        if a not in years or b not in years:
            continue
        for y, sign in ((b, 1.0), (a, -1.0)):
            if y in pos:
                xty[pos[y]] += sign * s
                xtx[pos[y], pos[y]] += n
        if a in pos and b in pos:
            xtx[pos[a], pos[b]] -= n
            xtx[pos[b], pos[a]] -= n
    coef = np.linalg.solve(xtx, xty) if k else np.zeros(0)
    rows = [(state, base, 100.0)] + [(state, y, float(100.0 * np.exp(coef[pos[y]]))) for y in free]
    return pd.DataFrame(rows, columns=[STATE, "year", "index"])


def repeat_sales_index(tables: Tables) -> DataFrame:
    """Repeat-sales price index per state and year (earliest year = 100).

    Least squares of ln(second / first price) on year indicators (+1 for the
    second sale's year, -1 for the first's) with the base year fixed at zero.
    Years not linked to the base through pairs have no identified level and
    are left out.
    """
    return pair_statistics(tables).groupBy(STATE).applyInPandas(_index_group, INDEX_SCHEMA)
