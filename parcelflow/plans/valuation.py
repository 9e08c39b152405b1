"""Market values of all homes from a regression that nominal and mistyped prices hardly move.

The regression minimises Huber's loss: squared for small errors in ln(price),
linear for large ones. Every step sums up the sales of each state in Spark, so
only a small system per state reaches the driver, whatever the number of sales.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import STATE
from parcelflow.plans import hedonics as h
from parcelflow.plans.models import RANK_TOLERANCE, model_observations
from parcelflow.plans.ownership import PLACEHOLDER_DATE
from parcelflow.sources.staging import stage_shared

Tables = Mapping[str, DataFrame]

#: Error in ln(price) up to which the loss is squared.
BEND = 0.5
#: Sales that a state needs for a model of its own.
LEAST_SALES = 30
#: Mean gradient, in units of each variable's spread, at which the fit has arrived, and steps after which it must have.
PRECISION, STEPS = 1e-11, 200


def solvable(moments: np.ndarray) -> bool:
    """Whether a matrix of sums of products has full rank, judged after scaling every variable alike."""
    scale = np.sqrt(np.diag(moments))
    return bool(np.all(scale > 0)) and np.linalg.eigvalsh(moments / np.outer(scale, scale)).min() > RANK_TOLERANCE


def robust_fits(rows: DataFrame, group: str, features: Sequence[str], least: int = LEAST_SALES) -> dict[str, list[float]]:
    """Per ``group`` the intercept and slopes that minimise Huber's loss of ``y`` on ``features``.

    Groups with fewer than ``least`` rows or a rank-deficient design are left
    out. There must be few groups; each step aggregates all rows in Spark.
    Steps follow Newton's method and fall back on reweighted least squares,
    which always lowers the loss, where they would raise it.
    """
    k = len(features) + 1
    spread = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), *(f(x).alias(f"{name}_{x}") for x in features for f, name in ((F.avg, "mean"), (F.stddev_pop, "sd"))))
    spread = [r for r in spread.collect() if r["n"] >= least and all(r[f"sd_{x}"] > 0 for x in features)]
    scales = {r[group]: [(r[f"mean_{x}"], r[f"sd_{x}"]) for x in features] for r in spread}
    schema = f"{group} string, scale array<struct<mean:double,sd:double>>, beta array<double>"
    triangle = [(i, j) for i in range(k) for j in range(i, k)]

    def sums(betas: dict[str, np.ndarray], first: bool) -> dict[str, dict[str, np.ndarray]]:
        fits = rows.sparkSession.createDataFrame([(g, scales[g], b.tolist()) for g, b in betas.items()], schema)
        x = [F.lit(1.0), *((F.col(name) - F.col("scale")[i].mean) / F.col("scale")[i].sd for i, name in enumerate(features))]
        held = rows.join(F.broadcast(fits), group).select(group, "y", "beta", *(c.alias(f"x{i}") for i, c in enumerate(x)))
        held = held.withColumn("r", F.col("y") - sum(F.col("beta")[i] * F.col(f"x{i}") for i in range(k)))
        size = F.abs("r")
        near = F.lit(True) if first else size <= BEND
        held = held.withColumns({"near": near.cast("double"), "w": F.when(near, 1.0).otherwise(BEND / size)})
        loss = F.when(near, F.col("r") * F.col("r") / 2).otherwise(BEND * (size - BEND / 2))
        products = [F.sum(F.col(name) * F.col(f"x{i}") * F.col(f"x{j}")) for name in ("near", "w") for i, j in triangle]
        gradient = [F.sum(F.col("w") * F.col("r") * F.col(f"x{i}")) for i in range(k)]
        found = held.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(loss).alias("loss"), F.array(*products, *gradient).alias("sums"))
        out = {}
        for r in found.collect():
            values, m = np.array(r["sums"]), len(triangle)
            square = np.zeros((2, k, k))
            for s, part in enumerate((values[:m], values[m : 2 * m])):
                for (i, j), value in zip(triangle, part, strict=True):
                    square[s, i, j] = square[s, j, i] = value
            out[r[group]] = {"n": r["n"], "loss": r["loss"], "near": square[0], "weighted": square[1], "gradient": values[2 * m :]}
        return out

    start = sums({g: np.zeros(k) for g in scales}, True) if scales else {}
    betas = {g: np.linalg.solve(s["weighted"], s["gradient"]) for g, s in start.items() if solvable(s["weighted"])}
    best, done = {}, {}
    for _ in range(STEPS):
        if not betas:
            break
        for g, s in sums(betas, False).items():
            if g in best and s["loss"] > best[g][1]["loss"] * (1 + 1e-12):
                old, known = best[g]
                betas[g] = old + np.linalg.solve(known["weighted"], known["gradient"])
                continue
            best[g] = betas[g], s
            if np.abs(s["gradient"]).max() <= PRECISION * s["n"]:
                done[g] = betas.pop(g)
            else:
                betas[g] = betas[g] + np.linalg.solve(s["near"] if solvable(s["near"]) else s["weighted"], s["gradient"])
    done |= {g: best[g][0] for g in betas}
    slopes = {g: [b / sd for b, (_, sd) in zip(beta[1:], scales[g], strict=True)] for g, beta in done.items()}
    return {g: [float(done[g][0] - sum(b * mean for b, (mean, _) in zip(slopes[g], scales[g], strict=True))), *map(float, slopes[g])] for g in done}


def home_value_estimates(tables: Tables) -> DataFrame:
    """What each home would sell for in the last year with sales in its state, whether it was ever sold or not.

    Homes are parcels with one residential building of known size, age, bedrooms
    and baths, in states with enough sales for a model.
    """
    sales = model_observations(tables).where(F.col("recording_date") != PLACEHOLDER_DATE)
    built = (F.col("year") - F.col("age")).alias("built")
    sales = stage_shared(sales.select(STATE, "y", "log_sqfeet", "bedrooms", "full_bath", built, F.col("year").cast("double").alias("year")), "priced-homes", None)
    fits = robust_fits(sales, STATE, ("log_sqfeet", "bedrooms", "full_bath", "built", "year"))
    models = tables["assessor_main"].sparkSession.createDataFrame([*fits.items()], f"{STATE} string, b array<double>")
    years = sales.groupBy(STATE).agg(F.max("year").cast("int").alias("value_year"))

    homes = h.parcel_building_summary(h.property_attributes(tables)).where("n_buildings = 1 and total_sqfeet > 0 and min_year_built > 0")
    homes = homes.where("total_bedrooms is not null and full_bath is not null").join(F.broadcast(models.join(years, STATE)), STATE)
    values = (F.lit(1.0), F.ln("total_sqfeet"), F.col("total_bedrooms"), F.col("full_bath"), F.col("min_year_built"), F.col("value_year"))
    value = F.exp(sum(F.col("b")[i] * x for i, x in enumerate(values)))
    return homes.select(*h.PARCEL_KEY, "value_year", value.alias("estimated_value"))
