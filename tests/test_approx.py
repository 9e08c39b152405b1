"""Approximate studies stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import hedonics as h
from parcelflow.plans import market
from parcelflow.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.01"))


def test_distinct_parcels_within_five_percent(tables):
    exact = {
        r.state_fips: r.n
        for r in tables["transfer_property"].groupBy("state_fips").agg(F.count_distinct("import_parcel_id").alias("n")).collect()
    }
    got = {r.state_fips: r.approx_n_parcels for r in market.approx_distinct_parcels_by_state(tables).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n


def test_quartiles_within_rank_error(tables):
    sales = market.deed_sales_with_county(tables).select("state_fips", "trans_id", "fips", "sales_price_amount").distinct()
    prices: dict = {}
    for r in sales.collect():
        prices.setdefault(r.fips, []).append(r.sales_price_amount)
    got = {r.fips: r for r in market.approx_price_quantiles_by_county(tables).collect()}
    assert set(got) == set(prices)
    for fips, values in prices.items():
        values.sort()
        n = len(values)
        assert got[fips].n_sales == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.25, got[fips].p25), (0.5, got[fips].p50), (0.75, got[fips].p75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack
