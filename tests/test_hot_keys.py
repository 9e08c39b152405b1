"""A made-up hot parcel: many sales, several on the same day, spread over many partitions."""

from __future__ import annotations

import random
from datetime import date, timedelta

from parcelflow.operators.sequences import consecutive_pairs


def test_consecutive_pairs_on_a_hot_group(spark):
    rng = random.Random(3)
    start = date(2001, 1, 1)
    rows = []
    for trans in range(1, 3001):
        group = 1 if trans % 10 else 2 + trans % 7  # nine in ten sales belong to parcel 1
        day = (start + timedelta(days=rng.randint(0, 400))).isoformat()
        rows.append(("06", group, trans, day, float(rng.randint(1, 9) * 1000)))
    df = spark.createDataFrame(rows, "state_fips string, parcel bigint, trans_id bigint, day string, price double")
    pairs = consecutive_pairs(
        df.repartition(24), group=["state_fips", "parcel"], bucket="day", order="trans_id", values=["trans_id", "price"]
    )
    got = sorted((r.parcel, r.first_trans_id, r.second_trans_id, r.first_price, r.second_price) for r in pairs.collect())

    want = []
    by_group = {}
    for s, g, t, d, p in rows:
        by_group.setdefault(g, []).append((d, t, p))
    for g, sales in by_group.items():
        sales.sort()
        for (_, t1, p1), (_, t2, p2) in zip(sales, sales[1:]):
            want.append((g, t1, t2, p1, p2))
    assert got == sorted(want)
