"""Hard negatives against scores of all pairs. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import negatives

COLUMNS = "score string, embedding array<float>, label int, vec_id long"


def plainly(rows, is_anchor, positives=5, wanted=3):
    """Every hard negative by sorting all scores of each anchor."""
    held = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, own, vector in held:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v, strict=False)), i, label) for i, label, v in held if i != anchor]
        scored.sort()
        for minus, positive, _ in [x for x in scored if x[2] == own][:positives]:
            fitting = [(-s, i) for s, i, label in scored if label != own and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(anchor, positive, k + 1, i, -minus, s) for k, (s, i) in enumerate(fitting[:wanted])]
    return sorted(out)


@pytest.mark.parametrize("rows_at_once", [7, 1 << 15])
def test_hard_negatives(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(negatives, "ROWS", rows_at_once)
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    monkeypatch.setattr(negatives, "SCORES", 100)
    draw = random.Random(5)
    single = lambda v: [float(np.float32(x)) for x in v]
    rows = [(k, draw.randrange(3), single([draw.uniform(-0.3, 1) for _ in range(4)])) for k in range(150)]
    rows += [(k, draw.randrange(3), [0.5, 0.5, 0.25, 0.25]) for k in range(150, 220)]
    odd = [[math.nan] * 4, [1.0, None, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], None, [1.0], [], [1.0] * 6]
    rows += [(k, 1, v) for k, v in enumerate(odd, 300)] + [(400, None, [1.0] * 4), (None, 1, [1.0] * 4), (401, 9, [0.9] * 4)]
    vectors = spark.createDataFrame([("clash", v, label, i) for i, label, v in rows], COLUMNS).repartition(3)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    want = plainly(rows, lambda i: i % 5 == 0)
    assert sorted(map(tuple, found)) == want and len(want) > 100


def test_repeated_rows_and_empty_table(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.75]), (2, 2, [0.75])]
    vectors = spark.createDataFrame([("clash", v, label, i) for i, label, v in rows], COLUMNS)
    found = negatives.hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
