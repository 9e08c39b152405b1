"""Shards: every document once, nearly equal bytes, gapless slots, like documents together."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

from parcelflow.llm import sharding

COLUMNS = "node string, doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("shards", [16, 5, 1])
def test_nearly_equal_bytes(spark, shards):
    draw = random.Random(shards)
    rows = [("x", i, "\u00e9" * draw.randint(0, 3000), draw.choice(["en", "de", None]), draw.choice(["hot"] * 5 + ["a", "b", None])) for i in range(3000)]
    rows += [("x", None, None, None, None)] * 3
    found = sharding.kd_shards(spark.createDataFrame(rows, COLUMNS), shards).collect()
    texts = {i: (t or "").encode() for _, i, t, _, _ in rows}
    assert Counter(r.doc_id for r in found) == Counter(r[1] for r in rows)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found)
    total = Counter()
    for r in found:
        total[r.shard] += r.size
    assert {*total} == {*range(shards)}
    assert max(total.values()) - min(total.values()) <= 4 * 6001
    for shard in total:
        assert sorted(r.slot for r in found if r.shard == shard) == [*range(sum(r.shard == shard for r in found))]


@pytest.mark.parametrize("name", ["{}-site", "www.site-{}"])
def test_like_documents_share_shards(spark, name):
    rows = [("x", i, "a" * 100, "en", name.format("abcd"[i % 4])) for i in range(4000)]
    found = sharding.kd_shards(spark.createDataFrame(rows, COLUMNS), target_bytes=101_000).collect()
    assert len({(r.shard, r.doc_id % 4) for r in found}) == len({r.shard for r in found}) == 4


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_documents_than_shards(spark, n):
    docs = spark.createDataFrame([("x", 7, "same", "en", "a")] * n, COLUMNS)
    assert sharding.kd_shards(docs, 16).count() == n
