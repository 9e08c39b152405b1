"""Near duplicates against plain Python: fingerprints bit by bit, links by comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from parcelflow.llm import simhash

COLUMNS = "copy string, doc_id long, text string"


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, prints, max_bits):
    label = dict(zip(ids, ids, strict=True))
    for i, a in zip(ids, prints, strict=True):
        for j, b in zip(ids, prints, strict=True):
            if (a ^ b).bit_count() <= max_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_documents_match_plain_python(spark):
    draw = random.Random(1)
    base = [f"Word{draw.randint(0, 500)}" for _ in range(200)]
    texts = [None, "", " \t", "one", "ONE", "One two", "\u00dcber \u00fcber STRASSE x\u00a0y", "a b c " * 4000]
    texts += [" ".join(w if draw.random() > rate else "new" for w in base) for rate in (0, 0, 0.01, 0.02, 0.03, 0.9)]
    docs = spark.createDataFrame([("clash", 50 - i, t) for i, t in enumerate(texts)] + [(None, None, "one")], COLUMNS)
    prints = [slow_fingerprint(t) for t in texts]
    ids = [50 - i for i in range(len(texts))]
    want = components(ids, prints, 3)
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found if r.doc_id} == {(i, f"{p:016x}", want[i]) for i, p in zip(ids, prints)}
    assert [r.component_id for r in found if r.doc_id is None] == [want[47]]
    kept = simhash.distinct_documents(docs.unionByName(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == docs.columns


@pytest.mark.parametrize("limit", [1 << 16, 20])
def test_trie_join_finds_every_link(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", limit)
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for p in [*prints]:
        for _ in range(3):
            p ^= sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 4))) & (2**64 - 1)
            prints.add(p)
    crowd = draw.getrandbits(64)
    prints |= {crowd ^ (1 << draw.randrange(40)) ^ (1 << draw.randrange(40)) ^ (1 << draw.randrange(40)) for _ in range(150)}
    prints = sorted(prints)
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "doc long, bits long"), 3)
    labels = {r.node: r.label for r in simhash.connected_components(links).collect()}
    want = components(range(len(prints)), prints, 3)
    assert {i: labels.get(i, i) for i in want} == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert simhash.near_duplicates(empty).count() == simhash.distinct_documents(empty).count() == 0
