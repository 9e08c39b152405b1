"""Exact repeats against a plain search over all documents. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm import repeats

LENGTH = 50
COLUMNS = "copy string, text string, doc_id long, spans string"


def invented(seed, n=60):
    """Documents with passages of each other, runs of one letter, short texts and letters of several bytes."""
    draw = random.Random(seed)
    letters = lambda k: "".join(draw.choices("ab é中", k=k))
    shared = [letters(draw.randint(20, 120)) for _ in range(8)]
    texts = []
    for _ in range(n):
        parts = [draw.choice([letters(draw.randint(0, 60)), draw.choice(shared), "=" * draw.randint(0, 130)]) for _ in range(draw.randint(0, 5))]
        texts.append(draw.choice(texts) if texts and draw.random() < 0.2 else "".join(parts))
    return [*texts, "", "x" * 49, "x" * 50]


def plainly(rows):
    """For each row, which bytes are in a string that a lower id holds."""
    least = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - LENGTH + 1):
            key = raw[at : at + LENGTH]
            if doc_id is not None:
                least[key] = min(least.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for at in range(len(raw) - LENGTH + 1):
            if doc_id is not None and least[raw[at : at + LENGTH]] < doc_id:
                covered[at : at + LENGTH] = True
        out.append(covered)
    return out


@pytest.mark.parametrize("seed", range(6))
def test_one_piece_settles_all_by_itself(seed):
    rows = list(enumerate(invented(seed)))
    random.Random(seed).shuffle(rows)
    zeros = [0] * len(rows)
    strings = pa.table([[i for i, _ in rows], [*range(len(rows))], zeros, [t.encode() for _, t in rows]], schema=repeats.STRINGS)
    spans, left, _ = repeats.settle(strings.combine_chunks(), LENGTH)
    found = [np.zeros(len(t.encode()), bool) for _, t in rows]
    for r in spans.to_pylist():
        found[r["copy"]][r["start"] : r["end"]] = True
    assert [f.tolist() for f in found] == [p.tolist() for p in plainly(rows)]
    assert all(t["bytes"] in rows[t["copy"]][1].encode() and len(t["bytes"]) >= LENGTH for t in left.to_pylist())


@pytest.mark.parametrize("piece", [300, 1 << 23])
def test_pieces_and_buckets_find_every_repeat(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    rows = [*enumerate(invented(9)), (None, "=" * 200), (70, None), (7, "=" * 70), (7, "=" * 70), (71, "long " * 20_000)]
    docs = spark.createDataFrame([("clash", text, doc_id, "clash") for doc_id, text in rows], COLUMNS).repartition(3)
    found = repeats.without_repeats(docs, LENGTH).collect()
    wanted = []
    for (doc_id, text), covered in zip(rows, plainly(rows), strict=True):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
        wanted.append((doc_id, len(raw), edges.reshape(-1, 2).tolist(), raw[~covered].tobytes()))
    got = [(r.doc_id, r.n_bytes, [[*s] for s in r.spans], bytes(r.kept)) for r in found]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], COLUMNS)).count() == 0
