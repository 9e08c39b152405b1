"""Periodic runs against a search of every stretch at every lag. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from parcelflow.llm import periodic

COLUMNS = "runs string, text string, doc_id long"


def plainly(words):
    """Every run: for each lag the stretches of equal words, unless a smaller period explains them."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = None
        for k in range(len(words) - lag + 1):
            same = k + lag < len(words) and words[k] == words[k + lag]
            if same and start is None:
                start = k
            if not same and start is not None:
                length = k - start + lag
                if length >= max(6, 4 * lag):
                    found.setdefault((start, length), lag)
                start = None
    return sorted((start, length, lag) for (start, length), lag in found.items())


def invented(seed):
    """Words of a small or large vocabulary with stretches that repeat, side by side and within each other."""
    draw = random.Random(seed)
    some = [f"w{k}" for k in range(draw.choice([1, 2, 3, 30]))]
    words = []
    for _ in range(draw.randint(1, 9)):
        phrase = draw.choices(some, k=draw.randint(1, 12))
        if draw.random() < 0.3:
            phrase = phrase * draw.randint(2, 5) + ["x"]
        times = draw.randint(1, 9)
        words += (phrase * times)[: draw.randint(1, len(phrase) * times)]
    return words


def test_runs_of_single_texts():
    for seed in range(300):
        words = invented(seed)
        found, collapsed = periodic.text_runs(" ".join(words).encode())
        wanted = plainly(words)
        assert found == sorted(wanted, key=lambda run: (run[0], run[2])), seed
        gone = {k for start, length, lag in wanted for k in range(start + lag, start + length)}
        assert collapsed.decode().split() == [w for k, w in enumerate(words) if k not in gone]


def test_long_texts_in_small_steps(monkeypatch):
    monkeypatch.setattr(periodic, "STEPS", 500)
    draw = random.Random(1)
    block = draw.choices(["a", "b", "c"], k=700)
    words = draw.choices(["a", "b"], k=300) + block * 5 + ["d"] * 900
    assert periodic.text_runs(" ".join(words).encode())[0] == sorted(plainly(words), key=lambda run: (run[0], run[2]))


def test_very_long_text_of_one_word_takes_one_run():
    assert periodic.text_runs(b"no " * 200_000) == ([(0, 200_000, 1)], b"no")
    assert periodic.lag_scan(np.arange(10)) == []


def test_documents(spark):
    rows = [(1, "so it goes " * 5 + "on"), (1, "so it goes " * 5 + "on"), (2, None), (None, "a\x0ba a a a a a a a"), (3, "plain words\n only"), (4, "")]
    docs = spark.createDataFrame([("clash", text, doc_id) for doc_id, text in rows], COLUMNS)
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(docs).collect()]
    first = (1, [(0, 15, 3)], "so it goes on")
    assert found == [first, first, (2, [], ""), (None, [(2, 6, 1)], "a a a a"), (3, [], "plain words only"), (4, [], "")]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
