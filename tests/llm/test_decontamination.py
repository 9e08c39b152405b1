"""Benchmark leaks: the bit-parallel distance against the plain table, planted passages, odd rows."""

from __future__ import annotations

import random

import pytest

from parcelflow.llm import decontamination

DOCS = "item_id string, doc_id long, text string"
ITEMS = "item_id long, text string, doc_id string"


def plain_distance(item, text):
    column = [*range(len(item) + 1)]
    best = column[-1]
    for c in text:
        column, above = [0], column
        for i, x in enumerate(item):
            column.append(min(column[i] + 1, above[i + 1] + 1, above[i] + (x != c)))
        best = min(best, column[-1])
    return best


def test_distance_matches_the_plain_table():
    draw = random.Random(3)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (90, 60))
        assert decontamination.nearest(item, text)[0] == plain_distance(item, text)


def test_planted_passages(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(400)]
    some = lambda n: " ".join(draw.choices(words, k=n))
    item = some(40)
    edited = item.replace(" ", "\n", 3).upper()[:60] + "xyz" + item[63:150] + item[153:]
    far = " ".join(w if k % 3 else "other" for k, w in enumerate(item.split()))
    texts = [f"{some(50)} {item}. {some(9000)}", f"{some(9)}, {edited} {some(5)} {item}", far, some(300), None, "", item[: len(item) // 2]]
    docs = spark.createDataFrame([("clash", i, t) for i, t in enumerate(texts)] + [(None, None, item)], DOCS)
    items = spark.createDataFrame([(7, item, None), (None, item + "!", None), (8, None, None), (9, " .", None), (10, some(30), None)], ITEMS)
    found = [tuple(r) for r in decontamination.benchmark_leaks(docs, items).drop("copy", "distance").collect()]
    places = {(0, 50, 89), (1, 9, 48), (1, 54, 93), (None, 0, 39)}
    got = {(d, first, last) for d, _, first, last in found}
    assert {(d, last) for d, _, last in got} == {(d, last) for d, _, last in places}
    assert len(found) == 2 * len(places) and {i for _, i, _, _ in found} == {7, None}
    clean = decontamination.clean_documents(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5, 6] and clean.columns == docs.columns


def test_copies_side_by_side(spark):
    item = "one passage of some length that a test holds"
    docs = spark.createDataFrame([(None, 1, f"{item} {item}. {item.upper()}"), (None, 2, item + item)], DOCS)
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(7, item, None)], ITEMS)).collect()
    assert sorted((r.doc_id, r.first_word) for r in found if r.doc_id == 1) == [(1, 0), (1, 9), (1, 18)]


def test_blocks_of_items_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(None, i, f"start {'abcdefgh' * 3} item number {i} ends here") for i in range(20)], DOCS)
    items = spark.createDataFrame([(i, f"{'abcdefgh' * 3} item number {i} ends", None) for i in range(20)], ITEMS)
    whole = {tuple(r) for r in decontamination.benchmark_leaks(docs, items).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert {tuple(r) for r in decontamination.benchmark_leaks(docs, items).collect()} == whole and len(whole) >= 20


@pytest.mark.parametrize("n_docs", [0, 1])
def test_empty_tables(spark, n_docs):
    docs = spark.createDataFrame([(None, 1, "a text")] * n_docs, DOCS)
    assert decontamination.benchmark_leaks(docs, spark.createDataFrame([], ITEMS)).count() == 0
    assert decontamination.clean_documents(docs, spark.createDataFrame([], ITEMS)).count() == n_docs
