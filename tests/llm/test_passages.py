"""Near-duplicate passages against a plain comparison of all passages. All texts are made up."""

from __future__ import annotations

import random

import pytest

from parcelflow.llm import passages

COLUMNS = "copy string, text string, doc_id long, spans string"


def words(draw, n):
    return ["".join(draw.choices("abcdefgh", k=3)) for _ in range(n)]


def invented(seed):
    """Documents with passages of 60 to 90 words, copied as they are or with one word changed, left out or added."""
    draw = random.Random(seed)
    shared = [words(draw, draw.randint(60, 90)) for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [words(draw, draw.randint(0, 60))]
        for passage in draw.sample(shared, draw.randint(0, 2)):
            at = draw.randint(0, len(passage) - 1)
            change = draw.choice([passage[at : at + 1], ["new"], [], ["one", "more"]])
            parts += [passage[:at] + change + passage[at + 1 :], words(draw, draw.randint(0, 60))]
        texts.append([w for part in parts for w in part])
    return texts


def shingles(text, at):
    return {tuple(text[k : k + 5]) for k in range(at, at + 46)}


def alike(one, other):
    """Whether any 50 words of each share four fifths of their shingles."""
    others = [shingles(other, b) for b in range(len(other) - 49)]
    mine = [shingles(one, a) for a in range(len(one) - 49)]
    return any(5 * len(x & y) >= 4 * len(x | y) for x in mine for y in others if x & y)


def components(pairs, n):
    label = list(range(n))
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("piece", [1500, 1 << 23])
def test_all_documents_with_a_passage_are_tied(spark, monkeypatch, piece):
    monkeypatch.setattr(passages, "PIECE_BYTES", piece)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 3000)
    texts = invented(3)
    rows = [("clash", " ".join(t).upper() if k % 2 else "\n".join(t), k, "clash") for k, t in enumerate(texts)]
    rows += [("clash", " ".join(texts[0]), None, ""), ("clash", None, 100, ""), ("clash", "", 101, ""), ("clash", "x " * 20_000, 102, "")]
    found = passages.repeated_passages(spark.createDataFrame(rows * 2, COLUMNS).repartition(3)).collect()
    true = {(a, b) for a in range(len(texts)) for b in range(a) if alike(texts[a], texts[b])}
    pairs = {(r.doc_id, r.like_id) for r in found}
    assert pairs <= true
    assert components(pairs, len(texts)) == components(true, len(texts))
    assert all(0 <= s.start and s.end - s.start >= 50 and s.end <= len(texts[r.doc_id]) for r in found for s in r.spans)


def test_no_pair_is_lost_among_many_documents_with_a_common_sentence(spark, monkeypatch):
    monkeypatch.setattr(passages, "PIECE_BYTES", 100_000)
    draw = random.Random(5)
    common, texts = words(draw, 20), []
    for _ in range(300):
        text = words(draw, 40) + common + words(draw, 40)
        start, changed = draw.randint(10, 40), draw.randint(0, 49)
        passage = text[start : start + 50]
        passage[changed] = "new"
        texts += [text, words(draw, 30) + passage + words(draw, 30)]
    rows = [(" ".join(t), k) for k, t in enumerate(texts)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "text string, doc_id long").repartition(3)).collect()
    assert {(r.doc_id, r.like_id) for r in found} == {(k + 1, k) for k in range(0, 600, 2)}


def test_empty_table(spark):
    assert passages.repeated_passages(spark.createDataFrame([], COLUMNS)).count() == 0
