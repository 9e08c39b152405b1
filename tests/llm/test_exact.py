"""Equal texts against a plain comparison of all documents. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from parcelflow.llm import exact

COLUMNS = "first string, name string, text string, doc_id long"


def plainly(rows):
    """For each row: the id that stays, the size of its group, and a digest of the text without white space."""
    groups = defaultdict(list)
    bare = lambda text: (text or "").translate({ord(c): None for c in " \t\n\v\f\r"})
    for doc_id, text in rows:
        groups[bare(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for doc_id, text in rows:
        group = groups[bare(text)]
        _, missing, keep = min(group)
        out.append((doc_id, None if missing else keep, len(group), hashlib.sha256(bare(text).encode()).hexdigest()))
    return out, len(groups)


def invented():
    """Copies, copies with other white space, texts that differ in one place, and rows that repeat."""
    draw = random.Random(3)
    letters = lambda k: "".join(draw.choices("abcé中 \n", k=k))
    texts = [letters(k) for k in (1, 7, 8, 9, 15, 16, 17, 40, 100, 333)]
    long = "ab" * 3000
    texts += [long, long + "a", "b" + long, long[:-1] + "x", "aaaa" * 10, "aaaa" * 11]
    texts += [t.replace("a", "a \t") for t in texts] + [" " + t for t in texts] + texts[::2]
    rows = [(k, t) for k, t in enumerate(texts)]
    return [*rows, (900, None), (901, ""), (902, " \r\n"), (903, " "), (None, "ab"), (None, "ab"), (904, "a b"), (5, texts[5]), (None, None)]


@pytest.mark.parametrize("block", [8, 1024])
def test_equal_texts(spark, monkeypatch, block):
    monkeypatch.setattr(exact, "BLOCK", block)
    rows = invented()
    docs = spark.createDataFrame([("clash", "clash", text, doc_id) for doc_id, text in rows], COLUMNS).repartition(5)
    found = exact.equal_texts(docs).collect()
    wanted, n_groups = plainly(rows)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=repr) == sorted(wanted, key=repr)
    assert sum(r.kept for r in found) == n_groups
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    stays = exact.distinct_texts(docs)
    assert stays.columns == docs.columns and stays.count() == n_groups


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    assert exact.equal_texts(docs).count() == 0 and exact.distinct_texts(docs).count() == 0
