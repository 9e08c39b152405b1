"""Quality counts against a plain-Python version, and the host-wide line rule."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from parcelflow.llm import quality

COLUMNS = "extra string, doc_id long, text string, lang string, source string, n_chars long"
OWN = " ".join(f"own{i}" for i in range(40))


def row(doc_id, text, source="a"):
    return ("x", doc_id, text, "en", source, None if text is None else len(text))


def counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    texts = [
        None, "", " \t\n\x0b", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h i", "x " * 30, "é ü 😀# <b>|",
        " lead\n\n lead\nlead\nlead ", "a b c d e f g h x a b c d e f g h\ty " * 3, "w " * 5000, OWN + "\r\n" + OWN,
    ]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)] + [row(None, "one"), row(3, "one")], COLUMNS)
    found = quality.judged_documents(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        text = "one" if r.doc_id is None else texts[r.doc_id] or ""
        want = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    footer = "All  rights reserved by the owners of this site and " + " ".join(f"f{i}" for i in range(30))
    rows = [row(i, f"{footer}\n" + " ".join(f"w{i}x{k}" for k in range(30))) for i in range(60)]
    rows += [row(100, footer.upper() + "\nshort own part"), row(101, footer + "\nshort own part", "b")]
    rows += [row(200 + i, "copied " + OWN, None) for i in range(50)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {r.doc_id: r for r in quality.passing_documents(docs).collect()}
    assert set(kept) == {r[1] for r in rows} - {100}
    assert "rights" not in kept[3].text and kept[3].n_chars == len(kept[3].text)
    assert "rights" in kept[101].text
    assert kept[200].text == "copied " + OWN


def test_pages_that_are_mostly_boilerplate_are_rejected_and_edited_copies_stay(spark):
    sentence = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    shared = "\n".join(sentence(f"s{k}x", 30) for k in range(3))
    rows = [row(k, f"{shared}\n{sentence(f'own{k}x', 10)}") for k in range(300)]
    article = [sentence(f"a{k}x", 25) for k in range(8)]
    for k in range(60):
        edited = [line.split() for line in article]
        edited[k % 8][k * 7 % 25] = f"edit{k}"
        rows.append(row(1000 + k, "\n".join(map(" ".join, edited))))
    kept = {r.doc_id: r.text for r in quality.passing_documents(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert kept == {r[1]: r[2] for r in rows if r[1] >= 1000}


@pytest.mark.parametrize("run", [quality.judged_documents, quality.passing_documents])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], COLUMNS)).count() == 0
