"""The jobs over stored documents, every figure and digest of theirs, against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from parcelflow.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


@pytest.fixture(scope="module")
def texts(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return dict(sorted((r.doc_id, r.text or "") for r in rows))


def by_document(result):
    rows = [r.asDict() for r in result.collect()]
    found = {r.pop("doc_id"): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_bytes(spark, odd, texts):
    seen, expected = set(), {}
    for doc, text in texts.items():
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(byte for byte, out in zip(data, gone, strict=True) if not out)
        spans = len(re.findall(b"\1+", gone))
        expected[doc] = {"n_bytes": len(data), "n_removed": sum(gone), "n_spans": spans, "kept_sha256": sha256(kept).hexdigest()}
    assert sum(r["n_spans"] for r in expected.values()) > 0
    assert by_document(queries.texts_without_repeats(spark, odd)) == expected


def test_secrets(spark, odd, texts):
    found = by_document(queries.secret_spans(spark, odd))
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, group, least)) in enumerate(KINDS.items())
            for m in pattern.finditer(text)
            if len(m[group]) >= least
        ]
        listed = ",".join(span for *_, span in sorted(spans))
        counts = Counter([*KINDS][order] for _, order, _ in spans)
        assert found[doc]["base_sha256"] == sha256(listed.encode()).hexdigest()
        assert {kind: found[doc][f"n_{kind}"] for kind in KINDS} == {kind: counts[kind] for kind in KINDS}
        assert {span for *_, span in spans} <= set(found[doc]["spans"].split(","))


def test_equal_texts(spark, odd, texts):
    groups = {}
    for doc, text in texts.items():
        groups.setdefault("".join(WORD.findall(text)), []).append(doc)
    expected = {}
    for text, docs in groups.items():
        keep = min(docs, key=lambda doc: (-len(texts[doc]), doc))
        digest = sha256(text.encode()).hexdigest()
        expected |= {doc: {"keep_id": keep, "group_size": len(docs), "kept": doc == keep, "text_sha256": digest} for doc in docs}
    assert by_document(queries.equal_texts(spark, odd)) == expected


def test_quality_counts(spark, odd, texts):
    found = by_document(queries.quality_verdicts(spark, odd))
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if often[window] > 1 for i in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        }
        assert {name: found[doc][name] for name in counts} == counts
        assert not (counts["base_failed"] and found[doc]["kept"])


def test_near_duplicates(spark, odd, texts):
    prints = []
    for text in texts.values():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        ones = [2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes) for bit in range(64)]
        prints.append(sum(1 << bit for bit, one in enumerate(ones) if one))
    docs, label = [*texts], [*texts]
    values = np.array(prints, np.uint64)
    for k, value in enumerate(values):
        for other in np.flatnonzero(np.bitwise_count(values[:k] ^ value) <= 3):
            low, high = sorted((label[k], label[other]))
            if low != high:
                label = [low if x == high else x for x in label]
    expected = {d: {"fingerprint": f"{p:016x}", "component_id": c} for d, p, c in zip(docs, prints, label, strict=True)}
    assert by_document(queries.near_duplicate_components(spark, odd)) == expected
