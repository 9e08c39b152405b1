"""Packing: ids against the tokenizer itself, gapless sequences, few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from parcelflow.llm import packing

COLUMNS = "doc_id long, text string, piece string"


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "a", "two  spaces \n\n\n and lines", "don't we'll 12 3.5 ünï 😀  x", "long word " * 3000, "a", "\t x",
             "one <|endoftext|>  two<|endoftext|><|endoftext|>\n", "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a", None)], COLUMNS)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    tokenizer = Tokenizer.from_file(file + ".json")
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    rows = packing.pack(packing.tokenized_pieces(docs, file + ".tiktoken", 64), 64).collect()
    for i, want in enumerate(ids):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == want.tobytes()
        assert [r.start for r in own] == [*np.cumsum([0] + [r.length for r in own[:-1]])]
        assert all(r.length == 64 for r in own[1:])
    assert sum(r.doc_id is None for r in rows) == 1
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.packed_documents(docs).collect()}
    assert sums[3, 0] == zlib.crc32(ids[3].tobytes())
    assert ids[-1].tolist() == [50256, 0] and sums[len(texts) - 1, 0] == zlib.crc32(ids[-1].tobytes())
    check_sequences(rows, 64)


def check_sequences(rows, capacity):
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values(), default=0) <= capacity
    return len(fill)


def test_plan_places_every_rank_once_and_packs_tightly():
    draw = random.Random(5)
    for capacity in (1, 7, 100, 2048):
        counts = Counter(draw.randint(1, capacity) for _ in range(5000))
        counts[max(1, capacity // 3)] += 100_000
        fill = Counter()
        for length in counts:
            steps = sorted(p[1:] for p in packing.best_fit_plan(counts, capacity) if p[0] == length)
            assert [s[0] for s in steps] == [*np.cumsum([0] + [s[1] for s in steps[:-1]])]
            assert sum(s[1] for s in steps) == counts[length]
            for _, n, each, first, _ in steps:
                for k in range(n):
                    fill[first + k // each] += length
        assert max(fill.values()) <= capacity
        most = max(sum(n * x for x, n in counts.items()) / capacity, sum(n for x, n in counts.items() if 2 * x > capacity))
        assert len(fill) <= 1.25 * most + 1


def test_empty_table(spark):
    assert packing.packed_documents(spark.createDataFrame([], COLUMNS)).count() == 0
