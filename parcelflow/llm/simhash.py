"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``max_bits`` differing bits agree in full on one of
``max_bits + 1`` blocks. For each block, fingerprints with an equal value form
a binary trie over their other bits, which is joined with itself: pairs of
subtrees are followed downwards together, their differing bits are added up,
and a pair that exceeds the budget is dropped with all that lies below it.

Only distinct fingerprints take part. A task hands on links that connect the
same documents as all its pairs would, one per fingerprint at most, and
connected components join them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.rows import same_document, text_key, whole, whole_groups
from parcelflow.operators.components import connected_components
from parcelflow.session import ship_by_value
from parcelflow.sources.staging import stage_shared

#: Fingerprints of one block value that a task joins by itself; a larger group is split by subtrees.
GROUP_LIMIT = 1 << 16
#: Pairs of subtrees that a task follows at a time.
FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of the word shingles of ``text``, in which A-Z count as a-z; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=False)])
    hashes = np.frombuffer(digests, ">u8").astype("<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 64):
        some = hashes[at : at + 255 * 64]
        rows = np.zeros(-(-len(some) // 255) * 255, "<u8")
        rows[: len(some)] = some
        # Eight byte-wide counters are added at a time; 255 ones are the most that a byte holds.
        bits = np.unpackbits(rows.view(np.uint8), bitorder="little").view("<u8").reshape(-1, 255, 8)
        counts += bits.sum(1).view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, copy, bits)`` of every document: its id, a hash of its text and its fingerprint as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.int64())], ["doc_id", "copy", "bits"])

    ship_by_value(__name__)
    rows = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("copy"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, copy long, bits long")


def least_labels(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``n - 1`` linked in pairs, the least node that each can reach."""
    label = np.arange(n)
    while True:
        a, b = label[one], label[other]
        low = np.minimum(a, b)
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        while (after[after] != after).any():
            after = after[after]
        if (after == label).all():
            return label
        label = after


def trie_links(bits: np.ndarray, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray, depth: int, max_bits: int):
    """Pairs of positions of ``bits`` at most ``max_bits`` bits apart, by a walk down binary tries.

    Each range of ``bits`` is sorted and equal in its first ``depth`` bits: a
    trie whose nodes are ranges again. A range is joined with itself or, where
    ``middles`` parts it, its first part with its second.
    """
    whole = middles == ends
    first = np.stack([starts, middles, np.where(whole, starts, middles), ends, np.zeros(len(starts), np.int64)])
    work, ones, found = [(depth, first)], {}, []
    while work:
        depth, pairs = work.pop()
        if pairs.shape[1] > FRONTIER:
            work += [(depth, part) for part in np.array_split(pairs, -(-pairs.shape[1] // FRONTIER), axis=1)]
            continue
        a, a_end, b, b_end, used = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        near = np.bitwise_count(bits[a[single]] ^ bits[b[single]]) <= max_bits
        found.append(np.stack([a[single][near], b[single][near]]))
        a, a_end, b, b_end, used = pairs[:, ~single]
        if not len(a):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = (end - (ones[depth][end] - ones[depth][at]) for at, end in ((a, a_end), (b, b_end)))
        crossing = a != b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, used]),
                np.stack([a_mid, a_end, b_mid, b_end, used]),
                np.stack([a, a_mid, b_mid, b_end, used + 1]),
                np.stack([a_mid, a_end, b, b_mid, used + 1])[:, crossing],
            ],
            axis=1,
        )
        a, a_end, b, b_end, used = children
        alive = (a < a_end) & (b < b_end) & (used <= max_bits) & ~((a == b) & (a_end - a == 1))
        work.append((depth + 1, children[:, alive]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(src, dst)`` links that connect the documents whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per fingerprint: ``bits`` and ``doc``, the document
    that stands for it.
    """
    width = 64 // (max_bits + 1)
    # Each fingerprint once per block, turned so that the block comes first.
    turns = [F.shiftleft("bits", k * width).bitwiseOR(F.shiftrightunsigned("bits", 64 - k * width)) for k in range(1, max_bits + 1)]
    blocks = F.array(*(F.struct(F.lit(k).alias("block"), t.alias("turned")) for k, t in enumerate([F.col("bits"), *turns])))
    keyed = prints.select("doc", F.inline(blocks)).withColumn("value", F.shiftrightunsigned("turned", 64 - width))
    # At most (max_bits + 1) * 2 ** width rows, whatever the number of documents.
    crowded = keyed.groupBy("block", "value").count().where(F.col("count") > GROUP_LIMIT)
    crowded = crowded.select("block", "value", F.ceil(F.log2(F.col("count") / GROUP_LIMIT)).cast("int").alias("split"))
    keyed = keyed.join(F.broadcast(crowded), ["block", "value"], "left").fillna(0, ["split"])
    # A crowded trie is dealt out by those pairs of its subtrees that are near enough.
    subtree = F.expr(f"if(split = 0, 0L, shiftrightunsigned(shiftleft(turned, {width}), 64 - split))")
    near = F.expr(f"filter(sequence(0L, shiftleft(1L, split) - 1), other -> bit_count(other ^ own) <= {max_bits})")
    dealt = keyed.withColumn("own", subtree).withColumn("other", F.explode(near)).select(
        "block", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "doc", "turned"
    )
    keys = dealt.columns[:4]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, len(keys), GROUP_LIMIT):
            block, value, low, high, own, doc, turned = (c.to_numpy() for c in group.columns)
            turned = turned.view(np.uint64)
            order = np.lexsort([turned, high, low, value, block])
            turned, doc, key = turned[order], doc[order], np.stack([block, value, low, high])[:, order]
            starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
            ends = np.append(starts[1:], len(doc))
            in_high = np.append(0, np.cumsum(own[order] == key[3]))
            crossing = key[2, starts] != key[3, starts]
            middles = np.where(crossing, ends - (in_high[ends] - in_high[starts]), ends)
            label = least_labels(len(doc), *trie_links(turned, starts, middles, ends, width, max_bits))
            linked = label != np.arange(len(doc))
            yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[label[linked]])], ["src", "dst"])

    ship_by_value(__name__)
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document: ``fingerprint`` (hex) and ``component_id``, the least ``doc_id`` reachable over near fingerprints.

    Texts without words have fingerprint zero and link like any other. A
    document without id takes the component of its fingerprint and links
    nothing by itself; its component is null where no near document has an id.
    """
    prints = stage_shared(fingerprints(docs, shingle_words), "fingerprints", None)
    stands = stage_shared(prints.groupBy("bits").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints", None)
    labels = connected_components(fingerprint_links(stands.where("doc is not null"), max_bits))
    components = stands.join(labels.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bits", F.coalesce("label", "doc").alias("component_id")
    )
    return prints.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "copy"
    )


def distinct_documents(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: that of the least ``doc_id``.

    Without any id in a component, one row for each of its fingerprints stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    first = found.groupBy("component_id", group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy")).alias("first"))
    nth = F.row_number().over(Window.partitionBy("first.doc_id", "first.copy").orderBy("first.copy"))
    rows = whole(docs).join(first, same_document("first.doc_id", "first.copy")).withColumn("nth", nth)
    return rows.where("nth = 1").select("doc.*")
