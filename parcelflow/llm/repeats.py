"""Exact repeats between documents: byte strings of a fixed length that an earlier document holds, too.

Every string of ``length`` bytes has an anchor, the place in it whose next bytes
hash lowest. Equal strings have equal anchors, so it is enough to sort suffixes
at anchors, about one byte in eighteen. Sorted with their common-prefix lengths,
they induce the order of all others: the string that starts ``k`` bytes before
an anchor is placed by the ``k`` bytes before it and by the rank of the suffix
behind it.

This is done twice by the same code: on pieces of the table, where many copies
of a passage are settled, and then on what is left, shuffled by anchor. Between
the two, the pieces compare short marks of their anchors, so that only strings
whose anchor lies in another piece, too, travel there. No step holds more than a
piece or a bucket of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.rows import arrow_rows, text_key
from parcelflow.session import ship_by_value

#: Bytes hashed at an anchor.
SEED = 16
#: Bytes of text that are searched together before the shuffle, and those whose anchors share a bucket after it.
PIECE_BYTES, BUCKET_BYTES = 1 << 22, 1 << 21
#: Buckets of anchors whose marks are compared together.
MARKED_BUCKETS = 32
#: Places hashed at a time.
SLICE = 1 << 19

TEXTS = "piece long, doc_id long, copy long, n_bytes long, bytes binary"
MARKS = pa.schema([("marked", pa.int64()), ("piece", pa.int64()), ("marks", pa.binary())])
STRINGS = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("at", pa.int64()), ("bytes", pa.large_binary())])
SENT = pa.schema([("bucket", pa.int64()), ("strings", pa.binary()), ("doc_id", pa.int64()), ("copy", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = pa.schema([SENT.field(name) for name in ("doc_id", "copy", "start", "end")])


def sliding_least(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each ``width`` neighbours in ``hashes``: where the first least one is, and its upper 32 bits, which decide."""
    least = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), (least >> np.uint64(32)).astype(np.uint32)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes in ``data``, by its start: where its anchor is and the hash there."""
    n = max(0, len(data) - length + 1)
    place, value = np.zeros(n, np.int64), np.zeros(n, np.uint64)
    for start in range(0, n, SLICE):
        stop = min(start + SLICE, n)
        word = data[start : stop + length - 1].astype(np.uint64)
        for k in (1, 2, 4):
            word = word[:-k] | word[k:] << np.uint64(8 * k)
        mixed = (word[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (word[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        found, _ = sliding_least(mixed, length - SEED + 1)
        place[start:stop], value[start:stop] = found + start, mixed[found]
    return place, value


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values in ``marks`` that are not negative."""
    if not len(marks):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.append(0, np.flatnonzero(marks[1:] != marks[:-1]) + 1)
    ends = np.append(starts[1:], len(marks))
    held = marks[starts] >= 0
    return starts[held], ends[held]


def parts(values: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The parts of ``values`` from ``starts``, each ``size`` long, put together."""
    found, step = [values[:0]], 1 << 14
    for k in range(0, len(starts), step):
        long = size[k : k + step]
        before = np.cumsum(long) - long
        found.append(values[np.arange(long.sum()) + np.repeat(starts[k : k + step] - before, long)])
    return np.concatenate(found)


def sorted_suffixes(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order of strings given as 8-byte words, and how many bytes each shares with the one before it."""
    order = np.lexsort(words[::-1])
    common = np.full(len(order), 8 * len(words))
    for k in range(len(words) - 1, -1, -1):
        differing = words[k][order[1:]] ^ words[k][order[:-1]]
        equal = sum((differing < np.uint64(1 << (8 * b))).astype(np.int64) for b in range(8))
        common[1:] = np.where(differing != 0, 8 * k + equal, common[1:])
    common[:1] = 0
    return order, common


def held_earlier(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, anchor: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """The starts of those strings in ``data`` that a document with a lower id holds, too.

    Strings start from ``starts`` to before ``ends`` and have the same ``anchor``; ``doc`` is whose they are.
    """
    reach = length - SEED
    front = -(-reach // 8) * 8
    padded = np.concatenate([np.zeros(front, np.uint8), data, np.zeros(length + 8, np.uint8)])
    view = lambda kind: np.ndarray((len(padded) - 7,), kind, padded, strides=(1,))
    behind = [view(">u8")[anchor + front + k].astype(np.uint64) for k in range(0, length, 8)]
    order, common = sorted_suffixes(behind)
    near = common >= SEED
    near[:-1] |= near[1:]
    order, common = order[near], common[near]  # the others share no string; they part no equal ones
    starts, ends, anchor, doc = starts[order], ends[order], anchor[order], doc[order]
    before = [view("<u8")[anchor + front - k].astype(np.uint64) for k in range(8, front + 1, 8)]
    order, common_before = sorted_suffixes(before)
    by_doc = np.argsort(doc, kind="stable")
    rank = np.empty(len(doc), np.int64)
    rank[by_doc] = np.arange(len(doc))
    ids, bits, found = doc[by_doc], max(1, len(doc).bit_length()), [np.zeros(0, np.int64)]
    for k in range(reach + 1):
        parted = common < length - k
        shared = ~parted
        shared[:-1] |= shared[1:]
        some = np.flatnonzero(shared & (starts <= anchor - k) & (anchor - k < ends))
        if not len(some):
            continue
        after, left = np.cumsum(parted), np.empty(len(doc), np.int64)
        left[order] = np.cumsum(common_before < k)
        if 3 * bits < 64:
            packed = np.sort(left[some] << (2 * bits) | after[some] << bits | rank[some])
            group, at = packed >> bits, packed & ((1 << bits) - 1)
        else:
            group = left[some] << 32 | after[some]
            sort = np.lexsort((rank[some], group))
            group, at = group[sort], rank[some][sort]
        first = np.append(True, group[1:] != group[:-1])
        least = ids[at[first]][np.cumsum(first) - 1]
        found.append(anchor[by_doc[at[ids[at] > least]]] - k)
    return np.concatenate(found)


def settle(strings: pa.Table, length: int) -> tuple[pa.RecordBatch, pa.Table, np.ndarray]:
    """Spans of ``strings`` that lower ids hold; then what no lower id here holds, with a hash of its anchor."""
    values = strings["bytes"].combine_chunks()
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    doc, copy, at = (strings[name].to_numpy() for name in ("doc_id", "copy", "at"))
    owner = lambda place: np.searchsorted(offsets, place, "right") - 1

    anchor, value = anchors(data, length)
    crossing = offsets[1:, None] - np.arange(1, length)
    anchor[crossing[(crossing >= 0) & (crossing < len(anchor))]] = -1
    starts, ends = runs(anchor)
    gone = np.full(len(anchor), -1, np.int8)
    if len(starts):
        gone[held_earlier(data, starts, ends, anchor[starts], doc[owner(starts)], length)] = 1
    anchor[gone > 0] = -1

    first, last = runs(gone)
    of = owner(first)
    shift = at[of] - offsets[of]
    spans = pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[of], copy[of], first + shift, last + shift + length - 1)], schema=SPANS)
    starts, ends = runs(anchor)
    of, size = owner(starts), ends - starts + length - 1
    bounds = np.append(0, np.cumsum(size))
    text = parts(data, starts, size)
    left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
    return spans, pa.table([doc[of], copy[of], starts + at[of] - offsets[of], left], schema=STRINGS), value[starts]


def packed(strings: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, STRINGS, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
        writer.write_table(strings)
    return sink.getvalue().to_pybytes()


def bucket_of(value: np.ndarray, buckets: int) -> np.ndarray:
    return ((value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def marks_of(value: np.ndarray, buckets: int) -> np.ndarray:
    """The buckets compared together that anchors belong to, in the upper half, and 32 bits of their hashes."""
    return bucket_of(value, buckets).astype(np.uint64) // np.uint64(MARKED_BUCKETS) << np.uint64(32) | value & np.uint64(0xFFFFFFFF)


def in_pieces(docs: DataFrame) -> tuple[DataFrame, int]:
    """All documents with their texts compressed and the piece that each belongs to; then the bytes of all texts."""

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [pa.compress(text.as_buffer(), "zstd", asbytes=True) for text in batch["bytes"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(short, pa.binary())], batch.schema.names)

    ship_by_value(__name__)
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    text, copy = F.encode(F.coalesce("text", F.lit("")), "UTF-8"), text_key(F.col("text"))
    doc_id = F.col("doc_id").cast("long")
    piece = F.pmod(F.xxhash64(doc_id, copy), F.lit(1 + total // PIECE_BYTES))
    texts = docs.select(piece.alias("piece"), doc_id.alias("doc_id"), copy.alias("copy"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("bytes"))
    return texts.mapInArrow(compressed, TEXTS), total


def spans_between(texts: DataFrame, total: int, length: int) -> DataFrame:
    """``repeated_spans`` of texts in pieces."""
    buckets = 1 + total // BUCKET_BYTES

    def settled(texts: pa.Table) -> tuple[pa.RecordBatch, pa.Table, np.ndarray]:
        texts = texts.filter(pc.and_(pc.is_valid(texts["doc_id"]), pc.greater_equal(texts["n_bytes"], length)))
        whole = [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(texts["bytes"], texts["n_bytes"].to_pylist(), strict=True)]
        columns = [texts["doc_id"], texts["copy"], pa.array(np.zeros(len(texts), np.int64)), pa.array(whole, pa.large_binary())]
        return settle(pa.table(columns, schema=STRINGS).combine_chunks(), length)

    def marked(texts: pa.Table) -> pa.Table:
        marks = np.unique(marks_of(settled(texts)[2], buckets))
        group = (marks >> np.uint64(32)).astype(np.int64)
        piece = texts["piece"][0].as_py()
        rows = [(int(group[a]), piece, marks[a:b].astype(np.uint32).tobytes()) for a, b in zip(*runs(group), strict=True)]
        return pa.Table.from_batches([arrow_rows(rows, MARKS)])

    def in_two_pieces(rows: pa.Table) -> pa.Table:
        marks = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["marks"]]
        every, times = np.unique(np.concatenate(marks), return_counts=True)
        again = [m[np.isin(m, every[times > 1], assume_unique=True)] for m in marks]
        return rows.set_column(2, "marks", pa.array([m.tobytes() for m in again], pa.binary())).filter(pa.array([len(m) > 0 for m in again]))

    def sent(texts: pa.Table, marks: pa.Table) -> pa.Table:
        spans, left, value = settled(texts)
        dealt = pa.array(np.arange(len(spans)) % buckets)
        out = [pa.RecordBatch.from_arrays([dealt, pa.nulls(len(spans), pa.binary()), *spans.columns], schema=SENT)]
        elsewhere = [np.frombuffer(m.as_buffer(), np.uint32) | np.uint64(g << 32) for g, m in zip(marks["marked"].to_pylist(), marks["marks"], strict=True)]
        some = np.flatnonzero(np.isin(marks_of(value, buckets), np.concatenate([np.zeros(0, np.uint64), *elsewhere])))
        bucket = bucket_of(value[some], buckets)
        order = np.argsort(bucket, kind="stable")
        left, bucket = left.take(pa.array(some[order])), bucket[order]
        rows = [{"bucket": int(bucket[a]), "strings": packed(left.slice(a, b - a))} for a, b in zip(*runs(bucket), strict=True)]
        return pa.Table.from_batches([*out, pa.RecordBatch.from_pylist(rows, schema=SENT)])

    def shared(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["strings"].is_null()).select(SPANS.names)
        tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in rows["strings"].drop_null()]
        late = settle(pa.concat_tables([STRINGS.empty_table(), *tables]).combine_chunks(), length)[0]
        return pa.concat_tables([known, pa.Table.from_batches([late])])

    ship_by_value(__name__)
    spans, marks = "doc_id long, copy long, start long, end long", "marked long, piece long, marks binary"
    again = texts.groupBy("piece").applyInArrow(marked, marks).groupBy("marked").applyInArrow(in_two_pieces, marks)
    # Spans that a piece has settled take the same way as the strings it has not.
    strings = texts.groupBy("piece").cogroup(again.groupBy("piece")).applyInArrow(sent, f"bucket long, strings binary, {spans}")
    return merged_spans(strings.groupBy("bucket").applyInArrow(shared, spans))


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, copy, spans)`` of the documents with bytes to remove; ``spans`` are sorted and do not touch.

    A byte of the UTF-8 text is in a span if a string of ``length`` bytes that
    covers it also starts in a document with a lower id. ``length`` is 24 or
    more. ``copy`` hashes the text. Documents with a null id or text take no
    part. Repeated rows have the same spans; rows with equal ids do not remove
    each other's text.
    """
    return spans_between(*in_pieces(docs), length)


def merged_spans(found: DataFrame) -> DataFrame:
    """The spans of ``found``, from ``start`` to ``end``, put together where they overlap or touch.

    Other columns say what has the spans; there is one row for each.
    """
    keys = [name for name in found.columns if name not in ("start", "end")]
    document = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce((F.col("start") > F.col("reached")).cast("int"), F.lit(1))
    numbered = found.withColumn("reached", reached).withColumn("span", F.sum(opened).over(document.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy(*keys, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` of every document: what ``repeated_spans`` finds and the other bytes.

    ``kept`` is binary, since a span may end within a character. A null text is
    empty. Texts travel once, compressed, and wait in their pieces for the spans.
    """

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        found = {(row["doc_id"], row["copy"]): row["spans"] for row in spans.to_pylist()}
        own = [found.get(key, []) for key in zip(texts["doc_id"].to_pylist(), texts["copy"].to_pylist(), strict=True)]
        kept = []
        for short, size, gone in zip(texts["bytes"], texts["n_bytes"].to_pylist(), own, strict=True):
            text = pa.decompress(short.as_buffer(), size, "zstd", asbytes=True)
            bounds = [0, *(place for span in gone for place in (span["start"], span["end"])), size]
            kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
        columns = [texts["doc_id"], texts["n_bytes"], pa.array(own, pa.list_(pa.struct([SPANS.field("start"), SPANS.field("end")]))), pa.array(kept, pa.binary())]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])

    texts, total = in_pieces(docs)
    piece = F.pmod(F.xxhash64("doc_id", "copy"), F.lit(1 + total // PIECE_BYTES))
    spans = spans_between(texts, total, length).select(piece.alias("piece"), "doc_id", "copy", "spans")
    joined = texts.groupBy("piece").cogroup(spans.groupBy("piece"))
    return joined.applyInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")
