"""Passages that occur in several documents with few changes, found by least hashes of their word shingles.

A passage has ``WORDS`` words or more. Similar ones differ in one place at most,
apart from their ends, so a run of ``RUN`` shingles is the same in both, and so
is the place of the least hash in it. Around each such place lies a window: all
passages that hold it. Windows of equal hash are brought together by a shuffle.

There, windows that share enough shingles in the same places are put into one
class, for each choice of places that makes passages similar, and each window is
tied to the first document of its classes. So no two similar windows are
overlooked, and a group costs as much as its sorting, however large it is. Only
exact copies of a window in the same piece of the table do not travel: they are
tied to it at once, and what resembles them resembles it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.repeats import PIECE_BYTES, merged_spans, parts, runs, sliding_least
from parcelflow.llm.rows import text_key
from parcelflow.session import ship_by_value

WORDS, SHINGLE = 50, 5
#: Shingles of a shortest passage, and how many of them two passages share at a similarity of 0.8 or more.
WIDTH = WORDS - SHINGLE + 1
SIMILARITY = 0.8
SHARED = ceil(2 * WIDTH * SIMILARITY / (1 + SIMILARITY))
#: Shingles that similar passages share in a row, on one side or the other of a change.
RUN = ceil(SHARED / 2)
#: Odd factors that hashes are made with.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)
POWERS = np.cumprod(np.append(np.uint64(1), np.full(2 * WIDTH - 1, FACTORS[0], np.uint64)))
#: Bytes of text whose windows share a bucket after the shuffle.
BUCKET_BYTES = 1 << 21
#: Windows of equal hash that are all compared with each other; more are put into classes.
FEW = 16
#: Pairs, with repeats, that are held before repeats are dropped.
HELD = 1 << 20
#: Windows whose shingles are made together after the shuffle.
TOGETHER = 1 << 12
#: Words hashed at a time.
SLICE = 1 << 14
#: Pairs of windows compared at a time.
PAIRS = 1 << 12

PLACES = ("starts", "after", "least")
WINDOWS = pa.schema(
    [("doc_id", pa.int64()), ("copy", pa.int64()), ("at", pa.int64()), ("least", pa.int64()), ("key", pa.int64()), ("words", pa.list_(pa.uint8()))]
)
LINKS = pa.schema([(name, pa.int64()) for name in ("doc_id", "copy", "like_id", "start", "end")])
SENT = pa.schema([("bucket", pa.int64()), ("windows", pa.binary()), *LINKS])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 16-bit hash of each word in texts put together, A-Z as a-z, and the number of words before each text."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    begins[starts_text] = inside[starts_text]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint16), np.zeros(len(offsets), np.int64)
    powers = np.cumprod(np.full(1 << 12, FACTORS[0], np.uint64))
    bounds, hashes = np.append(starts, len(data)), np.zeros(len(starts), np.uint16)
    for k in range(0, len(starts), SLICE):
        ends = bounds[k : k + SLICE + 1]
        part, first = data[ends[0] : ends[-1]], ends[:-1] - ends[0]
        place = np.arange(len(part)) - np.repeat(first, np.diff(ends))
        folded = (part + np.where((part >= 65) & (part <= 90), 33, 1).astype(np.uint64)) * inside[ends[0] : ends[-1]]
        sums = np.add.reduceat(folded * powers[place % len(powers)], first)
        hashes[k : k + SLICE] = (sums ^ sums >> np.uint64(31)) * np.uint64(FACTORS[1]) >> np.uint64(48)
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``SHINGLE`` words."""
    n = max(0, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total = (total ^ words[k : k + n]) * np.uint64(FACTORS[2])
        total ^= total >> np.uint64(29)
    return total


def windows_around(shingles: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each least hash of ``RUN`` shingles: first and last start of the passages that hold it, its place and the hash.

    ``before`` counts the words before each text and in all; nothing crosses from one text to the next.
    """
    if len(shingles) < WIDTH:
        return np.zeros((4, 0), np.int64)
    mixed = (shingles ^ shingles >> np.uint64(32)) * np.uint64(FACTORS[0])
    place, _ = sliding_least(mixed, RUN)
    crossing = before[1:, None] - np.arange(1, RUN + SHINGLE - 1)
    place[crossing[(crossing >= 0) & (crossing < len(place))]] = -1
    least = place[runs(place)[0]]
    text = np.searchsorted(before, least, "right")
    starts = np.maximum(least - WIDTH + 1, before[text - 1])
    after = np.minimum(least, before[text] - WORDS) + 1
    return np.stack([starts, after, least, mixed[least].view(np.int64)])[:, after > starts]


def firsts(marks: np.ndarray) -> np.ndarray:
    """For each of ``marks`` the first place with the same one."""
    if not len(marks):
        return np.zeros(0, np.int64)
    order = np.argsort(marks)
    ordered = marks[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, new), np.diff(np.append(new, len(order))))
    return first


def mixed(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which members of classes, given by their ``firsts``, are in one with different ``values``."""
    differing = np.zeros(len(first), bool)
    differing[first[values[first] != values]] = True
    return differing[first]


def pairs_of_few(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of windows of equal ``key`` where up to ``FEW`` have it, and the windows of all other keys that several documents have."""
    order = np.argsort(key, kind="stable")
    size = np.unique(key, return_inverse=True, return_counts=True)
    size = size[2][size[1]][order]
    pairs = [np.zeros((2, 0), np.int64)]
    for k in range(1, FEW):
        a, b = order[:-k], order[k:]
        pairs.append(np.stack([a, b])[:, (key[a] == key[b]) & (doc[a] != doc[b]) & (size[k:] <= FEW)])
    many = np.sort(order[size > FEW])
    return np.concatenate(pairs, axis=1), many[mixed(firsts(key[many]), doc[many])]


def summed(words: np.ndarray, starts: np.ndarray, after: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running sums of the shingles of each window, in columns; the least hash is always in row ``WIDTH - 1``.

    Differences of two rows are equal where the shingles between them are. Then the first and last row that each window has.
    """
    low, high = WIDTH - 1 - (least - starts), 2 * WIDTH - 2 - (least - after)
    sums = np.zeros((2 * WIDTH, len(starts)), np.uint64)
    for k in range(0, len(starts), TOGETHER):
        some = slice(k, k + TOGETHER)
        row = np.arange(2 * WIDTH + SHINGLE - 2)[:, None]
        held = words[np.clip(row + (least[some] - WIDTH + 1), 0, len(words) - 1)]
        total = np.zeros((2 * WIDTH - 1, held.shape[1]), np.uint64)
        for j in range(SHINGLE):
            total = (total ^ held[j : j + len(total)]) * np.uint64(FACTORS[2])
            total ^= total >> np.uint64(29)
        row = row[: len(total)]
        total *= ((row >= low[some]) & (row < high[some])) * POWERS[:-1, None]
        sums[1:, some] = np.cumsum(total, axis=0)
    return sums, low, high


def similar_pairs(sums: np.ndarray, low: np.ndarray, high: np.ndarray, key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Pairs of windows of equal ``key`` that share ``SHARED`` shingles: each window with the first one of every class it is in.

    ``before`` and ``after`` count the equal shingles on either side of the least hash, itself with those after it. The
    others lie behind a changed word, or behind one that only one of the windows has, on the right or on the left.
    Windows are sorted by ``doc``.
    """
    last, pairs, ready = np.full(len(doc), -1), [np.zeros(0, np.int64)], 0

    def tie(some: np.ndarray, first: np.ndarray) -> None:
        nonlocal pairs, ready
        new = (doc[first] != doc[some]) & (last[some] != first)
        first, some = first[new], some[new]
        last[some] = first
        pairs.append(first * len(doc) + some)
        ready += len(some)
        if ready > max(HELD, 2 * len(pairs[0])):
            pairs, ready = [np.unique(np.concatenate(pairs))], 0

    def marks(some: np.ndarray, a: int, b: int) -> np.ndarray:
        return (sums[b, some] - sums[a, some]) * np.uint64(FACTORS[1])

    middle, half = WIDTH - 1, (RUN + 1) // 2
    every = np.arange(len(doc))
    near = [mixed(firsts(marks(every, a, a + half) ^ key), doc) for a in (middle, middle + 1 - half)]
    near = np.flatnonzero(near[0] | near[1])
    for before in range(SHARED):
        a = middle - before
        some = near[low[near] <= a]
        for after in range(max(1, RUN - before), SHARED - before + 1):
            b, rest = middle + after, SHARED - before - after
            some = some[high[some] >= b]
            equal = marks(some, a, b) ^ key[some]
            first = firsts(equal)
            shared = mixed(first, doc[some])
            first, some, equal = (np.cumsum(shared) - 1)[first[shared]], some[shared], equal[shared]
            if not len(some):
                break
            if not rest:
                tie(some, some[first])
                continue
            right = [(b + gap, POWERS[SHINGLE - gap]) for gap in (SHINGLE - 1, SHINGLE)]
            left = [(a - gap - rest, POWERS[gap - SHINGLE + 1]) for gap in (SHINGLE - 1, SHINGLE)]
            for following, side in ((marks(some, b, b + 1), right), (marks(some, a - 1, a), left)):
                # Where the next shingle is the same in the whole class, more equal ones tell its members apart.
                parted = np.flatnonzero(mixed(first, following))
                if not len(parted):
                    continue
                held, of = some[parted], (equal[parted] ^ equal[parted] >> np.uint64(32)) * np.uint64(FACTORS[2])
                behind = np.stack([marks(held, at, at + rest) * power ^ of for at, power in side], axis=1)
                there = np.stack([(low[held] <= at) & (high[held] >= at + rest) for at, _ in side], axis=1)
                held = np.repeat(held, 2)[there.ravel()]
                tie(held, held[firsts(behind[there])])
    return np.stack(np.divmod(np.unique(np.concatenate(pairs)), max(1, len(doc))))


def similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of the sets in each row of two arrays."""
    distinct = lambda rows: 1 + (np.diff(np.sort(rows, axis=1), axis=1) != 0).sum(axis=1)
    union = distinct(np.concatenate([one, other], axis=1))
    return (distinct(one) + distinct(other) - union) / union


def shared_passages(shingles: np.ndarray, starts: np.ndarray, after: np.ndarray, least: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Of ``pairs`` of windows those that hold similar passages: both numbers, and the first and last start in the first one, relative to the least hash.

    Where a word was inserted or left out, the shingles behind it stand one place further.
    """
    found = [np.zeros((4, 0), np.int64)]
    around, begin = np.arange(1 - WIDTH, WIDTH), np.arange(1 - WIDTH, 1)
    padded = np.concatenate([np.zeros(WIDTH, np.uint64), shingles, np.zeros(WIDTH, np.uint64)])
    low, high = starts - least, after - least - 1
    passage = lambda of, at: padded[(least[of] + WIDTH + at)[:, None] + np.arange(WIDTH)]
    for k in range(0, pairs.shape[1], PAIRS):
        a, b = pairs[:, k : k + PAIRS]
        one = padded[(least[a] + WIDTH)[:, None] + around]
        equal = np.zeros(one.shape, bool)
        for shift in (-1, 0, 1):
            held = (around + shift >= low[b][:, None]) & (around + shift < high[b][:, None] + WIDTH)
            equal |= held & (one == padded[(least[b] + WIDTH)[:, None] + around + shift])
        sums = np.cumsum(np.pad(equal, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        shared = sums[:, WIDTH:] - sums[:, :WIDTH]
        similar = (shared >= SHARED) & (begin >= low[a][:, None]) & (begin <= high[a][:, None])
        some = np.flatnonzero(similar.any(axis=1))
        a, b, similar, shared = a[some], b[some], similar[some], shared[some]
        first, last = begin[similar.argmax(axis=1)], -similar[:, ::-1].argmax(axis=1)
        best = begin[np.where(similar, shared, -1).argmax(axis=1)]
        alike = np.zeros(len(a), bool)
        for shift in (0, -1, 1):
            some = np.flatnonzero(~alike)
            at = np.clip(best[some] + shift, low[b[some]], high[b[some]])
            alike[some] = similarity(passage(a[some], best[some]), passage(b[some], at)) >= SIMILARITY
        found.append(np.stack([a, b, first, last])[:, alike])
    return np.concatenate(found, axis=1)


def links(of: dict[str, np.ndarray], found: np.ndarray) -> pa.RecordBatch:
    """What ``shared_passages`` found as rows.

    ``of`` has for each window ``doc_id``, ``copy``, the places ``starts``, ``after`` and ``least``, and ``shift``, what
    to add to a place to count the words of the text.
    """
    later, earlier, first, last = found
    start = of["least"][later] + of["shift"][later]
    columns = [of["doc_id"][later], of["copy"][later], of["doc_id"][earlier], start + first, start + last + WORDS]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=LINKS)


def whole_hashes(shingles: np.ndarray, starts: np.ndarray, after: np.ndarray, least: np.ndarray) -> np.ndarray:
    """A hash of all shingles of each window and of where the least one is."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(shingles), FACTORS[0], np.uint64)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(shingles), pow(FACTORS[0], -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(shingles * powers[:-1]))
    total = (sums[after + WIDTH - 1] - sums[starts]) * inverse[starts]
    return (total ^ total >> np.uint64(32)) * np.uint64(FACTORS[1]) + ((least - starts) * WIDTH + after - starts).astype(np.uint64)


def without_copies(of: dict[str, np.ndarray], whole: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Links of the windows that equal one of an earlier document by their ``whole_hashes``, and which windows do not.

    Windows are sorted by document.
    """
    doc = of["doc_id"]
    first = firsts(whole)
    copies = np.flatnonzero(doc[first] != doc)
    least = of["least"][copies]
    found = np.stack([copies, first[copies], of["starts"][copies] - least, of["after"][copies] - 1 - least])
    return links(of, found), np.flatnonzero(doc[first] == doc)


def packed(words: np.ndarray, of: dict[str, np.ndarray], some: np.ndarray) -> bytes:
    """The windows ``some`` with one byte for each word of their passages, so one change of a word in 256 goes unseen."""
    starts, size = of["starts"][some], of["after"][some] - of["starts"][some] + WORDS - 1
    bounds = np.append(0, np.cumsum(size))
    held = pa.array(parts(words, starts, size).astype(np.uint8))
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), held)
    columns = [of["doc_id"][some], of["copy"][some], starts + of["shift"][some], of["least"][some] - starts, of["key"][some]]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, WINDOWS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], schema=WINDOWS))
    return sink.getvalue().to_pybytes()


def unpacked(blobs: pa.ChunkedArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The words of the windows in several ``packed`` results, window after window by document, and what is known of each."""
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in blobs]
    table = pa.concat_tables([WINDOWS.empty_table(), *tables])
    table = table.take(pa.array(np.argsort(table["doc_id"].to_numpy(), kind="stable"))).combine_chunks()
    words = pa.concat_arrays([chunk.flatten() for chunk in table["words"].chunks] or [pa.array([], pa.uint8())]).to_numpy()
    size = np.array(pa.compute.list_value_length(table["words"]), dtype=np.int64)
    starts = np.cumsum(size) - size
    of = {name: table[name].to_numpy() for name in ("doc_id", "copy", "key")}
    places = {"starts": starts, "after": starts + size - WORDS + 1, "least": starts + table["least"].to_numpy(), "shift": table["at"].to_numpy() - starts}
    return words, of | places


def apart(words: np.ndarray, starts: np.ndarray, after: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of some windows put together, and their places there."""
    size = after + WORDS - 1 - starts
    return shingle_hashes(parts(words, starts, size)), np.stack([starts, after, least]) + (np.cumsum(size) - size - starts)


def met_links(blobs: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """Links between the windows of several ``packed`` results.

    Shingles take eight times the memory of the words, so they are made for some windows at a time, however many share a key.
    """
    words, of = unpacked(blobs)
    some, whole = np.flatnonzero(mixed(firsts(of["key"]), of["doc_id"])), [np.zeros(0, np.uint64)]
    of = {name: x[some] for name, x in of.items()}
    for k in range(0, len(some), TOGETHER):
        shingles, moved = apart(words, *(of[name][k : k + TOGETHER] for name in PLACES))
        whole.append(whole_hashes(shingles, *moved))
    whole = np.concatenate(whole) * np.uint64(FACTORS[2]) ^ of["key"].view(np.uint64)
    copies, some = without_copies(of, whole)
    yield copies

    # A document that repeats itself has equal windows: one of them is compared, and what it shares holds for all.
    of = {name: x[some] for name, x in of.items()}
    equal = firsts(whole[some])
    order, times = np.argsort(equal, kind="stable"), np.bincount(equal, minlength=len(equal))
    before, one = np.cumsum(times) - times, np.flatnonzero(times)
    doc, key, where = of["doc_id"], of["key"].view(np.uint64), np.stack([of[name] for name in PLACES])
    few, many = pairs_of_few(key[one], doc[one])
    many = one[many]
    pairs = np.concatenate([one[few], many[similar_pairs(*summed(words, *where[:, many]), key[many], doc[many])]], axis=1)[::-1]
    for k in range(0, pairs.shape[1], PAIRS):
        some, at = np.unique(pairs[:, k : k + PAIRS], return_inverse=True)
        shingles, moved = apart(words, *where[:, some])
        found = shared_passages(shingles, *moved, at.reshape(2, -1))
        later, earlier = some[found[:2]]
        every = parts(order, before[later], times[later])
        yield links(of, np.stack([every, *np.repeat([earlier, *found[2:]], times[later], axis=1)]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, copy, like_id, spans)``: where a document nearly repeats passages of one with a lower id.

    ``spans`` count words from 0, ends exclusive. Passages have 50 words or more
    and share four fifths of their 5-word shingles, as do some 50 words in them: one of
    80 words with three or more words inserted in its middle is missed. Of many documents with the
    same passage each is tied to the first ones that have it, so that all are connected, not to
    each. A-Z count as a-z. ``copy`` hashes the text. Documents with a null id or text take no
    part; rows with equal ids are not compared.
    """
    text = docs.where("doc_id is not null and text is not null")
    text = text.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("copy"), F.encode("text", "UTF-8").alias("bytes"))
    buckets = 1 + (text.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BUCKET_BYTES

    def settled(rows: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        doc, copy, texts = zip(*sorted(rows), strict=True)
        offsets = np.append(0, np.cumsum([len(x) for x in texts]))
        words, before = word_hashes(np.frombuffer(b"".join(texts), np.uint8), offsets)
        shingles = shingle_hashes(words)
        starts, after, least, key = windows_around(shingles, before)
        owner = np.searchsorted(before, starts, "right") - 1
        of = {"starts": starts, "after": after, "least": least, "key": key, "shift": -before[owner]}
        of |= {"doc_id": np.array(doc)[owner], "copy": np.array(copy)[owner]}
        found, left = without_copies(of, whole_hashes(shingles, starts, after, least))
        dealt = pa.array(np.arange(len(found)) % buckets)
        yield pa.RecordBatch.from_arrays([dealt, pa.nulls(len(found), pa.binary()), *found.columns], schema=SENT)
        bucket = ((key[left].view(np.uint64) * np.uint64(FACTORS[1])) >> np.uint64(33)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        for a, b in zip(*runs(bucket[order]), strict=True):
            row = {"bucket": int(bucket[order[a]]), "windows": packed(words, of, left[order[a:b]])}
            yield pa.RecordBatch.from_pylist([row], schema=SENT)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(row)
                size += len(row[2])
                if size >= PIECE_BYTES:
                    yield from settled(held)
                    held, size = [], 0
        if held:
            yield from settled(held)

    def met(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["windows"].is_null()).select(LINKS.names)
        return pa.concat_tables([known, pa.Table.from_batches(met_links(rows["windows"].drop_null()), LINKS)])

    ship_by_value(__name__)
    ship_by_value("parcelflow.llm.repeats")
    columns = ", ".join(f"{name} long" for name in LINKS.names)
    sent = text.mapInArrow(pieces, f"bucket long, windows binary, {columns}")
    return merged_spans(sent.groupBy("bucket").applyInArrow(met, columns))
