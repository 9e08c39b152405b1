"""Stretches of words that repeat over and over, such as stuck generators or tables of one value leave behind.

A run has a smallest period of ``q`` words and holds it four times or more, in
six words or more. So each of its words occurs four times in it, and a word that
occurs less often within a segment cannot be in a run there: such words split
the segment, the parts are counted anew, and so on until nothing changes. Prose
mostly falls apart at once. What is left is scanned at every lag, in steps as
wide as the lag: a run holds four equal words one lag apart at multiples of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.rows import text_key
from parcelflow.session import ship_by_value

#: Periods and words that a run has at least.
PERIODS, WORDS = 4, 6
#: Places within a period at which words are compared before a run is measured.
LOOKS = 8
#: Steps looked at together.
STEPS = 1 << 20

RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches whose words all occur often enough in them for a run; ``words`` are numbers from 0."""
    held = np.arange(len(words))
    while len(held) >= WORDS:
        part = np.cumsum(np.diff(held, prepend=held[0]) > 1)
        _, word, count = np.unique(part * (words.max() + 1) + words[held], return_inverse=True, return_counts=True)
        often = (count[word] >= PERIODS) & (np.bincount(part)[part] >= WORDS)
        if often.all():
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = np.append(starts[1:], len(held))
            yield from zip(held[starts].tolist(), (held[ends - 1] + 1).tolist(), strict=True)
            return
        held = held[often]


def steps(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags, ascending, and multiples of them from which words one lag apart are equal, as far as a few looks tell."""
    lags = np.arange(1, len(words) // PERIODS + 1)
    many = (len(words) - 1) // lags - PERIODS + 2
    for some in np.split(lags, np.flatnonzero(np.diff(np.cumsum(many) // STEPS)) + 1):
        n = many[some - 1]
        lag = np.repeat(some, n)
        place = (np.arange(len(lag)) - np.repeat(np.cumsum(n) - n, n)) * lag
        for look in range(LOOKS):
            for k in range(PERIODS - 1 if look == 0 else PERIODS - 2):
                at = place + lag * look // LOOKS + k * lag
                same = words[at] == words[at + lag]
                lag, place = lag[same], place[same]
        yield lag, place


def agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two arrays have in common before the first difference."""
    n, at, width = min(len(one), len(other)), 0, 64
    while at < n:
        end = min(at + width, n)
        differing = one[at:end] != other[at:end]
        if differing.any():
            return at + int(differing.argmax())
        at, width = end, 2 * width
    return n


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``.

    Lags ascend, and steps inside a run found before are passed over: their lag
    is a multiple of that run's period. So the first lag of a run is its period.
    """
    found, reach = [], np.zeros(len(words), np.int64)
    for lags, places in steps(words):
        bounds = [0, *(np.flatnonzero(np.diff(lags)) + 1).tolist(), len(lags)] if len(lags) else []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            lag, at = int(lags[a]), places[a:b]
            width = (PERIODS - 1) * lag
            for place in at[reach[at] <= at + width].tolist():
                if reach[place] > place + width:
                    continue
                start = place - agreeing(words[:place][::-1], words[lag : place + lag][::-1])
                end = place + lag + agreeing(words[place:], words[place + lag :])
                if end > place + width and end - start >= max(WORDS, PERIODS * lag):
                    found.append((start, end - start, lag))
                    reach[start:end] = np.maximum(reach[start:end], end)
    return found


def text_runs(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text by start and period, and its words without the later periods of any run."""
    words, numbers = text.split(), {}
    if len(words) < WORDS:
        return [], b" ".join(words)
    numbered = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    found = [(a + start, *rest) for a, b in segments(numbered) for start, *rest in lag_scan(numbered[a:b])]
    if not found:
        return [], b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in found:
        kept[start + period : start + length] = False
    return sorted(found, key=lambda run: (run[0], run[2])), b" ".join([words[k] for k in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, copy, runs, collapsed)`` of every document.

    ``runs`` has ``start`` (a word number from 0), ``length`` and ``period`` of
    every run, by start and period; runs may overlap. ``collapsed`` has the
    words that are left when each run keeps its first period, with single
    spaces. Words are parted by ASCII white space and compared exactly. A null
    text has no words; repeated rows have equal results. ``copy`` hashes the text.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for text in batch.column(2):
                runs, collapsed = text_runs(text.as_py())
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                left.append(collapsed.decode())
            columns = [batch.column(0), batch.column(1), pa.array(found, RUNS), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "runs", "collapsed"])

    ship_by_value(__name__)
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("copy"), text.alias("bytes"))
    return rows.mapInArrow(searched, "doc_id long, copy long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
