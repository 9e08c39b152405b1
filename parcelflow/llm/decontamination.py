"""Benchmark passages in documents, found in spite of a few edits.

A test item of normalised length m may differ in k characters. Cut into k + 1
pieces, at least one piece must occur unchanged (pigeonhole), so one pass of a
multi-pattern automaton over each text finds every candidate. Myers' bit-parallel
edit distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.rows import arrow_rows, same_document, text_key, whole
from parcelflow.session import ship_by_value

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Characters of test items that a pass over the documents looks for; more items take more passes.
BLOCK_CHARS = 1 << 24

LEAKS = "doc_id long, copy long, item_id long, first_word long, last_word long, distance int"
LEAKS_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("copy", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("distance", pa.int32())]
)


def normalized(text: Column) -> Column:
    """Lower-case words of letters, marks and digits with one space before, between and after them."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(" "))


def nearest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to a substring of ``text`` and where the first such one ends.

    Myers' algorithm: a column of the distance table is kept as the bits at
    which it rises and falls.
    """
    size = len(item)
    top, full = 1 << (size - 1), (1 << size) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    rises, falls, distance = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


class Items:
    """Normalised test items with the automaton of their pieces, which each Python worker builds once."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = items

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            n = len(item) // CHARS_PER_EDIT + 1
            cuts = [i * len(item) // n for i in range(n + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[a:b], []).append((k, b))
        automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            automaton.add_word(piece, places)
        automaton.make_automaton()
        return automaton

    def leaks(self, text: str) -> Iterator[tuple[int | None, int, int, int]]:
        """``(item_id, start, end, distance)`` of each item in normalised ``text``, once for each place."""
        tried: dict[int, list[int]] = {}
        if not self.items:
            return
        for at, places in self.automaton.iter(text):
            for k, piece_end in places:
                tried.setdefault(k, []).append(at + 1 - piece_end)
        for k, begins in tried.items():
            item_id, item = self.items[k]
            edits, after = len(item) // CHARS_PER_EDIT, -1
            for begin in sorted(set(begins)):
                if begin < after:
                    continue
                low = max(0, begin - edits, after)
                distance, end = nearest(item, text[low : begin + len(item) + 2 * edits])
                if distance <= edits:
                    stop = low + end
                    back, size = nearest(item[::-1], text[low:stop][::-1])
                    yield item_id, stop - size, stop, back
                    after = stop - 1  # the space that ends one copy may begin the next


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each place at which a document holds a test item, up to one edit per 20 characters.

    Case, punctuation and spacing are ignored. ``first_word`` and
    ``last_word`` count the text's words (runs of letters and digits) from 0. An item without a word matches nothing, a
    null text holds nothing; null ids are carried as they are. ``copy`` hashes
    the text. Items are read in blocks of bounded size, each in a pass over all
    documents, so any number of items works.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), normalized(F.col("text")).alias("text")).where("text > '  '")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("copy"), normalized(F.col("text")))
    ship_by_value(__name__)

    def block_leaks(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(Items([tuple(r) for r in rows]))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for doc_id, copy, text in zip(*batch.columns, strict=True):
                    words = text.as_py()
                    for item_id, start, end, distance in known.value.leaks(words):
                        first, last = words.count(" ", 0, start + 1) - 1, words.count(" ", 0, end - 1) - 1
                        out.append((doc_id.as_py(), copy.as_py(), item_id, first, last, distance))
                yield arrow_rows(out, LEAKS_ARROW)

        return texts.mapInArrow(found, LEAKS)

    out = block_leaks(0)
    for block in range(1, blocks):
        out = out.unionByName(block_leaks(block))
    return out


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id", "copy").distinct()
    return whole(docs).join(leaks, same_document("doc_id", "copy"), "left_anti").select("doc.*")
