"""Best-fit packing of tokenised documents into sequences of a fixed length.

The plan is made over the histogram of piece lengths, not over the pieces:
each step puts many pieces of one length into many equally full sequences, so
planning costs the same for a thousand documents and for a trillion. A piece
then finds its slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.ranks import rank_within
from parcelflow.llm.rows import arrow_rows
from parcelflow.session import ship_by_value

#: How the vocabulary splits text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same split for texts in which no white space follows white space; it needs no look-ahead.
SPLIT_SINGLE_SPACED = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

WHITE_RUN = re.compile(r"\s\s")

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PIECES_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)
PLAN = "length long, first_rank long, n_ranks long, each long, first_sequence long, fill long"


#: Bytes of token ids that a task gathers before it hands them on.
HELD_BYTES = 1 << 24


class Vocabulary:
    """A byte-level vocabulary read from a rank file; each Python worker builds its encoders once.

    ``settings`` is the tokenizer's own file. It names the added tokens, such as
    an end-of-text mark, which have an id of their own wherever a text spells
    them out; the few texts that do are left to that tokenizer.
    """

    def __init__(self, rank_lines: bytes, settings: str):
        self.rank_lines = rank_lines
        self.settings = settings
        self.added = [token["content"] for token in json.loads(settings)["added_tokens"]]

    @cached_property
    def encoders(self):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.rank_lines.splitlines())}
        return [
            tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
            for name, split in (("full", SPLIT), ("single", SPLIT_SINGLE_SPACED))
        ]

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.settings)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.encoders[WHITE_RUN.search(text) is None].encode_ordinary(text)


def cut(n_ids: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of the pieces of a document: all full but the first, which takes the rest."""
    start, end = 0, n_ids % capacity or capacity
    while start < n_ids:
        yield start, end
        start, end = end, end + capacity


def tokenized_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """The token ids of each document and a closing ``separator``, cut to ``capacity`` where longer.

    ``ids`` holds unsigned little-endian 32-bit numbers. A null text counts as
    empty and gives the separator alone; a null ``doc_id`` stays null. Other
    columns of ``docs`` are not read. The rank file and the tokenizer's ``.json``
    file of the same name beside it are read once, on the driver.
    """
    ship_by_value(__name__)
    ranks = Path(ranks_file)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(ranks.read_bytes(), ranks.with_suffix(".json").read_text("utf-8"))
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*vocabulary.value.encode(text.as_py() or ""), separator], "<u4")
                for k, (start, end) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc_id, k, start, end - start, ids[start:end].tobytes()))
                held += ids.nbytes
                if held > HELD_BYTES:
                    yield arrow_rows(rows, PIECES_ARROW)
                    rows, held = [], 0
            yield arrow_rows(rows, PIECES_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each into the tightest room.

    A row ``(length, first_rank, n_ranks, each, first_sequence, fill)`` places
    pieces ``first_rank`` onward, ``each`` to a sequence, from
    ``first_sequence`` on, behind the ``fill`` tokens those already hold. Equally
    full neighbouring sequences are planned as one, so the plan's size depends
    on ``capacity`` alone.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    plan, n_sequences = [], 0

    def reopen(room: int, first: int, n: int) -> None:
        if room and n:
            if not open_runs[room]:
                insort(rooms, room)
            open_runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            tightest = bisect_left(rooms, length)
            if tightest < len(rooms):
                room = rooms[tightest]
                first, n = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(tightest)
            else:
                room, first, n = capacity, n_sequences, -(-left // (capacity // length))
                n_sequences += n
            each = room // length
            filled = min(n, left // each)
            taken = filled * each
            reopen(room - each * length, first, filled)
            if filled < n and left > taken:
                reopen(room - (left - taken) * length, first + filled, 1)
                reopen(room, first + filled + 1, n - filled - 1)
                taken = left
            else:
                reopen(room, first + filled, n - filled)
            plan.append((length, rank, taken, each, first, capacity - room))
            rank, left = rank + taken, left - taken
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of the slot that each takes.

    Needs a column ``length`` from 1 to ``capacity``; every other column passes
    through. Sequences are filled without gaps. Only the histogram (at most
    ``capacity`` rows) reaches the driver, and only the plan, bounded by
    ``capacity`` too, is broadcast.
    """
    ranked = rank_within(pieces, "length", "_rank")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_plan(counts, capacity), PLAN).withColumnRenamed("length", "_l")
    at = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(
        F.broadcast(plan), (F.col("length") == F.col("_l")) & (at >= 0) & (at < F.col("n_ranks"))
    )
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("fill") + at % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``. Use
    ``tokenized_pieces`` and ``pack`` to carry the ids themselves.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenized_pieces(docs, ranks_file, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
