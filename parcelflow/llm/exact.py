"""Equal documents, found by giving every distinct text one integer name.

Texts are cut into blocks of a fixed size. Equal blocks are brought together by
sorting and share one name, the least place at which the block occurs. Then
neighbouring names are paired, equal pairs get one name in the same way, and so
on, until each text has a single name. Texts have the same name exactly if they
are equal; no hash decides it. The work halves with every round, so a very long
text costs little more than its blocks.

Each batch of rows names its own blocks first. A text copied a million times
reaches the sort once per batch, and its copies are spread over as many names
until the sort joins them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.rows import same_document, text_key, whole
from parcelflow.session import ship_by_value
from parcelflow.sources.staging import stage_shared

#: Bytes in a block.
BLOCK = 1024
#: ASCII white space, which does not tell texts apart.
SPACE = b" \t\n\v\f\r"

BLOCKS = "doc_id long, copy long, n_chars long, digest binary, first long, names array<long>, fresh array<struct<place:long,block:binary>>"


def named_blocks(docs: DataFrame) -> DataFrame:
    """Each document with the names that its batch of rows gives to its blocks.

    ``first`` is the place of its first block; places count up through all
    documents. ``fresh`` has the blocks that the batch had not seen before.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            known, rows = {}, {name: [] for name in ("digest", "first", "names", "fresh")}
            for text in batch.column("bytes"):
                text = text.as_py().translate(None, SPACE)
                blocks = [text[k : k + BLOCK] for k in range(0, len(text), BLOCK)] or [b""]
                names = [known.setdefault(block, place + k) for k, block in enumerate(blocks)]
                rows["digest"].append(hashlib.sha256(text).digest())
                rows["first"].append(place)
                rows["names"].append(names)
                rows["fresh"].append([{"place": n, "block": b} for k, (n, b) in enumerate(zip(names, blocks, strict=True)) if n == place + k])
                place += len(blocks)
            fresh = pa.list_(pa.struct([("place", pa.int64()), ("block", pa.binary())]))
            types = {"digest": pa.binary(), "first": pa.int64(), "names": pa.list_(pa.int64()), "fresh": fresh}
            made = {name: pa.array(values, types[name]) for name, values in rows.items()}
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("doc_id", "copy", "n_chars")} | made)

    ship_by_value(__name__)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text_key(F.col("text")).alias("copy"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.encode(text, "UTF-8").alias("bytes"),
    )
    return rows.mapInArrow(cut, BLOCKS)


def text_names(blocks: DataFrame) -> DataFrame:
    """``(first, depth, name)`` per document of ``named_blocks``: two texts are equal if ``depth`` and ``name`` are.

    ``depth`` is the number of pairing rounds that the text took.
    """
    least = F.min("place").over(Window.partitionBy("block"))
    renamed = blocks.select(F.inline("fresh")).withColumn("name", least).where("name < place").select("place", "name")
    parts = blocks.select("first", F.size("names").alias("n"), F.posexplode("names").alias("at", "place"))
    parts = parts.join(renamed, "place", "left").select("first", "n", "at", F.coalesce("name", "place").alias("name"))
    depth, done = 0, []
    while True:
        parts = stage_shared(parts, "names", None)
        done.append(parts.where("n = 1").select("first", F.lit(depth).alias("depth"), "name"))
        parts = parts.where("n > 1")
        if parts.isEmpty():
            break
        side = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = parts.groupBy("first", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("at") / 2).cast("int").alias("at"))
        pairs = pairs.agg(side(0).alias("one"), side(1).alias("other"))
        names = pairs.groupBy("one", "other").agg(F.min(F.col("first") + F.col("at")).alias("name"))
        parts, depth = pairs.join(names, ["one", "other"]).select("first", "n", "at", "name"), depth + 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def equal_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: which row stays of those with an equal text.

    Texts are equal if they are after ASCII white space is taken out; a null
    text is empty. Of equal texts the one with the most characters before that
    stays, then the one with the least ``doc_id``; a null id comes last, and of
    repeated rows one stays. Returns ``doc_id``, ``keep_id`` (the id of the row
    that stays), ``group_size``, ``kept``, ``text_sha256`` (of the text without
    white space) and ``copy``, a hash of the text as it is.
    """
    blocks = stage_shared(named_blocks(docs), "blocks", None)
    rows = text_names(blocks).join(blocks.drop("names", "fresh"), "first")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "first")).alias("best")
    groups = rows.groupBy("depth", "name").agg(F.count(F.lit(1)).alias("group_size"), best)
    return rows.join(groups, ["depth", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("first") == F.col("best.first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "copy",
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay after ``equal_texts``, with all their columns."""
    first = equal_texts(docs).where("kept").select(F.col("doc_id").alias("first_id"), F.col("copy").alias("first_copy"))
    nth = F.row_number().over(Window.partitionBy("first_id", "first_copy").orderBy("first_copy"))
    rows = whole(docs).join(first, same_document("first_id", "first_copy")).withColumn("nth", nth)
    return rows.where("nth = 1").select("doc.*")
