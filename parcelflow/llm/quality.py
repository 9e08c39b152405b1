"""Quality rules: counts over each text, then lines that too many documents of a host share.

All of it is built-in column functions. The per-text counts never leave the
row. Only lines, hashed to 64 bits, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.rows import same_document, text_key, whole
from parcelflow.sources.staging import stage_shared

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
WHITE_CLASS = "[\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A line is boilerplate of a host from so many different documents on ...
MAX_DOCUMENTS_PER_LINE = 10
#: ... and a document is depleted if less than this share of its words is its own.
MIN_OWN_PERCENT = 30


def words_of(text: Column) -> Column:
    """The words of ``text``: its longest runs without white space."""
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_CLASS + "+"))


def lines_of(text: Column) -> Column:
    """The lines of ``text`` that have a word, as they stand."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")


def line_key(line: Column) -> Column:
    """A hash that ignores case and spacing."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(WHITE)), WHITE_CLASS + "+", " ")))


def words_covered(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs twice or more in ``windows``.

    Sorts the hashes with their positions, keeps those equal to a neighbour and
    adds up the words that each adds to those before it.
    """
    n = F.size(windows)
    none = F.array(F.lit(None).cast("struct<key:bigint,at:int>"))
    ordered = F.array_sort(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    same = F.zip_with(ordered, F.concat(none, F.slice(ordered, 1, n - 1)), lambda x, y: F.when(x.key == y.key, y.at))
    paired = F.zip_with(ordered, same, lambda x, before: F.when(before.isNotNull(), F.array(before, x.at)))
    at = F.array_sort(F.array_distinct(F.flatten(F.filter(paired, lambda x: x.isNotNull()))))
    following = F.concat(F.slice(at, 2, F.size(at)), F.array(F.lit(None).cast("int")))
    steps = F.zip_with(at, following, lambda x, y: F.least(F.lit(WINDOW), F.coalesce(y - x, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def line_ends(line: Column) -> Column:
    """The hash and number of words of a line, and hashes of its first and its last words."""
    n = F.size(line.words)
    head, tail = F.slice(line.words, 1, WINDOW), F.slice(line.words, F.greatest(F.lit(1), n - (WINDOW - 1)), F.lit(WINDOW))
    return F.struct(line.line.alias("line"), n.alias("words"), F.xxhash64(head).alias("head"), F.xxhash64(tail).alias("tail"))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: word and symbol counts, repeated lines and repeated 8-word windows.

    Adds what the host-wide rule needs, so that texts are read once: ``_lines``
    (hash, number of words and hashes of the first and last words of each
    line) and ``_copy``, alike for exact copies.
    """
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select("*", words_of(F.col("text")).alias("_words"), lines_of(F.col("text")).alias("_split"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda at: F.xxhash64(F.slice("_words", at, WINDOW))
    )
    hashed = split.withColumn(
        "_windows", F.when(F.size("_words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))
    )
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    return hashed.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("_host"),
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_split") - F.size(F.array_distinct("_split"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, words_covered(F.col("_windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.transform(F.transform("_split", lambda x: F.struct(line_key(x).alias("line"), words_of(x).alias("words"))), line_ends).alias("_lines"),
        text_key(F.col("text")).alias("_copy"),
    )


def boilerplate_lines(lines: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """``(_host, line)`` of the lines that more than ``max_documents`` different documents of a host hold.

    ``lines`` has a row per document and line. Exact copies count once, and near
    copies of one document are no evidence either. A document is told by a line
    of its own: one that neither begins nor ends like a common line of the host.
    An edited copy has none, for an edit leaves one end of its line as it was. A
    line is boilerplate if it stands in enough documents with different lines of
    their own, and in at least half as many as there are different texts with it.
    """
    ends = lines.select("_row", "_copy", *(F.xxhash64("_host", end).alias(end) for end in ("head", "tail")))
    common = ends.select("_copy", F.explode(F.array("head", "tail")).alias("end")).distinct().groupBy("end").count()
    common = common.where(F.col("count") > max_documents).select("end")
    own = ends.drop("_copy")
    for end in ("head", "tail"):
        own = own.join(common.withColumnRenamed("end", end), end, "left_anti")
    own = own.groupBy("_row").agg(F.min("head").alias("_own"))
    told = lines.select("_row", "_host", "_copy", "line").join(own, "_row", "left")
    texts = told.groupBy("_host", "line", "_own", "_copy").agg(F.lit(1).alias("_one"))
    owners = texts.groupBy("_host", "line", "_own").agg(F.count(F.lit(1)).alias("_texts"))
    spread = owners.groupBy("_host", "line").agg(F.sum("_texts").alias("_texts"), F.count("_own").alias("_owners"))
    shared = (F.col("_owners") > max_documents) & (2 * F.col("_owners") >= F.col("_texts"))
    return spread.where(shared).select("_host", "line")


def judged_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The counts of every document, ``base_failed``, ``own_words`` and the verdict ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    8-word windows. ``own_words`` are those outside boilerplate lines of the
    document's host; a document is depleted, and not kept, if under 30 % of its
    words are its own. A null text has no words; documents
    with a null source form a host; repeated rows are judged alike. ``removed``
    lists the hashes of the document's boilerplate lines.
    """
    counted = stage_shared(text_counts(docs).withColumn("_row", F.monotonically_increasing_id()), "quality", None)
    lines = counted.select("_row", "_host", "_copy", F.explode("_lines").alias("_l")).select("*", "_l.*")
    lost = (
        lines.join(boilerplate_lines(lines, max_documents), ["_host", "line"])
        .groupBy("_row")
        .agg(F.sum("words").alias("_lost"), F.collect_set("line").alias("removed"))
    )
    own = F.col("n_words") - F.coalesce("_lost", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    depleted = 100 * own < MIN_OWN_PERCENT * F.col("n_words")
    return counted.join(lost, "_row", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        own.alias("own_words"),
        "removed",
        "_host",
        "_copy",
    )


def passing_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_LINE) -> DataFrame:
    """The rows of ``docs`` that are kept, with the boilerplate lines taken out of their texts.

    ``n_chars`` follows the text; other columns stay.
    """
    key = ["doc_id", "_copy", "_host"]
    kept = judged_documents(docs, max_documents).where("kept").select(*key, "removed").dropDuplicates(key)
    found = same_document("doc_id", "_copy") & (F.coalesce("doc.source", F.lit("")) == F.col("_host"))
    own_lines = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("removed", line_key(line)))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(own_lines, "\n"))
    rows = whole(docs).join(kept, found).select("doc", text.alias("own"))
    changed = {"text": F.col("own"), "n_chars": F.char_length("own").cast("long")}
    return rows.select(*(changed.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))
