"""Each operator applied to the stored tables of a folder, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import decontamination, exact, packing, pages, passages, quality, repeats, secrets, sharding, simhash
from parcelflow.sources.tables import read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenised and packed into as few 2048-token sequences as best fit finds."""
    return packing.packed_documents(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return quality.judged_documents(read_table(spark, folder, "documents")).drop("removed", "_host", "_copy")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint over 3-word shingles and component at 3 bits of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), 3, 3).drop("copy")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place at which a document holds a benchmark item, give or take a few edits."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.benchmark_leaks(*tables).drop("copy")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document; the three plain kinds also as counts and a digest."""
    found = secrets.found_secrets(read_table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda x: x.kind.isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    digest = F.sha2(secrets.span_text(of(*secrets.BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secrets.span_text(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes."""
    shards = sharding.kd_shards(read_table(spark, folder, "documents"), 16)
    return shards.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = pages.main_texts(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold, by strings of 50 bytes, and a digest of the rest."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"), 50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents nearly repeat passages of 50 words or more of other documents."""
    return passages.repeated_passages(read_table(spark, folder, "documents")).drop("copy")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those that are equal but for white space."""
    return exact.equal_texts(read_table(spark, folder, "documents")).drop("copy")
