"""Shards of nearly equal bytes that keep like documents together, by a k-d tree over their metadata.

A node of the tree is a set of documents. It is split along the metadata
dimension in which it is widest, at the weighted median of the documents'
sizes, until each leaf has the bytes of a shard. All nodes of a level are split
together: their medians are narrowed down by histograms of bytes that Spark
sums, so the driver sees a few thousand sums at a time and no document moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.ranks import rank_within
from parcelflow.sources.staging import stage_shared

#: A document's key along a dimension: its place in so many bits, then a hash that parts equal places.
PLACE_BITS, TIE_BITS = 24, 36
#: A histogram parts the range of each median into at most this many buckets ...
MOST_BUCKETS = 1 << 12
#: ... and this many over all nodes of a level.
MOST_SUMS = 1 << 20


def text_place(column: str) -> Column:
    """A text column as a number from 0 to 1, one for each value whatever its letters, so that equal values stay together."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(column, F.lit(""))), 64 - PLACE_BITS) / float(1 << PLACE_BITS)


def size_place() -> Column:
    """The size on a logarithmic scale, from 0 to 1."""
    return F.least(F.log2("size") / 40, F.lit(1.0))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``, and where each document lies in each dimension.

    The dimensions are source, language and size. A null text has no bytes, and
    null metadata counts as empty.
    """
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", "lang", "source", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")
    )
    places = [text_place("source"), text_place("lang"), size_place()]
    scaled = F.array(*(F.floor(place * ((1 << PLACE_BITS) - 1)) for place in places))
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", F.monotonically_increasing_id()), 64 - TIE_BITS)
    return rows.select("doc_id", "size", "text_crc32", scaled.alias("places"), tie.alias("tie"), F.lit(0).alias("node"))


def widest(rows: DataFrame) -> dict[int, int]:
    """For each node, the dimension in which it spreads most, compared with all documents."""
    n = 3
    spread = [F.stddev_pop(F.col("places")[k]).alias(f"d{k}") for k in range(n)]
    whole = rows.agg(*spread).first()
    relative = lambda r: [(r[k] or 0) / (whole[k] or 1) for k in range(n)]
    nodes = {r["node"]: relative(r[1:]) for r in rows.groupBy("node").agg(*spread).collect()}
    return {node: spreads.index(max(spreads)) for node, spreads in nodes.items()}


def split_keys(rows: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """For each node, the key that parts off its share of the bytes, as nearly as can be.

    ``rows`` has ``node``, ``key`` and ``size``. Each pass sums bytes in buckets
    of the range that holds the split and goes on in one of them.
    """
    spark, left = rows.sparkSession, PLACE_BITS + TIE_BITS
    low, under, goal = dict.fromkeys(shares, 0), dict.fromkeys(shares, 0), {}
    while left:
        bits = min(left, max(1, min(MOST_BUCKETS, MOST_SUMS // len(shares)).bit_length() - 1))
        ranges = F.broadcast(spark.createDataFrame([*low.items()], "node int, low long"))
        within = rows.join(ranges, "node").withColumn("at", F.col("key") - F.col("low"))
        within = within.where((F.col("at") >= 0) & (F.shiftright("at", left) == 0))
        left -= bits
        sums: dict[int, list[tuple[int, int]]] = {node: [] for node in shares}
        for r in within.groupBy("node", F.shiftright("at", left).alias("bucket")).agg(F.sum("size").alias("bytes")).collect():
            sums[r["node"]].append((r["bucket"], r["bytes"]))
        for node, buckets in sums.items():
            goal.setdefault(node, shares[node] * sum(b for _, b in buckets))
            for bucket, size in sorted(buckets):
                inside = under[node] + size > goal[node]
                if inside and left:
                    low[node] += bucket << left
                    break
                if inside and goal[node] - under[node] < size / 2:
                    low[node] += bucket
                    break
                under[node] += size
            else:
                low[node] += 1 << (left + bits)
    return low


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Every document with its ``shard`` (from 0) and its ``slot`` there (gapless from 0).

    Makes ``shards`` shards or, without a number, as many as ``target_bytes``
    asks for. Their bytes differ by a few documents at most. Repeated rows take
    a slot each. Fewer documents than shards leave shards empty.
    """
    rows = stage_shared(sized(docs), "sharding", None)
    shards = shards or max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    nodes = {0: (0, shards)}
    while open_nodes := {node: held for node, held in nodes.items() if held[1] > 1}:
        along = widest(rows.where(F.col("node").isin(*open_nodes)) if len(open_nodes) < 100 else rows)
        open_nodes = {node: held for node, held in open_nodes.items() if node in along}
        if not open_nodes:
            break
        ways = rows.sparkSession.createDataFrame([(node, along[node]) for node in open_nodes], "node int, along int")
        key = F.shiftleft(F.expr("places[along]"), TIE_BITS) + F.col("tie")
        splits = split_keys(
            rows.join(F.broadcast(ways), "node").select("node", "size", key.alias("key")),
            {node: (n // 2) / n for node, (_, n) in open_nodes.items()},
        )
        moves, free = [], max(nodes) + 1
        for node, (first, n) in open_nodes.items():
            moves.append((node, along[node], splits[node], free))
            nodes[node], nodes[free] = (first, n // 2), (first + n // 2, n - n // 2)
            free += 1
        moved = rows.sparkSession.createDataFrame(moves, "node int, along int, split long, upper int")
        node = F.when(key >= F.col("split"), F.col("upper")).otherwise(F.col("node"))
        rows = rows.join(F.broadcast(moved), "node", "left").withColumn("node", node).select(rows.columns)
    leaves = rows.sparkSession.createDataFrame([(node, first) for node, (first, _) in nodes.items()], "node int, shard int")
    placed = rows.join(F.broadcast(leaves), "node").select("doc_id", "size", "text_crc32", "shard")
    return rank_within(placed, "shard", "slot")
