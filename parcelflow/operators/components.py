"""Connected components of a graph given as an edge table.

Alternates two steps that rewrite edges and never add any: *large star* links a
node's greater neighbours to its least one, *small star* its lesser ones. Paths
shrink to stars in about as many rounds as the logarithm of their length, also
where labels lie in an unlucky order along a path. A node with very many
neighbours is a hot join key, which adaptive execution splits; no step gathers
the neighbours of a node. Each round's edges are checkpointed to shared
storage, so a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.sources.staging import shared_root


def _towards_least(edges: DataFrame) -> DataFrame:
    """``edges`` (``src``, ``dst``) with ``least``, the least node among each ``src`` and its ``dst``."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return edges.join(least.withColumn("least", F.least("src", "least")), "src")


def star_round(edges: DataFrame) -> DataFrame:
    """One large and one small star over ``edges``, each with ``src`` greater than ``dst``."""
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    large = _towards_least(edges.unionByName(back)).where("dst > src")
    large = large.select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
    small = _towards_least(large)
    moved = small.where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(small.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of an edge between different nodes; ``label`` is its component's least node.

    ``edges`` has ``src`` and ``dst`` of one orderable type, in any direction,
    repeated or not. Edges with a null end and loops are ignored.
    """
    shared_root(edges.sparkSession)
    pairs = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        pairs, before = star_round(pairs).checkpoint(), state
    roots = pairs.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    return pairs.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(roots)
