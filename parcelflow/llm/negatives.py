"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels that are clearly, but not far, below the positive.

Each positive admits scores up to a limit below its own. The limits of an
anchor's positives part the scores into slots that do not overlap. Every block
of rows keeps the best few rows of each slot, and so does each merge of blocks;
the rows for a positive are then the best of the slots from its limit downwards.
So all positives of an anchor are answered together, from a handful of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import ship_by_value
from parcelflow.sources.staging import stage_shared

#: Most anchors and rows that a task holds at a time, and the scores it works out together.
ANCHORS, ROWS, SCORES = 1 << 12, 1 << 15, 1 << 21

FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, with zeros behind short ones."""
    size = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


def best_in_slots(anchors: pa.Table, rows: pa.Table, same_label: bool, keep: int) -> Iterator[pa.RecordBatch]:
    """The ``keep`` best rows for each anchor and slot, of its own or of other labels.

    Slot ``k`` of an anchor holds the scores up to ``limits[k]`` and above the
    next limit; limits descend. Of equal scores the least ``vec_id`` is best.
    """
    rows = rows.sort_by("vec_id")
    width = max([0, *(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows))])
    vectors, against = matrix(anchors["vector"], width), matrix(rows["vector"], width).T
    ids, label = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    limits = anchors["limits"].to_pylist()
    n_slots = max(map(len, limits), default=0)
    limits = np.array([[*x, *[-np.inf] * (n_slots + 1 - len(x))] for x in limits], float)
    at_once = max(1, SCORES // max(1, len(ids)))
    for a in range(0, len(own_ids), at_once):
        some = slice(a, a + at_once)
        scores = vectors[some] @ against
        fitting = ((label == own_label[some, None]) == same_label) & (ids != own_ids[some, None])
        line = np.arange(len(scores))
        for slot in range(n_slots):
            upper, lower = limits[some, slot, None], limits[some, slot + 1, None]
            left = np.where(fitting & (scores <= upper) & (scores > lower), scores, -np.inf)
            for _ in range(min(keep, len(ids))):
                best = left.argmax(axis=1)
                score = left[line, best]
                held = np.flatnonzero(score > -np.inf)
                if not len(held):
                    break
                left[line, best] = -np.inf
                columns = own_ids[some][held], np.full(len(held), slot, np.int32), ids[best[held]], score[held].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema=FOUND)


def best_rows(anchors: DataFrame, rows: DataFrame, n: tuple[int, int], same_label: bool, keep: int) -> DataFrame:
    """``best_in_slots`` over all rows: anchors in ``n[0]`` groups meet rows in ``n[1]`` groups, and the results are merged."""

    def met(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(best_in_slots(anchors, rows, same_label, keep), FOUND)

    ship_by_value(__name__)
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    own = lambda k: F.pmod(F.xxhash64("at"), F.lit(k)).cast("int")
    left = anchors.withColumns({"group": own(n[0]), "part": every(n[1])}).groupBy("group", "part")
    right = rows.toDF(*rows.columns).withColumn("part", own(n[1])).withColumn("group", every(n[0])).groupBy("group", "part")
    found = left.cogroup(right).applyInArrow(met, "anchor_id long, slot int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep).drop("rank")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The hard negatives of every anchor and each of its positives, one row each.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` tells
    which rows are anchors. Components are multiplied by ``scale`` and rounded
    down, so that scores, the inner products, are whole numbers and equal on
    every machine; they are exact up to 2**53. The positives of an anchor are
    the ``positives`` best-scoring other rows of its label. Its negatives for one of them are the ``negatives``
    best-scoring rows of other labels whose scores lie within ``percent`` of
    the positive's. Equal scores go by ``vec_id``.

    Rows without an id, a label or a vector and those with a null or non-finite
    component take no part. A shorter vector counts as one that ends in zeros.
    A repeated row is found as often as it occurs, but never for an anchor of
    its own id; of anchors with equal ids the one with the least label and
    vector is taken.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), anchors.alias("anchor"))
    rows = stage_shared(rows.withColumn("at", F.monotonically_increasing_id()), "vectors", None)
    of = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "at")).alias("row")).select("vec_id", "row.*")
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    n = (max(1, ceil(of.count() / ANCHORS)), max(tasks, ceil(rows.count() / ROWS)))

    open_end = F.array(F.lit(float("inf")))
    near = best_rows(of.withColumn("limits", open_end), rows, n, True, positives)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score")))
    near = stage_shared(near.groupBy("anchor_id").agg(ordered.alias("positives")), "positives", None)
    least, most = percent
    limits = F.transform("positives", lambda x: F.floor(x.score * most / 100).cast("double"))
    limited = of.join(near.select(F.col("anchor_id").alias("vec_id"), limits.alias("limits")), "vec_id")
    below = best_rows(limited, rows, n, False, negatives)
    below = below.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score", "slot"))).alias("below"))

    each = near.join(below, "anchor_id").select("anchor_id", "below", F.posexplode("positives").alias("slot", "positive"))
    best = F.slice(F.filter("below", lambda x: x.slot >= F.col("slot")), 1, negatives)
    hard = F.filter(best, lambda x: 100 * x.score >= least * F.col("positive.score"))
    each = each.select("anchor_id", "positive", F.posexplode(hard).alias("place", "negative"))
    return each.select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
