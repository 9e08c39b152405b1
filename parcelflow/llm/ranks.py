"""Gapless numbering of rows within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.sources.staging import stage_shared


def rank_within(rows: DataFrame, group: str, rank: str) -> DataFrame:
    """``rows`` with ``rank`` numbering each value of ``group`` from 0, in no particular order.

    The rows are written to shared storage with the number of the task that
    wrote them. Each (task, group) is numbered by itself and shifted by what
    earlier tasks hold of the group, so a group with a third of all rows is
    numbered by as many tasks as wrote it. ``group`` must not be null. An
    empty input gives an empty result.
    """
    placed = rows.withColumn("_task", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    placed = stage_shared(placed, "ranks", None)
    own = Window.partitionBy("_task", group).orderBy("_at")
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = placed.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_held"))
    shift = held.select("_task", group, F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_shift"))
    numbered = placed.withColumn("_own", F.row_number().over(own) - 1).join(shift, ["_task", group])
    return numbered.select(*rows.columns, (F.col("_own") + F.col("_shift")).cast("long").alias(rank))
