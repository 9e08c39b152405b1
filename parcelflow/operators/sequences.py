"""Consecutive rows within a group, without sending a whole group to one task.

A window partitioned by the group alone would put every row of a hot group
(say, a large complex with a sale nearly every day) into one task. Here rows
are first split by a coarse ``bucket`` column that leads the order (the sale
date): pairs inside a bucket come from a window over (group, bucket), and
pairs that cross buckets join the last row of one bucket to the first row of
the next, using a summary of one row per (group, bucket). That summary is
bounded by the number of distinct bucket values (days), not by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: str,
    values: Sequence[str],
) -> DataFrame:
    """One row per pair of consecutive rows of each group, ordered by (bucket, order).

    Returns the group columns, then ``first_<v>`` and ``second_<v>`` for each
    column ``v`` in ``values``. ``bucket`` must be non-null and (bucket, order)
    unique within a group for the order to be total.
    """
    group = list(group)
    row = F.struct(*[F.col(v).alias(v) for v in values])

    within = Window.partitionBy(*group, bucket).orderBy(order)
    inner = df.select(*group, row.alias("a"), F.lead(row).over(within).alias("b")).where(
        F.col("b").isNotNull()
    )

    ends = df.groupBy(*group, bucket).agg(
        F.min_by(row, F.col(order)).alias("head"), F.max_by(row, F.col(order)).alias("tail")
    )
    across = Window.partitionBy(*group).orderBy(bucket)
    cross = ends.select(
        *group, F.lag("tail").over(across).alias("a"), F.col("head").alias("b")
    ).where(F.col("a").isNotNull())

    pairs = inner.unionByName(cross)
    return pairs.select(
        *group,
        *[F.col(f"a.{v}").alias(f"first_{v}") for v in values],
        *[F.col(f"b.{v}").alias(f"second_{v}") for v in values],
    )
