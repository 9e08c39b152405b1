"""Choosing the current version of a versioned record.

A record is delivered in versions. The greatest ``load_id`` is current, a null
``load_id`` loses to any number, and a tie goes to the greater ``line_no`` (the
record's position in its state's delivered file), so the last line wins.

The choice is a ranking window, ``row_number() == 1``. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every map task forwards at
most one row per key: a parcel delivered a million times costs one row per task
in the exchange, not a million.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.codes import FILE_ORDER, STATE, VERSION

_RANK = "_version_rank"


def version_order(version: str = VERSION, tie_break: str = FILE_ORDER) -> list[Column]:
    """Sort order that puts the current version first."""
    return [F.col(version).desc_nulls_last(), F.col(tie_break).desc_nulls_last()]


def latest(
    df: DataFrame,
    keys: Sequence[str],
    version: str = VERSION,
    tie_break: str = FILE_ORDER,
    keep_version: bool = True,
    by_state: bool = True,
) -> DataFrame:
    """Keep the current row of every key (nulls in a key form their own group).

    ``keys`` are scoped to ``state_fips`` unless ``by_state`` is False.
    ``keep_version=False`` drops the version and tie-break columns afterwards.
    """
    part = ([STATE] if by_state and STATE not in keys else []) + list(keys)
    w = Window.partitionBy(*part).orderBy(*version_order(version, tie_break))
    out = df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
    if not keep_version:
        out = out.drop(version, tie_break)
    return out


def previous_version(
    df: DataFrame,
    keys: Sequence[str],
    version: str = VERSION,
    tie_break: str = FILE_ORDER,
) -> DataFrame:
    """Rows of every key ranked 1 (current) and 2 (the version before it).

    Adds ``version_rank``. Also a group-limited window, so hot keys stay cheap.
    """
    part = ([STATE] if STATE not in keys else []) + list(keys)
    w = Window.partitionBy(*part).orderBy(*version_order(version, tie_break))
    return df.withColumn("version_rank", F.row_number().over(w)).where(F.col("version_rank") <= 2)
