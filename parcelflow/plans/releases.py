"""What a new release of the hedonics dataset changes for those who used the old one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import STATE, VERSION
from parcelflow.plans import hedonics as h

Tables = Mapping[str, DataFrame]

LINK = (STATE, "trans_id", "property_sequence_number")
VERSIONED = ("assessor_main", "transfer_property", "transfer_main")
#: Relative difference up to which two floating-point values count as equal.
ROUNDING = 1e-9


def _differs(old: Column, new: Column, kind: str) -> Column:
    same = old.eqNullSafe(new)
    if kind == "double":
        same = same | F.coalesce(F.abs(old - new) <= ROUNDING * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
    return ~same


def delivered_until(tables: Tables, load: int) -> dict[str, DataFrame]:
    """The tables as they were after delivery ``load``; rows without a delivery number were always there."""
    early = F.col(VERSION).isNull() | (F.col(VERSION) <= load)
    return {name: df.where(early) if name in VERSIONED else df for name, df in tables.items()}


def hedonics_release_changes(tables: Tables, load: int) -> DataFrame:
    """Transactions that deliveries after ``load`` add to the dataset, remove from it or change.

    Both releases are put under each other and grouped by transaction link, so
    one shuffle matches them and null keys meet.
    """
    old, new = h.hedonics_by_transaction(delivered_until(tables, load)), h.hedonics_by_transaction(tables)
    types = dict(new.dtypes)
    compared = sorted(set(types) - set(LINK))
    both = old.withColumn("release", F.lit("old")).unionByName(new.withColumn("release", F.lit("new")))
    row = lambda release: F.max(F.when(F.col("release") == release, F.struct(*compared))).alias(release)
    matched = both.groupBy(*LINK).agg(row("old"), row("new"))
    names = [F.when(_differs(F.col(f"old.{c}"), F.col(f"new.{c}"), types[c]), c) for c in compared]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = matched.withColumn("change", change).withColumn("changed_columns", F.array_compact(F.array(*names)))
    found = found.where("change != 'changed' or size(changed_columns) > 0")
    empty = F.array().cast("array<string>")
    return found.select(*LINK, "change", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(empty).alias("changed_columns"))
