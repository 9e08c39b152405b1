"""Parcels that got a new number between two deliveries, found again by address and location.

A home's address and place are compared as a whole: parcels are paired where
they agree in everything and no other parcel does. Deliveries leave values out,
though, so the rest is compared once more without one kind of value at a time,
among parcels that lack it in one of the deliveries. A value present on both
sides is never overlooked, so neighbours in a street are not taken for each other.

Each comparison groups both deliveries by what they must agree in, so it costs
one shuffle, and thousands of equal records are counted, not paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import STATE
from parcelflow.sources.staging import stage_shared

PARCEL = "import_parcel_id"
#: What deliveries may leave out, each with the columns that go missing together.
PLACE = ("property_address_latitude", "property_address_longitude")
OMITTED = ((), PLACE, ("property_zip",), ("property_house_number",), ("property_street_name",))
COMPARED = (
    "fips", *PLACE, "property_zip", "property_house_number", "property_house_number_ext", "property_street_pre_directional",
    "property_street_name", "property_street_suffix", "property_street_post_directional", "property_city",
    "property_building_number", "property_address_unit_designator", "property_address_unit_number",
    "property_address_census_tract_and_block",
)


def _comparable(name: str) -> Column:
    """Coordinates to some 100 m; text without regard to case and spacing."""
    if name in PLACE:
        return F.round(name, 3)
    return F.upper(F.trim(F.regexp_replace(name, " +", " ")))


def _lone_pairs(old: DataFrame, new: DataFrame, agreeing: list[str]) -> DataFrame:
    """The parcels that agree in ``agreeing`` with exactly one of the other delivery and none of their own."""
    sides = old.withColumn("old", F.col(PARCEL)).withColumn("new", F.lit(None).cast("long"))
    sides = sides.unionByName(new.withColumn("new", F.col(PARCEL)).withColumn("old", F.lit(None).cast("long")))
    groups = sides.groupBy(STATE, *agreeing).agg(*(f(side).alias(f"{name}{side}") for side in ("old", "new") for f, name in ((F.count, "n_"), (F.max, ""))))
    return groups.where("n_old = 1 and n_new = 1").select(STATE, F.col("old").alias("old_parcel_id"), F.col("new").alias("new_parcel_id"))


def matched_parcels(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(state_fips, old_parcel_id, new_parcel_id)`` of the parcels of ``old`` found again in ``new``, each at most once.

    Both deliveries have a row per parcel with its address and coordinates;
    parcels without a number take no part. Parcels that cannot be told apart
    by the compared columns are left out, as are those without any address.
    """
    side = lambda parcels: stage_shared(parcels.where(F.col(PARCEL).isNotNull()).select(STATE, PARCEL, *(_comparable(c).alias(c) for c in COMPARED)), "parcels", None)
    old, new, found = side(old), side(new), []
    without = lambda parcels, pairs, end: parcels.join(pairs.select(STATE, F.col(end).alias(PARCEL)), [STATE, PARCEL], "left_anti")
    for omitted in OMITTED:
        agreeing = [c for c in COMPARED if c not in omitted]
        lacking = " or ".join(f"{c} is null" for c in omitted) or "true"
        known = "coalesce(property_house_number, property_street_name, string(property_address_latitude)) is not null"
        for ends in ((old, new.where(lacking)), (old.where(lacking), new))[: 2 if omitted else 1]:
            pairs = stage_shared(_lone_pairs(*(end.where(known) for end in ends), agreeing), "parcel-pairs", None)
            found.append(pairs)
            old, new = without(old, pairs, "old_parcel_id"), without(new, pairs, "new_parcel_id")
    matched = found[0]
    for more in found[1:]:
        matched = matched.unionByName(more)
    return matched
