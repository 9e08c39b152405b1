"""Attributes as they stood at the time of a sale, and floor area under county rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import AREA_KINDS, PARCEL_COLUMNS, STATE, VERSION
from parcelflow.functions.columns import parse_date
from parcelflow.operators.versions import latest
from parcelflow.plans import hedonics as h

Tables = Mapping[str, DataFrame]

#: Parcel columns of the time-consistent dataset; the written one has them all.
_PARCEL_REPORT = ("row_id", "import_parcel_id", VERSION, "fips", "property_full_street_address", "property_zip", "tax_amount", "tax_year")
REPORTED = [c for c in h.HEDONICS_COLUMNS if c in _PARCEL_REPORT or c not in PARCEL_COLUMNS]


def versions_in_force(sale_days: DataFrame, versions: DataFrame, loads: DataFrame) -> DataFrame:
    """``(state_fips, import_parcel_id, _day, load_id)``: the version of each parcel in force on each day of a sale.

    Of the deliveries that had arrived by that day the one of the greatest
    ``load_id`` counts, whatever their order of arrival. A parcel's distinct
    days meet its distinct deliveries, so the work follows days and deliveries,
    not the number of sales.
    """
    arrivals = loads.groupBy(VERSION).agg(F.min(parse_date("delivery_date")).alias("_arrived"))
    delivered = versions.select(*h.PARCEL_KEY, VERSION).join(arrivals, VERSION)
    known = sale_days.join(delivered, h.PARCEL_KEY).where(F.col("_arrived") <= F.col("_day"))
    return known.groupBy(*h.PARCEL_KEY, "_day").agg(F.max(VERSION).alias(VERSION))


def time_consistent_hedonics(tables: Tables) -> DataFrame:
    """Each clean transaction beside the buildings of the parcel version in force on its recording date.

    ``assessor_loads`` says when each ``load_id`` was delivered. A transaction
    without a valid date, or recorded before any version arrived, drops out. A
    later delivery never changes the rows of earlier sales.
    """
    main = tables["assessor_main"].where(F.col("import_parcel_id").isNotNull() & F.col(VERSION).isNotNull())
    versions = latest(main, ["import_parcel_id", VERSION]).select(STATE, *PARCEL_COLUMNS)
    sales = h.clean_transactions(tables).withColumn("_day", parse_date("recording_date")).where("_day is not null")
    in_force = versions_in_force(sales.select(*h.PARCEL_KEY, "_day").distinct(), versions, tables["assessor_loads"])
    attributes = h.property_attributes_of(tables, versions)
    dated = sales.join(in_force, [*h.PARCEL_KEY, "_day"])
    return dated.join(attributes, [*h.PARCEL_KEY, VERSION]).select(*h.HEDONICS_COLUMNS)


def county_specific_floor_area(tables: Tables, kinds: Iterable[str] = AREA_KINDS) -> DataFrame:
    """Floor area of every building: the largest among the area kinds that its county counts.

    ``county_area_rules`` lists the kinds of each county (``fips``). Buildings of
    counties without rules, or without a county, count the standard ``kinds``.
    """
    record = [STATE, "row_id"]
    counties = tables["assessor_main"].groupBy(*record).agg(F.max("fips").alias("fips"))
    rules = tables["county_area_rules"].groupBy("fips").agg(F.collect_set("building_area_stnd_code").alias("_counted"))
    areas = tables["assessor_area"].where("building_area_sq_ft is not null")
    ruled = areas.join(counties, record, "left").join(rules, "fips", "left")
    counted = F.coalesce("_counted", F.array(*map(F.lit, kinds)))
    largest = (
        ruled.where(F.array_contains(counted, F.col("building_area_stnd_code")))
        .groupBy(*h.BUILDING_KEY)
        .agg(F.max("building_area_sq_ft").alias("sqfeet"))
    )
    buildings = tables["assessor_building"].select(*h.BUILDING_KEY).distinct().join(counties, record, "left")
    return buildings.join(largest, h.BUILDING_KEY, "left").select(*h.BUILDING_KEY, "fips", "sqfeet")
