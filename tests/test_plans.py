"""Plan shape of the flagship job and exactness of the time-consistent and county variants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelflow.functions.codes import SOURCE_TABLES
from parcelflow.plans import hedonics as h
from parcelflow.plans import versions_in_time as vt
from parcelflow.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, small):
    return load_tables(spark, small, (*SOURCE_TABLES, "assessor_loads", "county_area_rules"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hedonics_plan_stays_in_the_jvm(tables):
    plan = _plan(h.hedonics(tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "SinglePartition" not in plan


def test_scans_are_pruned(spark, tables):
    """The area scan reads the columns it needs and filters on the counted kinds at the source."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scan = next(line for line in _plan(h.max_building_area(tables)).splitlines() if "FileScan" in line)
    read = scan.split("ReadSchema: struct<")[1]
    assert {c.split(":")[0] for c in read.rstrip(">").split(",")} == {"state_fips", "row_id", "building_or_improvement_number", "building_area_stnd_code", "building_area_sq_ft"}
    assert "In(building_area_stnd_code" in scan.split("PushedFilters: [")[1]


def test_clean_transactions_read_each_table_once(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = _plan(h.clean_transactions(tables))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 3


def test_odd_tax_years_and_later_deliveries_change_nothing(spark, tables):
    """Versions go by their delivery, so neither a mistyped tax year nor a delivery after all sales matters."""
    from helpers import rows_of

    more = tables["assessor_main"].limit(2).withColumn("tax_year", F.lit(0)).withColumn("load_id", F.lit(10**9).cast("long"))
    late = spark.createDataFrame([(10**9, "2999-01-01")], "load_id long, delivery_date string")
    changed = {"assessor_main": tables["assessor_main"].unionByName(more), "assessor_loads": tables["assessor_loads"].unionByName(late)}
    assert rows_of(vt.time_consistent_hedonics({**tables, **changed})) == rows_of(vt.time_consistent_hedonics(tables))


def test_buildings_without_county_count_the_standard_kinds(spark, odd):
    tables = load_tables(spark, odd, (*SOURCE_TABLES, "county_area_rules"))
    found = vt.county_specific_floor_area(tables)
    assert found.count() == tables["assessor_building"].select(*h.BUILDING_KEY).distinct().count()
    standard = h.max_building_area(tables).withColumnRenamed("sqfeet", "standard")
    alone = found.where("fips is null").join(standard, h.BUILDING_KEY)
    assert alone.count() > 0 and alone.where("not sqfeet <=> standard").count() == 0


def test_repartitioned_scan_keeps_rows(spark, small):
    from helpers import rows_of
    from parcelflow import queries

    spread = queries.scan_repartitioned(spark, small)
    assert rows_of(spread) == rows_of(queries.scan_with_layout(spark, small))


def test_all_states_equal_union_of_single_states(spark, odd):
    """Ids only mean something inside a state: running states one by one changes nothing."""
    from functools import reduce

    from helpers import rows_of

    whole = load_tables(spark, odd)
    states = [r.state_fips for r in whole["transfer_main"].select("state_fips").distinct().collect()][:6]
    parts = []
    for state in states:
        one = {n: df.where(df.state_fips == state) for n, df in whole.items()}
        parts.append(h.hedonics(one))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    full = h.hedonics(whole).where(h.hedonics(whole).state_fips.isin(states))
    assert rows_of(union) == rows_of(full)


def test_area_join_keeps_left_rows(spark, odd):
    tables = load_tables(spark, odd)
    assert h.property_attributes(tables).count() == h.parcel_buildings(tables).count()
