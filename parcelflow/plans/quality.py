"""Data-quality reports over the delivered tables.

Each report is one or two partial-then-final aggregates. Distinct counts are
written as two grouping steps (first by the full key, then by the report's
group), so a key that holds a third of all rows is reduced map-side before
any shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import AREA_KINDS, FILE_ORDER, STATE, VERSION
from parcelflow.operators.filters import keep_codes
from parcelflow.operators.joins import equi_join
from parcelflow.operators.versions import latest, previous_version
from parcelflow.plans import hedonics as h

Tables = Mapping[str, DataFrame]

# Version keys of the three versioned tables (nulls in a key form a group).
VERSION_KEYS = {
    "assessor_main": ["import_parcel_id"],
    "transfer_property": ["trans_id", "property_sequence_number"],
    "transfer_main": ["trans_id"],
}

# Record keys checked by the quality report.
RECORD_KEYS = {
    "assessor_main": ["import_parcel_id"],
    "assessor_building": ["row_id", "building_or_improvement_number"],
    "assessor_area": ["row_id", "building_or_improvement_number"],
    "transfer_property": ["trans_id", "property_sequence_number"],
    "transfer_main": ["trans_id"],
}


def key_uniqueness(tables: Tables) -> DataFrame:
    """Per state: rows, distinct parcel ids (null counted as one), and whether they match."""
    per_key = tables["assessor_main"].groupBy(STATE, "import_parcel_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_key.groupBy(STATE).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
    return out.withColumn("is_unique", F.col("n_rows") == F.col("n_keys"))


def duplicate_keys(tables: Tables) -> DataFrame:
    """Parcels with more than one assessor row, and how many rows they have."""
    per_key = tables["assessor_main"].groupBy(STATE, "import_parcel_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_key.where(F.col("n_rows") > 1)


def duplicate_parcel_versions(tables: Tables) -> DataFrame:
    """Every assessor row of a parcel with several rows (null parcel ids compare equal)."""
    main = tables["assessor_main"]
    dups = duplicate_keys(tables).select(STATE, "import_parcel_id")
    return equi_join(main, dups, [STATE, "import_parcel_id"], "left_semi", null_safe=True)


def table_shape(tables: Tables, names: Sequence[str]) -> DataFrame:
    """Row and stored column counts of each named table."""
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows", F.lit(len(tables[n].columns)).alias("n_columns")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality_of(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(STATE, *keys).agg(F.count(F.lit(1)).alias("n"), F.first(null_key).alias("nk"))
    by_key = per_key.groupBy(STATE).agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("nk"), F.col("n")).otherwise(0)).alias("n_null_key"),
        F.count(F.lit(1)).alias("n_distinct_keys"),
    )
    content = [c for c in df.columns if c != FILE_ORDER]
    distinct_rows = df.select(*content).distinct().groupBy(STATE).agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    out = by_key.join(distinct_rows, STATE, "inner")
    return out.select(
        F.lit(name).alias("table_name"), STATE, "n_rows", F.col("n_null_key").cast("long").alias("n_null_key"),
        "n_distinct_keys", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_copies"),
    )


def data_quality_report(tables: Tables) -> DataFrame:
    """Per table and state: rows, rows with a missing key, distinct keys, re-delivered copies."""
    parts = [_quality_of(tables[n], n, keys) for n, keys in RECORD_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def version_churn_by_load(tables: Tables) -> DataFrame:
    """Per table and delivery: rows, rows still current, rows superseded."""
    parts = []
    for name, keys in VERSION_KEYS.items():
        df = tables[name]
        rows = df.groupBy(VERSION).agg(F.count(F.lit(1)).alias("n_rows"))
        current = latest(df, keys).groupBy(VERSION).agg(F.count(F.lit(1)).alias("n_current"))
        joined = equi_join(rows, current, [VERSION], "left", null_safe=True)
        parts.append(
            joined.select(
                F.lit(name).alias("table_name"), VERSION, "n_rows",
                F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
            ).withColumn("n_superseded", F.col("n_rows") - F.col("n_current"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_delta_summary(tables: Tables) -> DataFrame:
    """Per table and delivery: rows adding a new record and rows updating a delivered one.

    Rows are first counted per (key, load), which bounds a hot key by its
    number of deliveries; the first load per key is then a small window.
    """
    from pyspark.sql import Window

    parts = []
    for name, keys in VERSION_KEYS.items():
        full = [STATE, *keys]
        per_load = tables[name].where(F.col(VERSION).isNotNull()).groupBy(*full, VERSION).agg(
            F.count(F.lit(1)).alias("n")
        )
        first = F.min(VERSION).over(Window.partitionBy(*full))
        tagged = per_load.withColumn("first_load", first)
        out = tagged.groupBy(VERSION).agg(
            F.sum(F.when(F.col(VERSION) == F.col("first_load"), F.col("n")).otherwise(0)).cast("long").alias("n_new"),
            F.sum(F.when(F.col(VERSION) > F.col("first_load"), F.col("n")).otherwise(0)).cast("long").alias("n_updates"),
        )
        parts.append(out.select(F.lit(name).alias("table_name"), VERSION, "n_new", "n_updates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_transactions(tables: Tables, attributes: DataFrame | None = None) -> DataFrame:
    """Clean transactions with no residential building on a current parcel record."""
    attributes = h.property_attributes(tables) if attributes is None else attributes
    parcels = attributes.select(STATE, "import_parcel_id").distinct()
    clean = h.clean_transactions(tables)
    return clean.join(parcels, [STATE, "import_parcel_id"], "left_anti").select(*clean.columns)


def parcels_without_sales(tables: Tables, attributes: DataFrame | None = None) -> DataFrame:
    """Current parcels with residential buildings but no clean transaction."""
    attributes = h.property_attributes(tables) if attributes is None else attributes
    per_parcel = attributes.where(F.col("import_parcel_id").isNotNull()).groupBy(
        STATE, "import_parcel_id"
    ).agg(F.count(F.lit(1)).alias("n_buildings"))
    sold = h.clean_transactions(tables).select(STATE, "import_parcel_id")
    return per_parcel.join(sold, [STATE, "import_parcel_id"], "left_anti")


def hedonics_null_profile(hedonics: DataFrame) -> DataFrame:
    """Rows and missing values of every hedonics column, per state (one aggregate pass)."""
    columns = [c for c in hedonics.columns if c != STATE]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)
    ]
    wide = hedonics.groupBy(STATE).agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    long = wide.selectExpr(STATE, "n_rows", f"stack({len(columns)}, {pairs}) as (column_name, n_null)")
    return long.select(STATE, "column_name", "n_rows", "n_null")


def area_code_coverage(tables: Tables, kinds: Sequence[str] = AREA_KINDS) -> DataFrame:
    """Per state and area code: rows, distinct buildings, and whether the code counts."""
    areas = tables["assessor_area"]
    code = "building_area_stnd_code"
    per_building = areas.groupBy(STATE, code, "row_id", "building_or_improvement_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_building.groupBy(STATE, code).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_buildings"))
    return out.withColumn("listed", F.coalesce(F.col(code).isin(list(kinds)), F.lit(False)))


def building_number_frequency(tables: Tables, kinds: Sequence[str] = AREA_KINDS) -> DataFrame:
    """Listed floor-area rows per state and building number (null numbers left out)."""
    areas = keep_codes(tables["assessor_area"], "building_area_stnd_code", kinds)
    areas = areas.where(F.col("building_or_improvement_number").isNotNull())
    return areas.groupBy(STATE, "building_or_improvement_number").agg(F.count(F.lit(1)).alias("n_rows"))


def _first_two(df: DataFrame, keys: Sequence[str], carried: Sequence[str]) -> DataFrame:
    """Per key: row count and the carried columns of the current and previous versions."""
    ranked = previous_version(df, keys)
    cur = F.struct(*[F.col(c) for c in carried])
    pair = ranked.groupBy(STATE, *keys).agg(
        F.any_value(F.when(F.col("version_rank") == 1, cur), True).alias("cur"),
        F.any_value(F.when(F.col("version_rank") == 2, cur), True).alias("prev"),
    ).where(F.col("prev").isNotNull())
    return pair


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def parcel_version_changes(tables: Tables) -> DataFrame:
    """For parcels with several versions: did the address or the tax change since the previous one?"""
    main = tables["assessor_main"].where(F.col("import_parcel_id").isNotNull())
    counts = main.groupBy(STATE, "import_parcel_id").agg(F.count(F.lit(1)).alias("n_versions"))
    pair = _first_two(main, ["import_parcel_id"], ["property_full_street_address", "tax_amount"])
    out = pair.join(counts, [STATE, "import_parcel_id"], "inner")
    return out.select(
        STATE, "import_parcel_id", "n_versions",
        _differs(F.col("cur.property_full_street_address"), F.col("prev.property_full_street_address")).alias(
            "address_changed"
        ),
        _differs(F.col("cur.tax_amount"), F.col("prev.tax_amount")).alias("tax_changed"),
    )


def link_parcel_reassignments(tables: Tables) -> DataFrame:
    """Links whose current version names another parcel than the version before it."""
    keys = ["trans_id", "property_sequence_number"]
    pair = _first_two(tables["transfer_property"], keys, ["import_parcel_id"])
    out = pair.where(_differs(F.col("cur.import_parcel_id"), F.col("prev.import_parcel_id")))
    return out.select(
        STATE, *keys,
        F.col("prev.import_parcel_id").alias("previous_parcel_id"),
        F.col("cur.import_parcel_id").alias("current_parcel_id"),
    )


def delivered_states(tables: Tables, raw_lines: DataFrame | None = None) -> DataFrame:
    """Distinct ``state_fips`` found in the typed tables and the delivered file paths."""
    parts = [tables[n].select(STATE).distinct() for n in RECORD_KEYS]
    if raw_lines is not None:
        parts.append(raw_lines.select(F.substring_index("path", "/", 1).alias(STATE)).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def missing_states(state_codes: DataFrame, delivered: DataFrame) -> DataFrame:
    """Standard states and territories with no delivered data at all."""
    return state_codes.join(delivered, STATE, "left_anti").select("state_abbr", STATE)


def hedonics_state_summary(
    tables: Tables, state_codes: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Per state with hedonics rows: abbreviation, rows, transactions, parcels, buildings.

    Computed without the per-building fan-out: transactions are counted per
    parcel, buildings per parcel, and the row count is their product summed.
    """
    attributes = h.property_attributes(tables) if attributes is None else attributes
    attributes = attributes.where(F.col("import_parcel_id").isNotNull())
    buildings = attributes.groupBy(STATE, "import_parcel_id").agg(F.count(F.lit(1)).alias("nb"))
    clean = h.clean_transactions(tables).join(buildings, [STATE, "import_parcel_id"], "inner")
    per_trans = clean.groupBy(STATE, "trans_id").agg(F.sum("nb").alias("rows"))
    trans = per_trans.groupBy(STATE).agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_transactions")
    )
    sold = clean.select(STATE, "import_parcel_id").distinct()
    parcels = sold.groupBy(STATE).agg(F.count(F.lit(1)).alias("n_parcels"))
    sold_buildings = attributes.join(sold, [STATE, "import_parcel_id"], "left_semi")
    distinct_b = sold_buildings.select(STATE, "row_id", "building_or_improvement_number").distinct()
    bcount = distinct_b.groupBy(STATE).agg(F.count(F.lit(1)).alias("n_buildings"))
    out = trans.join(parcels, STATE).join(bcount, STATE)
    codes = state_codes.select(STATE, "state_abbr")
    out = out.join(codes, STATE, "left")
    return out.select(STATE, "state_abbr", F.col("n_rows").cast("long").alias("n_rows"),
                      "n_transactions", "n_parcels", "n_buildings")


def state_abbreviations(tables: Tables, state_codes: DataFrame) -> DataFrame:
    """Distinct states of the source tables with their abbreviation from the state list."""
    present = None
    for df in tables.values():
        states = df.select(STATE).distinct()
        present = states if present is None else present.unionByName(states)
    present = present.distinct()
    return present.join(state_codes, STATE, "left").select(STATE, "state_abbr")
