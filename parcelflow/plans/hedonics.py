"""The hedonics job: every clean transaction beside the attributes of its home.

Assessor side (one row per residential building of a parcel's current record)::

    assessor_main -> current version per parcel --+
    assessor_building -> residential only --------+-> attributes
    assessor_area -> counted kinds -> max per building --+ (left)

Transaction side (one row per current single-parcel link of a kept class)::

    transfer_property -> current per link -> drop multi-parcel --+
    transfer_main -> current per transaction -> kept classes -----+-> clean

``hedonics`` joins the two on state and parcel. Every join, group and window
key includes ``state_fips``, since ids only mean something inside one state;
no step shuffles on the state alone (at most 57 uneven groups). A null key
never matches in a join.

All functions take a ``tables`` mapping of DataFrames (see
``parcelflow.sources.tables.load_tables``) and build one lazy plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.codes import (
    AREA_KINDS,
    BUILDING_COLUMNS,
    DATA_CLASSES,
    LINK_COLUMNS,
    PARCEL_COLUMNS,
    RESIDENTIAL_USES,
    STATE,
    TRANSACTION_COLUMNS,
    VERSION,
)
from parcelflow.operators.filters import keep_codes
from parcelflow.operators.joins import equi_join
from parcelflow.operators.versions import latest

Tables = Mapping[str, DataFrame]

PARCEL_KEY = [STATE, "import_parcel_id"]
BUILDING_KEY = [STATE, "row_id", "building_or_improvement_number"]
LINK_KEY = [STATE, "trans_id", "property_sequence_number"]
TRANSACTION_KEY = [STATE, "trans_id"]


# ---------------------------------------------------------------- assessor side


def latest_parcel(tables: Tables) -> DataFrame:
    """The current assessor record of every parcel, all columns as stored."""
    return latest(tables["assessor_main"], ["import_parcel_id"])


def residential_buildings(tables: Tables, uses: Iterable[str] = RESIDENTIAL_USES) -> DataFrame:
    """Building rows whose land-use code is one of ``uses`` exactly."""
    return keep_codes(tables["assessor_building"], "property_land_use_stnd_code", uses)


def max_building_area(tables: Tables, kinds: Iterable[str] = AREA_KINDS) -> DataFrame:
    """Floor area of each building: the largest non-null area of a counted kind.

    A partial aggregate runs before the shuffle, so repeated rows and hot
    buildings cost one row per map task.
    """
    areas = counted_areas(tables, kinds)
    return areas.groupBy(*BUILDING_KEY).agg(F.max("building_area_sq_ft").alias("sqfeet"))


def _parcel_projection(parcels: DataFrame) -> DataFrame:
    return parcels.select(STATE, *PARCEL_COLUMNS)


def property_attributes(
    tables: Tables,
    uses: Iterable[str] = RESIDENTIAL_USES,
    kinds: Iterable[str] = AREA_KINDS,
    null_safe: bool = False,
) -> DataFrame:
    """One row per residential building on each parcel's current record, with ``sqfeet``.

    The version choice comes first and the building join second, so a
    superseded record never brings its buildings back.
    """
    return property_attributes_of(tables, _parcel_projection(latest_parcel(tables)), uses, kinds, null_safe)


def property_attributes_of(
    tables: Tables,
    parcels: DataFrame,
    uses: Iterable[str] = RESIDENTIAL_USES,
    kinds: Iterable[str] = AREA_KINDS,
    null_safe: bool = False,
) -> DataFrame:
    """Attribute rows of the given assessor records (state plus ``PARCEL_COLUMNS``).

    With ``null_safe`` a building with no number takes the area of the
    numberless area rows of its record.
    """
    buildings = residential_buildings(tables, uses).select(STATE, *BUILDING_COLUMNS)
    area = max_building_area(tables, kinds)
    attrs = parcels.join(buildings, [STATE, "row_id"], "inner")
    attrs = equi_join(attrs, area, BUILDING_KEY, "left", null_safe)
    building_rest = [c for c in BUILDING_COLUMNS if c not in ("row_id", "building_or_improvement_number")]
    return attrs.select(
        STATE,
        "row_id",
        "building_or_improvement_number",
        *[c for c in PARCEL_COLUMNS if c != "row_id"],
        *building_rest,
        "sqfeet",
    )


def parcel_buildings(tables: Tables, uses: Iterable[str] = RESIDENTIAL_USES) -> DataFrame:
    """Residential buildings of each parcel's current record, before floor areas are added."""
    parcels = _parcel_projection(latest_parcel(tables))
    buildings = residential_buildings(tables, uses).select(STATE, *BUILDING_COLUMNS)
    return parcels.join(buildings, [STATE, "row_id"], "inner")


def counted_areas(tables: Tables, kinds: Iterable[str] = AREA_KINDS) -> DataFrame:
    """Reported floor-area rows of the kinds that count toward a building's area."""
    return keep_codes(tables["assessor_area"], "building_area_stnd_code", kinds)


def parcel_building_versions(tables: Tables, uses: Iterable[str] = RESIDENTIAL_USES) -> DataFrame:
    """Every assessor record version joined to its residential buildings.

    No version choice and no areas: the review view of how buildings attach to
    each delivered record.
    """
    main = tables["assessor_main"].select(STATE, *PARCEL_COLUMNS)
    buildings = residential_buildings(tables, uses).select(STATE, *BUILDING_COLUMNS)
    joined = main.join(buildings, [STATE, "row_id"], "inner")
    return joined.select(
        STATE,
        "row_id",
        *[c for c in PARCEL_COLUMNS if c != "row_id"],
        *[c for c in BUILDING_COLUMNS if c != "row_id"],
    )


# ------------------------------------------------------------- transaction side


def latest_link(tables: Tables) -> DataFrame:
    """The current version of each parcel's place in each transaction."""
    return latest(tables["transfer_property"], ["trans_id", "property_sequence_number"])


def multi_parcel_transaction_ids(tables: Tables, links: DataFrame | None = None) -> DataFrame:
    """Distinct (state, transaction) whose current links include a number above 1."""
    links = latest_link(tables) if links is None else links
    return links.where(F.col("property_sequence_number") > 1).select(*TRANSACTION_KEY).distinct()


def single_parcel_links(tables: Tables) -> DataFrame:
    """Current links of transactions that involve one parcel only.

    A transaction whose greatest current number is above 1 covers several
    parcels. Links without a transaction id belong to none and stay.
    """
    greatest = F.max("property_sequence_number").over(Window.partitionBy(*TRANSACTION_KEY))
    links = latest_link(tables).select(STATE, *LINK_COLUMNS).withColumn("_greatest", greatest)
    several = (F.col("_greatest") > 1) & F.col(STATE).isNotNull() & F.col("trans_id").isNotNull()
    kept = links.where(~F.coalesce(several, F.lit(False)))
    return kept.select(STATE, "trans_id", "property_sequence_number", "import_parcel_id")


def latest_transaction(tables: Tables) -> DataFrame:
    """The current version of every recorded transaction, all columns, no class filter."""
    return latest(tables["transfer_main"], ["trans_id"])


def extra_parcel_links(tables: Tables) -> DataFrame:
    """Current links numbered above 1: the marks of transactions covering several parcels."""
    return latest_link(tables).where(F.col("property_sequence_number") > 1)


def kept_transactions(tables: Tables, classes: Iterable[str] = DATA_CLASSES) -> DataFrame:
    """Current transaction records of the kept data classes (class checked after the version choice)."""
    return keep_codes(latest_transaction(tables), "data_class_stnd_code", classes)


def clean_transactions(tables: Tables, classes: Iterable[str] = DATA_CLASSES) -> DataFrame:
    """Current single-parcel transactions of the kept data classes, with their parcel.

    The class filter runs after the version choice, so a newer record of another
    class removes the transaction rather than reviving an older one.
    """
    links = single_parcel_links(tables)
    records = kept_transactions(tables, classes).select(STATE, *TRANSACTION_COLUMNS).drop(VERSION)
    joined = links.join(records, TRANSACTION_KEY, "inner")
    rest = [c for c in TRANSACTION_COLUMNS if c not in ("trans_id", VERSION)]
    return joined.select(STATE, "trans_id", "property_sequence_number", "import_parcel_id", *rest)


# ----------------------------------------------------------------------- result

TRANSACTION_OUTPUT = [
    "trans_id", "property_sequence_number",
    *[c for c in TRANSACTION_COLUMNS if c not in ("trans_id", VERSION)],
]
ATTRIBUTE_OUTPUT = [
    "row_id", "building_or_improvement_number",
    *[c for c in PARCEL_COLUMNS if c not in ("row_id", "import_parcel_id")],
    *[c for c in BUILDING_COLUMNS if c not in ("row_id", "building_or_improvement_number")],
    "sqfeet",
]
HEDONICS_COLUMNS = [STATE, "import_parcel_id", *TRANSACTION_OUTPUT, *ATTRIBUTE_OUTPUT]


def hedonics_from(transactions: DataFrame, attributes: DataFrame, null_safe: bool = False) -> DataFrame:
    """Pair each clean transaction with every residential building of its parcel.

    The join matches on state and parcel only, so a price repeats per building
    and an old sale gets the parcel's current attributes. A parcel with many
    buildings and many sales is a hot key; adaptive execution splits such a
    skewed partition of the sort-merge join across tasks.
    """
    joined = equi_join(transactions, attributes, PARCEL_KEY, "inner", null_safe)
    return joined.select(*HEDONICS_COLUMNS)


def hedonics(tables: Tables, attributes: DataFrame | None = None, null_safe: bool = False) -> DataFrame:
    """The full hedonics dataset for all states, as one lazy plan.

    ``attributes`` may be a staged copy of ``property_attributes``. With
    ``null_safe`` null keys match each other: transactions with no parcel id
    pair with the buildings of the current record among parcels with no id,
    and a building with no number takes the area of numberless area rows.
    """
    attributes = property_attributes(tables, null_safe=null_safe) if attributes is None else attributes
    return hedonics_from(clean_transactions(tables), attributes, null_safe)


# ------------------------------------------------------- per-transaction view


def parcel_building_summary(attributes: DataFrame) -> DataFrame:
    """One row per (state, parcel) of the attributes: building count and totals.

    Parcel-level columns (ZIP, county, coordinates) come from the parcel's one
    current record, so they are equal on all its rows. ``total_bedrooms`` and
    ``full_bath`` are only meaningful where ``n_buildings`` is 1.
    """
    return attributes.where(F.col("import_parcel_id").isNotNull()).groupBy(*PARCEL_KEY).agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.sum("sqfeet").alias("total_sqfeet"),
        F.min(F.when(F.col("year_built") > 0, F.col("year_built"))).alias("min_year_built"),
        F.any_value("property_zip").alias("property_zip"),
        F.any_value("fips").alias("fips"),
        F.any_value("property_address_latitude").alias("property_address_latitude"),
        F.any_value("property_address_longitude").alias("property_address_longitude"),
        F.any_value("total_bedrooms").alias("total_bedrooms"),
        F.any_value("full_bath").alias("full_bath"),
    )


BY_TRANSACTION_COLUMNS = [
    STATE, "trans_id", "property_sequence_number", "import_parcel_id", "recording_date",
    "sales_price_amount", "data_class_stnd_code", "n_buildings", "total_sqfeet", "min_year_built",
]


def hedonics_by_transaction(
    tables: Tables, attributes: DataFrame | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per hedonics transaction link with its building count and total floor area.

    Equal to grouping ``hedonics`` by (state, transaction, sequence number),
    but computed without the per-building fan-out: the attributes are first
    reduced to one row per parcel, then joined once per transaction. A parcel
    with thousands of buildings and thousands of sales therefore adds one row
    per sale, not their product.
    """
    attributes = property_attributes(tables) if attributes is None else attributes
    summary = parcel_building_summary(attributes)
    joined = clean_transactions(tables).join(summary, PARCEL_KEY, "inner")
    return joined.select(*BY_TRANSACTION_COLUMNS, *extra)


# ------------------------------------------------------------ delivery helpers

SORT_KEYS = [STATE, "import_parcel_id", "row_id", "building_or_improvement_number"]


def sort_by_keys(df: DataFrame, keys: Iterable[str] = SORT_KEYS, nulls_first: bool = True) -> DataFrame:
    """Rows ordered ascending by ``keys``, missing keys first (or last).

    A global sort: Spark samples the keys to pick range boundaries, then each
    task sorts its own range, so no task holds more than its share of rows.
    """
    order = [F.col(k).asc_nulls_first() if nulls_first else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def typed_transaction_dates(tables: Tables) -> DataFrame:
    """Current transaction records with the four date columns as dates (invalid text -> null)."""
    from parcelflow.functions.codes import DATE_COLUMNS
    from parcelflow.functions.columns import parse_date

    records = latest_transaction(tables)
    return records.select(*[parse_date(c).alias(c) if c in DATE_COLUMNS else F.col(c) for c in records.columns])
