"""Registered queries: each reads the stored tables under a folder and returns a DataFrame.

Every function has the signature ``(spark, folder) -> DataFrame`` and reads
whole tables; the folder holds ``<table>.parquet`` datasets. Queries that must
write (staged attributes, ingested tables, snapshots, stream checkpoints) write
under the session's shared checkpoint folder, in a fresh sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.functions.codes import (
    BUILDING_COLUMNS,
    LINK_COLUMNS,
    PARCEL_COLUMNS,
    SOURCE_TABLES,
    STATE,
    TRANSACTION_COLUMNS,
)
from parcelflow.operators.filters import project
from parcelflow.plans import hedonics as h
from parcelflow.plans import comparables, hot_spots, ingest, market, models, networks, quality, releases
from parcelflow.plans import rules, valuation, versions_in_time
from parcelflow.sources import delimited as d
from parcelflow.sources.staging import fresh_path, result_path, stage, stage_shared
from parcelflow.sources.staging import write_by_state as save_by_state
from parcelflow.sources.tables import load_tables, read_table, table_path
from parcelflow.streaming import current as live
from parcelflow.streaming import hedonics as live_hedonics

ASSESSOR = ("assessor_main", "assessor_building", "assessor_area")
TRANSFER = ("transfer_property", "transfer_main")
ALL = ASSESSOR + TRANSFER


def _tables(spark: SparkSession, folder: str, names=ALL):
    return load_tables(spark, folder, names)


# ------------------------------------------------------------------ hedonics job


def hedonics(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean transaction beside each residential building of its parcel."""
    return h.hedonics(_tables(spark, folder))


def hedonics_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The hedonics dataset with null parcel ids and building numbers matching each other."""
    return h.hedonics(_tables(spark, folder), null_safe=True)


def property_attributes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Residential buildings of current parcel records with floor area, stored by state for reuse.

    They are written to ``path`` or else to a new results folder; ``read_by_state`` reads them in a later application.
    """
    attributes = h.property_attributes(_tables(spark, folder, ASSESSOR))
    return stage(attributes, path or result_path(spark, "property_attributes"))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return h.clean_transactions(_tables(spark, folder, TRANSFER))


def latest_parcel(spark: SparkSession, folder: str) -> DataFrame:
    return h.latest_parcel(_tables(spark, folder, ("assessor_main",)))


def latest_link(spark: SparkSession, folder: str) -> DataFrame:
    return h.latest_link(_tables(spark, folder, ("transfer_property",)))


def latest_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return h.latest_transaction(_tables(spark, folder, ("transfer_main",)))


def residential_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return h.residential_buildings(_tables(spark, folder, ("assessor_building",)))


def max_building_area(spark: SparkSession, folder: str) -> DataFrame:
    return h.max_building_area(_tables(spark, folder, ("assessor_area",)))


def single_parcel_links(spark: SparkSession, folder: str) -> DataFrame:
    return h.single_parcel_links(_tables(spark, folder, ("transfer_property",)))


def multi_parcel_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    return h.multi_parcel_transaction_ids(_tables(spark, folder, ("transfer_property",)))


def parcel_building_versions(spark: SparkSession, folder: str) -> DataFrame:
    return h.parcel_building_versions(_tables(spark, folder, ("assessor_main", "assessor_building")))


def hedonics_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    return h.hedonics_by_transaction(_tables(spark, folder))


def sort_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    return h.sort_by_keys(h.property_attributes(_tables(spark, folder, ASSESSOR)))


def typed_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    return h.typed_transaction_dates(_tables(spark, folder, ("transfer_main",)))


def time_consistent_hedonics(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean transaction beside the parcel record of its time, written in full; the main columns are returned."""
    pairs = versions_in_time.time_consistent_hedonics(_tables(spark, folder, (*ALL, "assessor_loads")))
    return stage_shared(pairs, "time_consistent_hedonics").select(*versions_in_time.REPORTED)


def county_specific_floor_area(spark: SparkSession, folder: str) -> DataFrame:
    """Floor area of every building under its county's rules."""
    return versions_in_time.county_specific_floor_area(_tables(spark, folder, (*ASSESSOR, "county_area_rules")))


# ------------------------------------------------------------ job building blocks


def project_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """The assessor columns the job carries: ids, address, location, lot and tax."""
    return project(read_table(spark, folder, "assessor_main"), [STATE, *PARCEL_COLUMNS])


def project_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """The building columns the job carries: ids, age, rooms, utilities and land use."""
    return project(read_table(spark, folder, "assessor_building"), [STATE, *BUILDING_COLUMNS])


def project_links(spark: SparkSession, folder: str) -> DataFrame:
    """The columns that tie a transaction to a parcel."""
    return project(read_table(spark, folder, "transfer_property"), [STATE, *LINK_COLUMNS])


def project_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction columns the job carries: ids, dates, amounts, classes and flags."""
    return project(read_table(spark, folder, "transfer_main"), [STATE, *TRANSACTION_COLUMNS])


def filter_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    return h.counted_areas(_tables(spark, folder, ("assessor_area",)))


def filter_data_class(spark: SparkSession, folder: str) -> DataFrame:
    return h.kept_transactions(_tables(spark, folder, ("transfer_main",)))


def filter_extra_parcels(spark: SparkSession, folder: str) -> DataFrame:
    return h.extra_parcel_links(_tables(spark, folder, ("transfer_property",)))


def join_parcel_buildings(spark: SparkSession, folder: str) -> DataFrame:
    return h.parcel_buildings(_tables(spark, folder, ("assessor_main", "assessor_building")))


def lookup_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every state present in the source tables with its abbreviation (null when not standard)."""
    return quality.state_abbreviations(_tables(spark, folder), read_table(spark, folder, "state_codes"))


def write_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hedonics dataset partitioned by state under the shared folder and read it back."""
    path = fresh_path(spark, "hedonics_by_state")
    tables = _tables(spark, folder)
    result = h.hedonics(tables)
    # The processed states: at most the standard list, so collecting them is bounded.
    processed = [r[0] for r in quality.delivered_states(tables).collect()]
    save_by_state(result, path, processed)
    return spark.read.schema(result.schema).parquet(path).select(*result.columns)


def scan_repartitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered building lines bound to their layout, spread evenly over as many partitions as Spark chooses."""
    raw, layout = _raw(spark, folder)
    return d.scan_with_layout(raw, layout, "assessor", "building").repartition(STATE, "line_no")


# --------------------------------------------------------------- market studies


def county_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return market.county_price_stats(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def price_per_sqft_by_zip_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_per_sqft_by_zip_year(_tables(spark, folder))


def monthly_sales_volume(spark: SparkSession, folder: str) -> DataFrame:
    return market.monthly_sales_volume(_tables(spark, folder, TRANSFER))


def repeat_sales_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return market.repeat_sales_pairs(_tables(spark, folder, TRANSFER))


def latest_sale_per_parcel(spark: SparkSession, folder: str) -> DataFrame:
    return market.latest_sale_per_parcel(_tables(spark, folder, TRANSFER))


def parcel_sale_counts(spark: SparkSession, folder: str) -> DataFrame:
    return market.parcel_sale_counts(_tables(spark, folder, TRANSFER))


def recording_lag_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return market.recording_lag_by_state(_tables(spark, folder, ("transfer_main",)))


def loan_to_price_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.loan_to_price_by_year(_tables(spark, folder, TRANSFER))


def tax_amount_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return market.tax_amount_by_county(_tables(spark, folder, ("assessor_main",)))


def effective_tax_rate_study(spark: SparkSession, folder: str) -> DataFrame:
    return market.effective_tax_rate_study(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def top_counties_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return market.top_counties_by_sales(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def foreclosure_share_by_county_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.foreclosure_share_by_county_year(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def intra_family_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return market.intra_family_share_by_state(_tables(spark, folder, TRANSFER))


def new_construction_sales(spark: SparkSession, folder: str) -> DataFrame:
    return market.new_construction_sales(_tables(spark, folder))


def sales_by_building_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return market.sales_by_building_age_band(_tables(spark, folder))


def land_use_mix_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return market.land_use_mix_by_county(_tables(spark, folder, ("assessor_main", "assessor_building")))


def sales_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return market.sales_grid_density(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def parcels_by_census_tract(spark: SparkSession, folder: str) -> DataFrame:
    return market.parcels_by_census_tract(_tables(spark, folder, ASSESSOR))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_outliers(_tables(spark, folder, TRANSFER))


def approx_distinct_parcels_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_distinct_parcels_by_state(_tables(spark, folder, ("transfer_property",)))


def approx_price_quantiles_by_county(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_price_quantiles_by_county(_tables(spark, folder, ("assessor_main",) + TRANSFER))


# ------------------------------------------------------------ models and graphs


def hedonic_price_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.hedonic_price_regression(_tables(spark, folder))


def hedonic_model_holdout_error(spark: SparkSession, folder: str) -> DataFrame:
    return models.hedonic_model_holdout_error(_tables(spark, folder))


def hedonic_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return models.hedonic_price_index(_tables(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    return models.repeat_sales_index(_tables(spark, folder, TRANSFER))


def multi_parcel_groups(spark: SparkSession, folder: str) -> DataFrame:
    return networks.multi_parcel_groups(_tables(spark, folder, ("transfer_property",)))


def comparable_sales_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every home sale beside an estimate from the nearest sales of the year before."""
    return comparables.comparable_sales_valuation(_tables(spark, folder))


def sales_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas where home sales cluster, whatever their shape."""
    return hot_spots.sales_hot_spots(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def column_rules(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Which parcel columns determine others; the records that break a rule are written to ``path`` or a results folder."""
    found, exceptions = rules.parcel_column_rules(_tables(spark, folder, ("assessor_main",)))
    stage(exceptions, path or result_path(spark, "column_rule_exceptions"), None)
    return found


def home_value_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The present market value of every home with one building, from a price model that bad prices hardly move."""
    return valuation.home_value_estimates(_tables(spark, folder))


# ------------------------------------------------------------- quality reports


def hedonics_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the deliveries after number 1500 change in the hedonics dataset."""
    return releases.hedonics_release_changes(_tables(spark, folder), 1500)


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_uniqueness(_tables(spark, folder, ("assessor_main",)))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_keys(_tables(spark, folder, ("assessor_main",)))


def duplicate_parcel_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_parcel_versions(_tables(spark, folder, ("assessor_main",)))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    names = SOURCE_TABLES + ("raw_lines", "file_layout", "state_codes")
    return quality.table_shape(_tables(spark, folder, names), names)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(_tables(spark, folder))


def version_churn_by_load(spark: SparkSession, folder: str) -> DataFrame:
    return quality.version_churn_by_load(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def load_delta_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_delta_summary(_tables(spark, folder, ("assessor_main",) + TRANSFER))


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_transactions(_tables(spark, folder))


def parcels_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parcels_without_sales(_tables(spark, folder))


def hedonics_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hedonics_null_profile(h.hedonics(_tables(spark, folder)))


def area_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.area_code_coverage(_tables(spark, folder, ("assessor_area",)))


def building_number_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.building_number_frequency(_tables(spark, folder, ("assessor_area",)))


def parcel_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parcel_version_changes(_tables(spark, folder, ("assessor_main",)))


def link_parcel_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.link_parcel_reassignments(_tables(spark, folder, ("transfer_property",)))


def missing_states(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    delivered = quality.delivered_states(tables, read_table(spark, folder, "raw_lines"))
    return quality.missing_states(read_table(spark, folder, "state_codes"), delivered)


def hedonics_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hedonics_state_summary(_tables(spark, folder), read_table(spark, folder, "state_codes"))


# ------------------------------------------------------------ delivered files


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "raw_lines"), read_table(spark, folder, "file_layout")


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    return d.scan_delimited(read_table(spark, folder, "raw_lines"))


def scan_with_layout(spark: SparkSession, folder: str) -> DataFrame:
    raw, layout = _raw(spark, folder)
    return d.scan_with_layout(raw, layout, "assessor", "building")


def scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    raw, layout = _raw(spark, folder)
    return d.scan_inferred(raw, layout)


def read_with_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered transaction files, typed by their values."""
    raw, layout = _raw(spark, folder)
    return d.read_with_inferred_types(raw, layout, "transaction", "main")


def scan_states(spark: SparkSession, folder: str) -> DataFrame:
    raw, layout = _raw(spark, folder)
    return d.scan_states(raw, layout, read_table(spark, folder, "state_codes"))


def raw_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    raw, layout = _raw(spark, folder)
    return ingest.quarantine_raw_lines(raw, layout, fresh_path(spark, "quarantine"))


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return d.limit_rows(read_table(spark, folder, "raw_lines"), 100)


def ingest_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    raw, layout = _raw(spark, folder)
    return ingest.ingest_raw_files(raw, layout, fresh_path(spark, "ingest"))["transfer_main"]


def hedonics_from_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The hedonics dataset of the states delivered only as text files.

    The delivered lines are parsed and typed once (malformed lines go to the
    quarantine), and the typed tables feed the same hedonics job.
    """
    raw, layout = _raw(spark, folder)
    typed = ingest.ingest_raw_files(raw, layout, fresh_path(spark, "ingest"))
    return h.hedonics({name: typed[name] for name in SOURCE_TABLES})


def current_parcel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    main = read_table(spark, folder, "assessor_main")
    return ingest.current_parcel_upsert(main, 1500, fresh_path(spark, "current_parcels"))


# ------------------------------------------------------------------ streaming


def latest_transaction_streaming(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/transfer_main.parquet"
    return live.run_latest_transactions(spark, source, fresh_path(spark, "latest_transaction_stream"))


def streaming_sales_counts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    source = f"{folder.rstrip('/')}/transfer_main.parquet"
    return live.run_deed_counts(spark, source, fresh_path(spark, "deed_counts_stream"))


def streaming_hedonics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction with the size of its home, kept current while all five tables stream in."""
    sources = {name: table_path(folder, name) for name in SOURCE_TABLES}
    return live_hedonics.run_hedonics(spark, sources, fresh_path(spark, "streaming_hedonics"))
