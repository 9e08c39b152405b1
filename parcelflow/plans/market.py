"""Market studies over the clean transactions and the hedonics dataset.

A *deed sale* is a clean transaction of class ``D`` with a positive price and a
valid recording date. A transaction may keep two links (numbers 1 and null),
so every study that counts sales removes duplicates of (state, transaction)
within its own groups first: a sale counts once per group it falls in.

Counts and sums run as partial-then-final aggregates, so a hot county or
parcel costs one partial row per map task. Exact medians and percentiles use
``exact_quantiles``, which ranks a group's distinct values across many tasks
instead of gathering them in one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.codes import DEED, FORECLOSURE, RESIDENTIAL_USES, STATE
from parcelflow.functions.columns import month_of, parse_date, prefix, ratio
from parcelflow.operators.joins import equi_join
from parcelflow.operators.quantiles import exact_quantiles
from parcelflow.operators.sequences import consecutive_pairs
from parcelflow.plans import hedonics as h
from parcelflow.sources.staging import stage_shared

Tables = Mapping[str, DataFrame]

PRICE = "sales_price_amount"


def deed_sales(clean: DataFrame) -> DataFrame:
    """Clean transaction rows that are deed sales, with ``sale_date`` and ``year``."""
    out = clean.where((F.col("data_class_stnd_code") == DEED) & (F.col(PRICE) > 0))
    out = out.withColumn("sale_date", parse_date("recording_date")).where(F.col("sale_date").isNotNull())
    return out.withColumn("year", F.year("sale_date"))


def parcel_places(tables: Tables) -> DataFrame:
    """County, coordinates and census block of each parcel's current record."""
    return (
        h.latest_parcel(tables)
        .where(F.col("import_parcel_id").isNotNull())
        .select(
            STATE, "import_parcel_id", "fips",
            "property_address_latitude", "property_address_longitude",
        )
    )


def deed_sales_with_county(tables: Tables) -> DataFrame:
    """Deed sales with the county and coordinates of their parcel's current record."""
    sales = deed_sales(h.clean_transactions(tables))
    return sales.join(parcel_places(tables), [STATE, "import_parcel_id"], "inner")


def county_price_stats(tables: Tables) -> DataFrame:
    """Number, mean and exact median of deed sale prices per county and year."""
    sales = deed_sales_with_county(tables).select(STATE, "trans_id", "fips", "year", PRICE).distinct()
    stats = exact_quantiles(sales, ["fips", "year"], PRICE, {"median_price": 0.5})
    return stats.select(
        "fips", "year", F.col("n").alias("n_sales"),
        (F.col("total").cast("double") / F.col("n")).alias("mean_price"), "median_price",
    )


def price_per_sqft_by_zip_year(tables: Tables) -> DataFrame:
    """Median price per square foot of floor area per state, ZIP code and year."""
    rows = h.hedonics_by_transaction(tables, extra=("property_zip",))
    rows = rows.where(
        (F.col("data_class_stnd_code") == DEED) & (F.col(PRICE) > 0) & (F.col("total_sqfeet") > 0)
    )
    rows = rows.withColumn("year", F.year(parse_date("recording_date"))).where(F.col("year").isNotNull())
    rows = rows.withColumn("zip5", prefix("property_zip", 5)).where(F.col("zip5").isNotNull())
    per_sqft = F.col(PRICE).cast("double") / F.col("total_sqfeet")
    stats = exact_quantiles(rows, [STATE, "zip5", "year"], per_sqft, {"median_price_per_sqft": 0.5})
    return stats.select(STATE, "zip5", "year", F.col("n").alias("n_sales"), "median_price_per_sqft")


def monthly_sales_volume(tables: Tables) -> DataFrame:
    """Number, priced number and total value of deed transfers per state and month."""
    clean = h.clean_transactions(tables).where(F.col("data_class_stnd_code") == DEED)
    rows = clean.withColumn("month", month_of("recording_date")).where(F.col("month").isNotNull())
    rows = rows.select(STATE, "trans_id", "month", PRICE).distinct()
    return rows.groupBy(STATE, "month").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count(PRICE).alias("n_priced"),
        F.sum(PRICE).alias("total_price"),
    )


def _parcel_sales(tables: Tables) -> DataFrame:
    sales = deed_sales(h.clean_transactions(tables)).where(F.col("import_parcel_id").isNotNull())
    return sales.select(STATE, "import_parcel_id", "trans_id", "recording_date", PRICE).distinct()


def repeat_sales_pairs(tables: Tables) -> DataFrame:
    """Consecutive deed sales of each parcel, ordered by recording date then transaction.

    Built with ``consecutive_pairs``, which never puts all sales of one parcel
    into one task: a large complex with a sale every day splits by day.
    """
    pairs = consecutive_pairs(
        _parcel_sales(tables),
        group=[STATE, "import_parcel_id"],
        bucket="recording_date",
        order="trans_id",
        values=["trans_id", "recording_date", PRICE],
    )
    return pairs.select(
        STATE, "import_parcel_id",
        F.col("first_trans_id"), F.col("second_trans_id"),
        F.col("first_recording_date").alias("first_date"),
        F.col("second_recording_date").alias("second_date"),
        F.col(f"first_{PRICE}").alias("first_price"),
        F.col(f"second_{PRICE}").alias("second_price"),
    )


def latest_sale_per_parcel(tables: Tables) -> DataFrame:
    """The most recent deed sale of every parcel (ties to the greater transaction id).

    A grouped ``max_by`` combines map-side, so a parcel with a million sales
    sends one candidate per map task through the shuffle.
    """
    sales = _parcel_sales(tables)
    best = F.max_by(
        F.struct("trans_id", "recording_date", PRICE), F.struct("recording_date", "trans_id")
    )
    out = sales.groupBy(STATE, "import_parcel_id").agg(best.alias("s"))
    return out.select(STATE, "import_parcel_id", "s.trans_id", "s.recording_date", f"s.{PRICE}")


def parcel_sale_counts(tables: Tables) -> DataFrame:
    """Per parcel: distinct clean transactions and first and last recording dates.

    Duplicates of (parcel, transaction) are removed in a shuffle keyed by the
    transaction as well, so the per-parcel count that follows is a plain
    partial aggregate even for a parcel with very many sales.
    """
    clean = h.clean_transactions(tables).where(F.col("import_parcel_id").isNotNull())
    per_trans = clean.groupBy(STATE, "import_parcel_id", "trans_id").agg(
        F.min("recording_date").alias("first_d"), F.max("recording_date").alias("last_d")
    )
    return per_trans.groupBy(STATE, "import_parcel_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.min("first_d").alias("first_recording_date"),
        F.max("last_d").alias("last_recording_date"),
    )


def recording_lag_by_state(tables: Tables) -> DataFrame:
    """Days from document to recording per state, with late and negative counts."""
    records = h.latest_transaction(tables)
    rec, doc = parse_date("recording_date"), parse_date("document_date")
    rows = records.select(STATE, F.datediff(rec, doc).alias("lag")).where(F.col("lag").isNotNull())
    return rows.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("lag").cast("double")).alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > 365).alias("n_over_365"),
        F.count_if(F.col("lag") < 0).alias("n_negative"),
    )


def loan_to_price_by_year(tables: Tables) -> DataFrame:
    """Mean loan-to-price ratio of priced transfers per state and year."""
    clean = h.clean_transactions(tables)
    rows = clean.where((F.col(PRICE) > 0) & F.col("loan_amount").isNotNull())
    rows = rows.withColumn("year", F.year(parse_date("recording_date"))).where(F.col("year").isNotNull())
    rows = rows.select(STATE, "trans_id", "year", PRICE, "loan_amount").distinct()
    return rows.groupBy(STATE, "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(ratio(F.col("loan_amount"), F.col(PRICE))).alias("mean_ratio"),
    )


def tax_amount_by_county(tables: Tables) -> DataFrame:
    """Tax levied per county and tax year on current parcel records."""
    parcels = h.latest_parcel(tables).where(F.col("tax_amount").isNotNull() & F.col("tax_year").isNotNull())
    stats = exact_quantiles(parcels, ["fips", "tax_year"], "tax_amount", {"median_tax": 0.5})
    return stats.select(
        "fips", "tax_year", F.col("n").alias("n_parcels"),
        F.col("total").cast("decimal(29,4)").alias("total_tax"), "median_tax",
    )


def effective_tax_rate_study(tables: Tables) -> DataFrame:
    """Effective property-tax rate of sold homes per county and tax year, with its uniformity.

    A sale's rate is the current record's ``tax_amount`` over the sale price,
    for deed sales recorded in the record's tax year or the year before (the
    sales that roll reflects). Per county and tax year: ``n_sales``, the exact
    ``median_rate``, the coefficient of dispersion ``cod`` (mean absolute
    deviation from the median, in percent of it) and the price-related
    differential ``prd`` (mean rate over the price-weighted rate; above 1
    means cheaper homes carry higher rates). The median is joined back as one
    row per group, so a hot county's sales are never gathered in one task.
    """
    places = h.latest_parcel(tables).where(F.col("import_parcel_id").isNotNull()).select(
        STATE, "import_parcel_id", "fips", "tax_amount", "tax_year"
    )
    sales = deed_sales(h.clean_transactions(tables)).select(STATE, "trans_id", "import_parcel_id", "year", PRICE)
    rows = sales.join(places, [STATE, "import_parcel_id"], "inner").where(
        (F.col("tax_amount") > 0) & F.col("year").between(F.col("tax_year") - 1, F.col("tax_year"))
    )
    rows = rows.select(STATE, "trans_id", "fips", "tax_year", "tax_amount", PRICE).distinct()
    rows = stage_shared(rows.withColumn("rate", F.col("tax_amount").cast("double") / F.col(PRICE).cast("double")), "tax_rates", None)
    medians = exact_quantiles(rows, ["fips", "tax_year"], "rate", {"median_rate": 0.5}).select(
        "fips", "tax_year", "median_rate"
    )
    joined = equi_join(rows, medians, ["fips", "tax_year"], "inner", null_safe=True)
    out = joined.groupBy("fips", "tax_year").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.max("median_rate").alias("median_rate"),
        F.avg(F.abs(F.col("rate") - F.col("median_rate"))).alias("_mad"),
        F.avg("rate").alias("_mean"),
        F.sum(F.col("tax_amount").cast("double")).alias("_tax"),
        F.sum(F.col(PRICE).cast("double")).alias("_price"),
    )
    return out.select(
        "fips", "tax_year", "n_sales", "median_rate",
        (F.lit(100.0) * F.col("_mad") / F.col("median_rate")).alias("cod"),
        (F.col("_mean") / (F.col("_tax") / F.col("_price"))).alias("prd"),
    )


def top_counties_by_sales(tables: Tables, k: int = 3) -> DataFrame:
    """The ``k`` counties with the most deed sales in each state (ties by fips)."""
    sales = deed_sales_with_county(tables).select(STATE, "trans_id", "fips").distinct()
    counts = sales.groupBy(STATE, "fips").agg(F.count(F.lit(1)).alias("n_sales"))
    w = Window.partitionBy(STATE).orderBy(F.col("n_sales").desc(), F.col("fips").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(STATE, "rank", "fips", "n_sales")


def foreclosure_share_by_county_year(tables: Tables) -> DataFrame:
    """Share of clean transactions that are foreclosures, per county and year."""
    clean = h.clean_transactions(tables)
    rows = clean.withColumn("year", F.year(parse_date("recording_date"))).where(F.col("year").isNotNull())
    rows = rows.join(parcel_places(tables), [STATE, "import_parcel_id"], "inner")
    rows = rows.select(STATE, "trans_id", "fips", "year", "data_class_stnd_code").distinct()
    out = rows.groupBy("fips", "year").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if(F.col("data_class_stnd_code") == FORECLOSURE).alias("n_foreclosures"),
    )
    return out.withColumn("share", ratio(F.col("n_foreclosures"), F.col("n_transactions")))


def intra_family_share_by_state(tables: Tables) -> DataFrame:
    """Share of deed transfers flagged as within a family, per state."""
    clean = h.clean_transactions(tables).where(F.col("data_class_stnd_code") == DEED)
    rows = clean.select(STATE, "trans_id", "intra_family_transfer_flag").distinct()
    out = rows.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("n_deeds"),
        F.count_if(F.col("intra_family_transfer_flag") == "Y").alias("n_intra_family"),
    )
    return out.withColumn("share", ratio(F.col("n_intra_family"), F.col("n_deeds")))


def _aged_deed_rows(tables: Tables) -> DataFrame:
    rows = deed_sales(h.hedonics(tables)).where(F.col("year_built") > 0)
    return rows.withColumn("age", F.col("year") - F.col("year_built"))


def new_construction_sales(tables: Tables, max_age: int = 2) -> DataFrame:
    """Deed sales of buildings at most ``max_age`` years old, per state and year."""
    rows = _aged_deed_rows(tables).where(F.col("age").between(0, max_age))
    per_trans = rows.groupBy(STATE, "year", "trans_id").agg(F.count(F.lit(1)).alias("n"))
    return per_trans.groupBy(STATE, "year").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_transactions")
    )


def sales_by_building_age_band(tables: Tables, width: int = 10) -> DataFrame:
    """Deed sale rows and median price per building-age band of ``width`` years."""
    rows = _aged_deed_rows(tables).where(F.col("age") >= 0)
    rows = rows.withColumn("band", (F.floor(F.col("age") / width) * width).cast("int"))
    stats = exact_quantiles(rows, [STATE, "band"], PRICE, {"median_price": 0.5})
    return stats.select(STATE, "band", F.col("n").alias("n_rows"), "median_price")


def land_use_mix_by_county(tables: Tables) -> DataFrame:
    """Buildings on current parcel records per county and land-use code."""
    parcels = h.latest_parcel(tables).select(STATE, "row_id", "fips")
    buildings = tables["assessor_building"].select(STATE, "row_id", "property_land_use_stnd_code")
    joined = parcels.join(buildings, [STATE, "row_id"], "inner")
    out = joined.groupBy("fips", "property_land_use_stnd_code").agg(F.count(F.lit(1)).alias("n_buildings"))
    residential = F.coalesce(F.col("property_land_use_stnd_code").isin(list(RESIDENTIAL_USES)), F.lit(False))
    return out.withColumn("residential", residential)


def sales_grid_density(tables: Tables, cells_per_degree: int = 10) -> DataFrame:
    """Deed sales per grid cell of parcel coordinates (tenth-degree cells by default)."""
    sales = deed_sales_with_county(tables)
    lat, lon = F.col("property_address_latitude"), F.col("property_address_longitude")
    sales = sales.where(lat.isNotNull() & lon.isNotNull() & (lat != 0.0) & (lon != 0.0))
    sales = sales.select(
        STATE, "trans_id",
        F.floor(lat * cells_per_degree).cast("int").alias("lat_cell"),
        F.floor(lon * cells_per_degree).cast("int").alias("lon_cell"),
    ).distinct()
    return sales.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n_sales"))


def parcels_by_census_tract(tables: Tables, attributes: DataFrame | None = None) -> DataFrame:
    """Current parcels and their residential buildings per census tract.

    Attribute rows belong to a current record through its unique ``row_id``,
    so buildings are counted per record before the join.
    """
    parcels = h.latest_parcel(tables).select(
        STATE, "row_id", prefix("property_address_census_tract_and_block", 11).alias("tract")
    ).where(F.col("tract").isNotNull())
    attributes = h.property_attributes(tables) if attributes is None else attributes
    per_record = attributes.groupBy(STATE, "row_id").agg(F.count(F.lit(1)).alias("n"))
    joined = parcels.join(per_record, [STATE, "row_id"], "left")
    return joined.groupBy("tract").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_residential_buildings"),
    )


def price_outliers(tables: Tables, low_q: float = 0.01, high_q: float = 0.99) -> DataFrame:
    """Deed sales priced outside the [low_q, high_q] percentiles of their state and year."""
    sales = deed_sales(h.clean_transactions(tables)).select(STATE, "trans_id", "year", PRICE).distinct()
    sales = stage_shared(sales, "deed_prices", None)
    price = F.col(PRICE).cast("double")
    bounds = exact_quantiles(sales, [STATE, "year"], PRICE, {"low": low_q, "high": high_q}).select(
        STATE, "year", "low", "high"
    )
    joined = sales.join(F.broadcast(bounds), [STATE, "year"], "inner")  # one row per state and year
    out = joined.where((price < F.col("low")) | (price > F.col("high")))
    return out.select(STATE, "trans_id", "year", PRICE, "low", "high")


def approx_distinct_parcels_by_state(tables: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct parcels in transaction links per state."""
    links = tables["transfer_property"]
    return links.groupBy(STATE).agg(
        F.approx_count_distinct("import_parcel_id", rsd).cast("double").alias("approx_n_parcels")
    )


def approx_price_quantiles_by_county(tables: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of deed sale prices per county (rank error about 1/accuracy)."""
    sales = deed_sales_with_county(tables).select(STATE, "trans_id", "fips", PRICE).distinct()
    q = F.percentile_approx(PRICE, [0.25, 0.5, 0.75], accuracy)
    out = sales.groupBy("fips").agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
    return out.select("fips", "n_sales", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
