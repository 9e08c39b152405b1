"""Areas where home sales cluster, whatever their shape and across county and state lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import STATE
from parcelflow.operators.density import density_clusters
from parcelflow.plans.market import deed_sales_with_county
from parcelflow.sources.staging import stage_shared

SALE = [STATE, "trans_id", "import_parcel_id"]


def places_of_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each deed sale of a parcel once, with the known coordinates of the parcel's current record."""
    lat, lon = F.col("property_address_latitude"), F.col("property_address_longitude")
    sales = deed_sales_with_county(tables).select(*SALE, lat.alias("lat"), lon.alias("lon"))
    for place in ("lat", "lon"):
        sales = sales.where(F.col(place).isNotNull() & ~F.isnan(place) & (F.col(place) != 0))
    return sales.distinct()


def sales_hot_spots(tables: Mapping[str, DataFrame], km: float = 2.0, at_least: int = 5) -> DataFrame:
    """Every sale in a hot spot, with the hot spot's name, after its least core sale, and its number of sales.

    A core sale has ``at_least`` sales within ``km``. See ``density_clusters``.
    """
    sales = stage_shared(places_of_sales(tables), "places_of_sales", None)
    found = density_clusters(sales, SALE, km, at_least)
    found = found.withColumn("hot_spot", F.concat_ws("-", *(F.col(f"cluster.{name}").cast("string") for name in SALE)))
    sizes = found.groupBy("hot_spot").agg(F.count(F.lit(1)).alias("n_sales"))
    return found.join(sizes, "hot_spot").select(STATE, "import_parcel_id", "trans_id", "hot_spot", "n_sales")
