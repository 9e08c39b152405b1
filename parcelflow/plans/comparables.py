"""What a home should have sold for, judged by the nearest recent sales."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.codes import STATE
from parcelflow.operators.nearest import nearest_earlier
from parcelflow.plans import hedonics as h
from parcelflow.plans.market import PRICE, deed_sales

Tables = Mapping[str, DataFrame]


def located_sales(tables: Tables) -> DataFrame:
    """Deed sales of parcels with one building, a floor area and known coordinates, with ``day``, ``lat`` and ``lon``."""
    place = {"property_address_latitude": "lat", "property_address_longitude": "lon"}
    sales = deed_sales(h.hedonics_by_transaction(tables, extra=tuple(place))).where("total_sqfeet > 0 and n_buildings = 1")
    for name in place:
        sales = sales.where(F.col(name).isNotNull() & ~F.isnan(name) & (F.col(name) != 0))
    return sales.withColumnsRenamed(place | {"sale_date": "day"})


def comparable_sales_valuation(tables: Tables, n: int = 5, days: int = 365) -> DataFrame:
    """Each home sale with an estimate from its ``n`` nearest sales of other parcels in the ``days`` days before.

    The estimate is the home's floor area times the median price per square
    foot of those sales; it is null without any. Later sales never change it.
    """
    sales = located_sales(tables).withColumn("per_sqft", F.col(PRICE).cast("double") / F.col("total_sqfeet"))
    order = ("recording_date", "trans_id", "import_parcel_id")
    near = nearest_earlier(sales, STATE, "import_parcel_id", order, ["per_sqft"], n, days)
    rates, count = F.array_sort(F.transform("near", lambda x: x.per_sqft)), F.size("near")
    middle = (F.get(rates, F.floor((count - 1) / 2).cast("int")) + F.get(rates, F.floor(count / 2).cast("int"))) / 2
    return near.select(
        *h.LINK_KEY,
        "import_parcel_id",
        "recording_date",
        PRICE,
        count.alias("n_comparables"),
        (F.col("total_sqfeet") * middle).alias("estimated_price"),
    )
