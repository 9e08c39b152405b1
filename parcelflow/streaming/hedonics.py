"""The hedonics dataset kept current while sales and assessor records stream in, in any order.

All five source tables are read as one stream. Each batch is added to a store of
what has arrived. It touches some transactions: those with a new record or link,
and those of parcels with a new assessor record, building or area. Only these are
worked out anew, by the same job that builds the whole dataset, and they replace
what was known about them, be it by nothing. So a sale may come long before its
parcel's record or after it, and a newer version may change or remove it.

Everything a batch writes lies in a folder of its number, which is overwritten
when the batch is run again after a restart. So input counts once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.codes import SOURCE_TABLES, STATE
from parcelflow.plans import hedonics as h
from parcelflow.sources.staging import stage
from parcelflow.streaming.current import read_stream

BATCH = "batch_id"


def touched_transactions(arrived: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``(state_fips, trans_id)`` whose row the ``new`` records may change; ``arrived`` has them and all earlier ones."""
    records = [new[name].select(STATE, "row_id") for name in ("assessor_main", "assessor_building", "assessor_area")]
    records = reduce(DataFrame.unionByName, records).distinct()
    parcels = arrived["assessor_main"].join(records, [STATE, "row_id"], "left_semi").select(*h.PARCEL_KEY).distinct()
    sold = arrived["transfer_property"].join(parcels, h.PARCEL_KEY, "left_semi")
    direct = [df.select(*h.TRANSACTION_KEY) for df in (sold, new["transfer_property"], new["transfer_main"])]
    return reduce(DataFrame.unionByName, direct).distinct()


def rows_of_transactions(arrived: Mapping[str, DataFrame], wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``rows``: what ``hedonics_by_transaction`` has for each, from only the records that concern them."""
    links, sales = (arrived[name].join(wanted, h.TRANSACTION_KEY, "left_semi") for name in ("transfer_property", "transfer_main"))
    parcels = arrived["assessor_main"].join(links.select(*h.PARCEL_KEY).distinct(), h.PARCEL_KEY, "left_semi")
    found = h.hedonics_by_transaction({**arrived, "transfer_property": links, "transfer_main": sales, "assessor_main": parcels})
    rest = [c for c in found.columns if c not in h.TRANSACTION_KEY]
    found = found.groupBy(*h.TRANSACTION_KEY).agg(F.collect_list(F.struct(*rest)).alias("rows"))
    return wanted.join(found, h.TRANSACTION_KEY, "left")


def current_rows(spark: SparkSession, workdir: str) -> DataFrame:
    """One row per transaction link with a match so far: the latest that any batch has found out about its transaction."""
    latest = Window.partitionBy(*h.TRANSACTION_KEY).orderBy(F.desc(BATCH))
    changes = spark.read.parquet(f"{workdir}/changes").withColumn("_rank", F.row_number().over(latest))
    return changes.where("_rank = 1").select(*h.TRANSACTION_KEY, F.inline("rows")).select(*h.BY_TRANSACTION_COLUMNS)


def run_hedonics(spark: SparkSession, sources: Mapping[str, str], workdir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the five tables, each a Parquet path, to their present end; store and return the current rows.

    ``workdir`` keeps what has arrived, so the next run goes on where this one
    stopped. The result is stored in ``<workdir>/current``.
    """
    streams = {name: read_stream(spark, sources[name], max_files_per_trigger) for name in SOURCE_TABLES}
    row = {name: F.struct(*df.columns) for name, df in streams.items()}
    types = {name: df.schema.simpleString() for name, df in streams.items()}
    each = lambda own: [(row[own] if name == own else F.lit(None).cast(types[name])).alias(name) for name in SOURCE_TABLES]
    together = reduce(DataFrame.unionByName, (df.select(*each(name)) for name, df in streams.items()))

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        arrived, new = {}, {}
        batch.persist()
        for name in SOURCE_TABLES:
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            rows.sortWithinPartitions(STATE).write.mode("overwrite").parquet(f"{workdir}/arrived/{name}/{BATCH}={number}")
            arrived[name] = session.read.schema(rows.schema.add(BATCH, "long")).parquet(f"{workdir}/arrived/{name}")
            new[name] = arrived[name].where(F.col(BATCH) == number)
        batch.unpersist()
        states = reduce(DataFrame.unionByName, (df.select(STATE) for df in new.values())).distinct().collect()
        arrived = {name: df.where(F.col(STATE).isin([r[0] for r in states])).drop(BATCH) for name, df in arrived.items()}
        touched = stage(touched_transactions(arrived, new), f"{workdir}/touched", None)
        rows_of_transactions(arrived, touched).write.mode("overwrite").parquet(f"{workdir}/changes/{BATCH}={number}")

    stream = together.writeStream.foreachBatch(add).option("checkpointLocation", f"{workdir}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    return stage(current_rows(spark, workdir), f"{workdir}/current", None)
