"""Keeping the current transaction records while records stream in.

Transaction records arrive in any order and any batches. A streaming
aggregation keeps, per (state, transaction), the best row seen so far as
``max`` of a struct ordered like the batch version choice: a known ``load_id``
first, then ``load_id``, then ``line_no``. The state store holds one row per
key; each micro-batch emits only the keys it changed (update mode). The sink
appends those rows to a change log, one folder per batch id, overwritten when a
batch is replayed after a restart, so nothing is lost or repeated. Reading the
current table compacts the log: the row of the latest batch per key. Running
counts are taken from that table.

Offsets, state and output lie in the given work folder, so a restart resumes
where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.codes import DEED, FILE_ORDER, STATE, VERSION

KEY = [STATE, "trans_id"]
_BEST = "_best"
_BATCH = "batch_id"


def _order_struct(df: DataFrame) -> F.Column:
    """A struct whose ``max`` is the current version: known load_id, load_id, line_no, row."""
    rest = [c for c in df.columns if c not in KEY]
    return F.struct(
        F.col(VERSION).isNotNull().alias("_known"),
        F.col(VERSION).alias("_v"),
        F.col(FILE_ORDER).alias("_line"),
        *[F.col(c) for c in rest],
    )


def latest_transactions_stream(records: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation: the current row per (state, transaction)."""
    columns = records.columns
    best = records.groupBy(*KEY).agg(F.max(_order_struct(records)).alias(_BEST))
    return best.select(*[F.col(c) if c in KEY else F.col(f"{_BEST}.{c}").alias(c) for c in columns])


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder of files as a stream, new files picked up in order of arrival.

    A folder is watched as it is; a single file is read through its parent
    folder, filtered to that file name. Spark's own limit on files per batch
    holds unless another is given.
    """
    schema = spark.read.parquet(source).schema
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a replayed batch overwrites its own output.
        batch.write.mode("overwrite").parquet(f"{path}/{_BATCH}={batch_id}")

    return write


def compact_changes(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current table from the change log: per key, the row of the latest batch."""
    log = spark.read.schema(schema.add(_BATCH, "long")).parquet(path)
    w = Window.partitionBy(*KEY).orderBy(F.col(_BATCH).desc())
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", _BATCH)


def run_latest_transactions(
    spark: SparkSession, source: str, workdir: str, max_files_per_trigger: int | None = None, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream ``source`` (Parquet transaction records) to completion; return ``columns`` of the current table."""
    stream = read_stream(spark, source, max_files_per_trigger).select(*columns)
    schema = stream.schema
    current = latest_transactions_stream(stream)
    query = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workdir}/checkpoint")
        .foreachBatch(_append_batch(f"{workdir}/changes"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return compact_changes(spark, f"{workdir}/changes", current.schema).select(*schema.fieldNames())


def run_deed_counts(spark: SparkSession, source: str, workdir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` to completion; return the deed count of every state that has one.

    The counts come from the current records, so a deed that a later version
    calls a mortgage leaves them.
    """
    columns = [*KEY, VERSION, FILE_ORDER, "data_class_stnd_code"]
    current = run_latest_transactions(spark, source, workdir, max_files_per_trigger, columns)
    deeds = current.where(F.col("data_class_stnd_code") == DEED)
    return deeds.groupBy(STATE).agg(F.count(F.lit(1)).alias("n_deeds"))
