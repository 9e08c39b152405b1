"""Writing intermediate and final tables to shared storage.

Staging cuts lineage: a table written to storage and read back is recomputed
from its files, not from the whole plan, when an executor is lost. The folder
is the cluster's ``spark.checkpoint.dir``, read from the session. Only a
local-mode session with no such setting gets a fresh temporary folder, since a
machine-local folder is invisible to the other hosts of a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from parcelflow.functions.codes import STATE

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged tables.

    Uses the checkpoint folder the session names. A local-mode session without
    one gets a private temporary folder; a cluster session without one is an
    error, as no folder would be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="parcelflow-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/checkpoints")
    return _LOCAL_ROOTS[key]


def result_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for a result that later applications may read; it is never removed."""
    return f"{shared_root(spark)}/results/{name}/{uuid.uuid4().hex}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for table ``name``, removed when the Spark application ends."""
    path = f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def stage(df: DataFrame, path: str, partition_by: str | list[str] | None = STATE) -> DataFrame:
    """Write ``df`` as Parquet (partitioned by state) and read it back with its schema.

    Rows are gathered by partition value first, so that there is a file for each
    value and not for each value in each task; Spark splits large ones by size.
    Reading back with the written schema keeps a partition value such as
    ``01`` text instead of letting discovery turn it into the number 1.
    """
    if partition_by:
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        df.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    out = spark.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)


def stage_shared(df: DataFrame, name: str, partition_by: str | list[str] | None = STATE) -> DataFrame:
    """``stage`` into a fresh folder under the shared root."""
    return stage(df, fresh_path(df.sparkSession, name), partition_by)


def write_by_state(df: DataFrame, path: str, states: Sequence[str] = ()) -> None:
    """Write one result per state under ``path``, replacing only the states processed.

    Dynamic partition overwrite replaces the states present in ``df`` and
    leaves the others alone. A processed state (listed in ``states``) that came
    out empty has no rows to overwrite it, so its old folder is replaced by an
    empty one. The result is staged first: it is computed once, and a failure
    while computing it leaves the stored states as they were.
    """
    staged = stage_shared(df, "by_state")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STATE).parquet(path)
    present = {row[0] for row in staged.select(STATE).distinct().collect()} if states else set()
    blank = df.sparkSession.createDataFrame([], df.drop(STATE).schema)
    for state in set(states) - present:
        blank.write.mode("overwrite").parquet(f"{path}/{STATE}={state}")


def read_by_state(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_by_state`` stored, with states as text (``01``, not 1)."""
    fields = spark.read.parquet(path).schema.fields
    schema = StructType([StructField(STATE, StringType()) if field.name == STATE else field for field in fields])
    return spark.read.schema(schema).parquet(path)
