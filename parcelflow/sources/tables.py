"""Reading the typed source tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
the jobs select the columns they need and filter early, so Parquet column
pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parcelflow.functions.codes import SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(folder, name))


def load_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read several stored tables into a name -> DataFrame mapping."""
    return {name: read_table(spark, folder, name) for name in names}
