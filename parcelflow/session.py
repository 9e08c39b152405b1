"""Session settings the jobs are tuned for.

Adaptive execution re-plans at runtime: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join when a side proves
small after filtering, and splits skewed join partitions (a hot parcel with
many buildings and many sales). Nothing here forces a broadcast: the planner
broadcasts only below ``autoBroadcastJoinThreshold``, a checked size bound.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in TUNING.items():
        spark.conf.set(key, value)
    return spark


def ship_by_value(module_name: str) -> None:
    """Send the functions of the package that holds ``module_name`` to Python workers by value.

    Functions used in ``applyInPandas`` and its like are otherwise pickled by
    module name and need the package installed on every executor, as do the
    functions of other modules that they call. On a cluster that ships the
    package with ``--py-files`` this changes nothing.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])
