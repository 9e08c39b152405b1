"""Turning delivered text files into typed tables, and keeping tables current.

``ingest_raw_files`` parses every delivered line once, stages the parsed lines
partitioned by file kind, then binds each kind to its layout from a pruned
read of that stage: the raw text is scanned a single time however many file
kinds there are. Typed tables are written partitioned by state; lines with a
wrong field count or an unparsable value go to a quarantine table with their
path and line number. No file fails for a bad line.

``current_parcel_upsert`` keeps a stored current-record snapshot and merges a
later delivery into it by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.codes import SOURCE_TABLES, STATE, TYPED_TABLE_OF, VERSION
from parcelflow.operators.versions import latest
from parcelflow.plans import hedonics as h
from parcelflow.plans.releases import delivered_until
from parcelflow.sources.delimited import bind_table, delivered_folders, layout_fields, lines_from_text, parse_lines
from parcelflow.sources.staging import stage, write_by_state

QUARANTINE_COLUMNS = ("path", "line_no", STATE, "n_fields", "n_expected", "reason", "line")


def _wrong_count(parsed: DataFrame) -> DataFrame:
    bad = parsed.where(F.col("n_expected").isNull() | (F.col("n_fields") != F.col("n_expected")))
    return bad.select(
        "path", "line_no", STATE, F.col("n_fields").cast("int").alias("n_fields"),
        F.col("n_expected").cast("int").alias("n_expected"), F.lit("field count").alias("reason"), "line",
    )


def quarantine_raw_lines(raw_lines: DataFrame, layout: DataFrame, out_root: str) -> DataFrame:
    """Write delivered lines once under ``out_root``, parsed lines apart from rejected ones.

    ``<out_root>/lines`` is partitioned by file kind and by ``rejected``, which
    marks the non-empty lines whose field count is not their layout's. Returns
    these as delivered: path, line_no, state_fips, n_fields, n_expected, line.
    """
    parsed = parse_lines(raw_lines, layout)
    accepted = F.coalesce(F.col("n_fields") == F.col("n_expected"), F.lit(False))
    lines = parsed.withColumn("rejected", ~accepted).withColumn("line", F.when(~accepted, F.col("line")))
    stored = stage(lines, f"{out_root.rstrip('/')}/lines", ["dataset", "table_name", "rejected"])
    return _wrong_count(stored.where("rejected")).select("path", "line_no", STATE, "n_fields", "n_expected", "line")


def ingest_raw_files(raw_lines: DataFrame, layout: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Write the five typed tables and the quarantine under ``out_root``; return them read back.

    Returns a mapping of typed table name (and ``quarantine``) to the stored
    DataFrame. Each typed table keeps every layout field, typed like the
    same-named column of the typed tables; fields the hedonics job does not
    use stay text. The raw text is parsed once into a stage partitioned by
    file kind, and each kind is bound once: lines with an unparsable value are
    stored beside the typed rows, apart from them, and feed the quarantine.
    """
    out_root = out_root.rstrip("/")
    parsed = parse_lines(raw_lines, layout)
    staged = stage(parsed, f"{out_root}/_parsed", partition_by=["dataset", "table_name"])

    result: dict[str, DataFrame] = {}
    quarantine = _wrong_count(staged)
    for (dataset, table), names in sorted(layout_fields(layout).items()):
        name = TYPED_TABLE_OF.get((dataset, table))
        if name is None:
            continue
        bound = bind_table(staged, dataset, table, names).withColumnRenamed("_bad", "rejected")
        as_delivered = [F.when(F.col("rejected"), F.col(c)).alias(c) for c in ("path", "line")]
        stored = stage(bound.select(STATE, "line_no", *names, *as_delivered, "rejected"), f"{out_root}/{name}", ["rejected", STATE])
        result[name] = stored.where("not rejected").select(STATE, "line_no", *names)
        n = F.lit(len(names))
        unparsable = stored.where("rejected").select(
            "path", "line_no", STATE, n.alias("n_fields"), n.alias("n_expected"), F.lit("unparsable value").alias("reason"), "line"
        )
        quarantine = quarantine.unionByName(unparsable)
    result["quarantine"] = stage(quarantine, f"{out_root}/quarantine")
    return result


def refresh_states(
    spark: SparkSession, delivery: str, layout: DataFrame, states: Sequence[str], work_root: str, path: str, until_load: int | None = None
) -> list[str]:
    """Run the hedonics job on delivered text files for chosen ``states`` and store it by state under ``path``.

    ``delivery`` has a folder for each state. The stored rows of each processed
    state are replaced, even by none; other states stay as they are. With
    ``until_load`` later deliveries are left out. Typed tables, quarantined
    lines and the requested states without files (table ``missing_states``) go
    to ``work_root``. Returns these states.
    """
    delivered = sorted(set(states) & set(delivered_folders(spark, delivery)))
    if delivered:
        typed = ingest_raw_files(lines_from_text(spark, delivery, delivered), layout, work_root)
        tables = {name: typed[name] for name in SOURCE_TABLES}
        write_by_state(h.hedonics(tables if until_load is None else delivered_until(tables, until_load)), path, delivered)
    missing = sorted(set(states) - set(delivered))
    stage(spark.createDataFrame([(state,) for state in missing], f"{STATE} string"), f"{work_root.rstrip('/')}/missing_states", None)
    return missing


def build_snapshot(assessor_main: DataFrame, upto_load: int, path: str) -> DataFrame:
    """Store the current record per parcel among rows up to delivery ``upto_load`` (or unversioned)."""
    early = assessor_main.where(F.col(VERSION).isNull() | (F.col(VERSION) <= upto_load))
    return stage(latest(early, ["import_parcel_id"]), path)


def merge_delivery(snapshot: DataFrame, delivery: DataFrame, path: str) -> DataFrame:
    """Merge a later delivery into a stored snapshot by key and store the result.

    A delivered row replaces the stored one for its (state, parcel) when it is
    later by the version rule, and inserts new keys. Both sides have at most
    one candidate per key after a map-side group limit, so the merge shuffles
    the snapshot once.
    """
    merged = latest(snapshot.unionByName(delivery.select(*snapshot.columns)), ["import_parcel_id"])
    return stage(merged, path)


def current_parcel_upsert(assessor_main: DataFrame, upto_load: int, root: str) -> DataFrame:
    """Snapshot the deliveries up to ``upto_load``, then merge the later ones into it."""
    root = root.rstrip("/")
    snapshot = build_snapshot(assessor_main, upto_load, f"{root}/snapshot")
    later = assessor_main.where(F.col(VERSION) > upto_load)
    return merge_delivery(snapshot, later, f"{root}/merged")
