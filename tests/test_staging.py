"""Per-state output: a re-run replaces the processed states only, and clears those now empty."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelflow.sources.staging import stage, write_by_state

SCHEMA = "state_fips string, trans_id bigint, price double"


def _read(spark, path):
    df = spark.read.schema(SCHEMA).parquet(path)
    return sorted((r.state_fips, r.trans_id) for r in df.collect())


def test_rerun_replaces_only_processed_states(spark, tmp_path):
    path = str(tmp_path / "out")
    first = spark.createDataFrame([("01", 1, 1.0), ("02", 2, 2.0), ("06", 3, 3.0)], SCHEMA)
    write_by_state(first, path, ["01", "02", "06"])
    # Re-run for states 01 and 06: 01 has new rows, 06 came out empty, 02 was not processed.
    second = spark.createDataFrame([("01", 10, 1.5)], SCHEMA)
    write_by_state(second, path, ["01", "06"])
    assert _read(spark, path) == [("01", 10), ("02", 2)]


def test_stage_keeps_leading_zeros(spark, tmp_path):
    df = spark.createDataFrame([("01", 1, 1.0), ("10", 2, 2.0)], SCHEMA)
    back = stage(df, str(tmp_path / "staged"))
    assert back.schema == df.schema
    assert sorted(r.state_fips for r in back.collect()) == ["01", "10"]


def test_a_state_has_one_file_however_many_tasks_hold_it(spark, tmp_path):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def priced(i):
        runs.add(1)
        return float(i)

    rows = spark.range(0, 400, 1, 16).select(F.format_string("%02d", F.col("id") % 5).alias("state_fips"), F.col("id").alias("trans_id"), priced("id").alias("price"))
    write_by_state(rows, str(tmp_path / "out"), ["00", "01", "99"])
    assert len(list((tmp_path / "out").glob("*/*.parquet"))) <= 6  # five states and the empty one
    assert runs.value == 400  # the rows are computed once
