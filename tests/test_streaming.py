"""Streaming jobs: records arrive as several files in a scrambled order."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from parcelflow.plans import hedonics as h
from parcelflow.streaming import current as live


@pytest.fixture(scope="module")
def arrivals(small, tmp_path_factory):
    """transfer_main split into five files, newest deliveries first."""
    table = pq.read_table(f"{small}/transfer_main.parquet").to_pandas()
    table = table.sort_values(["load_id", "line_no"], ascending=False, na_position="first")
    folder = tmp_path_factory.mktemp("arrivals")
    step = -(-len(table) // 5)
    for i in range(5):
        table.iloc[i * step : (i + 1) * step].to_parquet(folder / f"part-{i}.parquet", index=False)
    return str(folder)


def test_latest_transactions_stream_equals_batch(spark, small, arrivals, tmp_path):
    got = live.run_latest_transactions(spark, arrivals, str(tmp_path / "run"))
    batch = h.latest_transaction({"transfer_main": spark.read.parquet(f"{small}/transfer_main.parquet")})
    assert rows_of(got) == rows_of(batch.select(*got.columns))


def test_deed_counts_stream_retracts(spark, small, arrivals, tmp_path):
    got = {r.state_fips: r.n_deeds for r in live.run_deed_counts(spark, arrivals, str(tmp_path / "run")).collect()}
    batch = h.latest_transaction({"transfer_main": spark.read.parquet(f"{small}/transfer_main.parquet")})
    want = {
        r.state_fips: r.n
        for r in batch.where(F.col("data_class_stnd_code") == "D").groupBy("state_fips").agg(F.count("*").alias("n")).collect()
    }
    assert got == want


@pytest.mark.parametrize("job", [live.run_latest_transactions, live.run_deed_counts])
def test_replayed_batch_and_new_files_equal_one_run(spark, arrivals, tmp_path, job):
    """A run stops before its last batch is committed; more files arrive; the next run does both."""
    source, work = tmp_path / "source", tmp_path / "work"
    source.mkdir()
    files = sorted(Path(arrivals).glob("*.parquet"))
    for file in files[:3]:
        shutil.copy(file, source)
    job(spark, str(source), str(work), 1)
    commits = work / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    for file in files[3:]:
        shutil.copy(file, source)
    assert rows_of(job(spark, str(source), str(work), 1)) == rows_of(job(spark, arrivals, str(tmp_path / "once")))
