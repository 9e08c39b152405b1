"""The streamed hedonics table against the batch job, with records arriving in a scrambled order."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from helpers import rows_of
from parcelflow.functions.codes import SOURCE_TABLES
from parcelflow.plans import hedonics as h
from parcelflow.sources.tables import load_tables
from parcelflow.streaming.hedonics import run_hedonics


def test_any_order_and_a_restart_equal_the_batch_job(spark, odd, tmp_path):
    """Two runs; the last batch of the first one is taken for unfinished and runs again."""
    draw, late = random.Random(8), {}
    sources = {name: str(tmp_path / name) for name in SOURCE_TABLES}
    for name, folder in sources.items():
        table = pq.read_table(f"{odd}/{name}.parquet")
        order = draw.sample(range(len(table)), len(table))
        (tmp_path / name).mkdir()
        half = len(order) // 2
        pq.write_table(table.take(order[:half]), f"{folder}/a.parquet")
        late[name] = table.take(order[half:])
    work = tmp_path / "work"
    first = run_hedonics(spark, sources, str(work))
    so_far = h.hedonics_by_transaction({name: spark.read.parquet(path) for name, path in sources.items()})
    assert rows_of(first) == rows_of(so_far) and first.count() > 50

    commits = work / "checkpoint" / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    for k, name in enumerate(draw.sample(SOURCE_TABLES, len(SOURCE_TABLES))):
        half = len(late[name]) // (k % 2 + 1)
        pq.write_table(late[name][:half], f"{sources[name]}/b.parquet")
        pq.write_table(late[name][half:], f"{sources[name]}/c.parquet")
    got = run_hedonics(spark, sources, str(work), 1)
    assert rows_of(got) == rows_of(h.hedonics_by_transaction(load_tables(spark, odd)))
