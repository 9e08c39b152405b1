"""Every query with a SQL statement returns exactly the rows of that statement.

The statements run in DuckDB over the same stored tables, on the smallest
scale and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import duckdb_over, rows_of, sql_rows
from parcelflow import queries
from parcelflow.oracles import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def cons(small, odd):
    return {"small": duckdb_over(small), "odd": duckdb_over(odd)}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, small, odd, cons, name, which):
    folder = {"small": small, "odd": odd}[which]
    got = rows_of(getattr(queries, name)(spark, folder))
    want = sql_rows(cons[which], ORACLE_SQL[name])
    assert got == want, f"{name}: only in Spark {list((got - want).elements())[:3]}, only in SQL {list((want - got).elements())[:3]}"


def test_sorted_delivery_order(spark, small):
    rows = queries.sort_by_keys(spark, small).select(
        "state_fips", "import_parcel_id", "row_id", "building_or_improvement_number"
    ).collect()

    def key(r):
        return tuple((v is not None, v) for v in r)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
