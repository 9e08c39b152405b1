"""SQL statements of the queries whose result SQL can state, by query name.

Each statement runs in DuckDB over the stored tables registered as views under
their own names; the tests compare every such query with its statement.
"""

from __future__ import annotations

from parcelflow.plans import hedonics_sql, market_sql, ownership_sql, quality_sql, versions_in_time_sql
from parcelflow.sources import delimited_sql
from parcelflow.streaming import current_sql

ORACLE_SQL: dict[str, str] = {
    **hedonics_sql.ORACLE_SQL,
    **market_sql.ORACLE_SQL,
    **ownership_sql.ORACLE_SQL,
    **quality_sql.ORACLE_SQL,
    **versions_in_time_sql.ORACLE_SQL,
    **delimited_sql.ORACLE_SQL,
    **current_sql.ORACLE_SQL,
}
