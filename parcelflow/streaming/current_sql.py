"""The streaming jobs' final results stated as plain SQL over the stored tables (DuckDB dialect).

After all records have arrived, each streaming job must equal its batch
statement; the tests compare them.
"""

from __future__ import annotations

from parcelflow.plans.hedonics_sql import LATEST_TRANSACTION_CTE

STREAMING_SALES_COUNTS_BY_STATE_SQL = f"""WITH {LATEST_TRANSACTION_CTE}
SELECT state_fips, count(*) AS n_deeds FROM latest_transaction WHERE data_class_stnd_code = 'D' GROUP BY state_fips"""

ORACLE_SQL = {"streaming_sales_counts_by_state": STREAMING_SALES_COUNTS_BY_STATE_SQL}
