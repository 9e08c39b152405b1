"""The ownership and release studies stated as plain SQL over the stored tables (DuckDB dialect)."""

from __future__ import annotations

from parcelflow.plans.hedonics_sql import CLEAN_CTES, HEDONICS_BY_TRANSACTION_SQL, valid_date_sql
from parcelflow.plans.market_sql import REPEAT_SALES_PAIRS_SQL

_FOLLOWED_CTES = f"""{CLEAN_CTES},
dated AS (
  SELECT DISTINCT state_fips, import_parcel_id, trans_id, strptime(recording_date, '%Y-%m-%d') AS day, data_class_stnd_code AS class, sales_price_amount AS price
  FROM clean WHERE import_parcel_id IS NOT NULL AND recording_date <> '1899-12-30' AND {valid_date_sql('recording_date')}),
until AS (SELECT state_fips, max(day) AS until FROM dated GROUP BY state_fips),
followed AS (
  SELECT *, lead(class) OVER w AS ending, lead(day) OVER w AS end_day
  FROM dated WHERE (class = 'D' AND price > 0) OR class = 'F'
  WINDOW w AS (PARTITION BY state_fips, import_parcel_id ORDER BY day, trans_id))"""

FORECLOSURE_SURVIVAL_SQL = f"""WITH {_FOLLOWED_CTES},
spells AS (
  SELECT f.state_fips, ending, floor(date_diff('day', day, coalesce(end_day, until)) / 365)::INTEGER AS length
  FROM followed f JOIN until USING (state_fips) WHERE class = 'D'),
years AS (SELECT state_fips, unnest(range(0, max(length) + 1))::INTEGER AS year_after FROM spells GROUP BY state_fips),
counted AS (
  SELECT y.state_fips, y.year_after, count(*) FILTER (s.length >= y.year_after) AS n_at_risk,
         count(*) FILTER (s.length = y.year_after AND ending = 'F') AS n_foreclosed,
         count(*) FILTER (s.length = y.year_after AND ending = 'D') AS n_resold
  FROM years y JOIN spells s USING (state_fips) GROUP BY ALL)
SELECT *, product(1 - n_foreclosed / n_at_risk) OVER (PARTITION BY state_fips ORDER BY year_after) AS survival FROM counted"""

_EARLY = ",\n".join(f"{t} AS (SELECT * FROM main.{t} WHERE load_id IS NULL OR load_id <= 1500)" for t in ("assessor_main", "transfer_property", "transfer_main"))
_COMPARED = ("data_class_stnd_code", "import_parcel_id", "min_year_built", "n_buildings", "recording_date", "sales_price_amount")
_SAME_AREA = "(o.total_sqfeet IS NOT DISTINCT FROM n.total_sqfeet OR coalesce(abs(o.total_sqfeet - n.total_sqfeet) <= 1e-9 * abs(n.total_sqfeet), false))"
_CHANGED = ", ".join([*(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED), f"CASE WHEN NOT {_SAME_AREA} THEN 'total_sqfeet' END"])

HEDONICS_RELEASE_CHANGES_SQL = f"""WITH o AS (SELECT *, true AS there FROM ({HEDONICS_BY_TRANSACTION_SQL.replace("WITH ", f"WITH {_EARLY}, ", 1)})),
n AS (SELECT *, true AS there FROM ({HEDONICS_BY_TRANSACTION_SQL})),
matched AS (
  SELECT coalesce(n.state_fips, o.state_fips) AS state_fips, coalesce(n.trans_id, o.trans_id) AS trans_id,
         coalesce(n.property_sequence_number, o.property_sequence_number) AS property_sequence_number,
         CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS columns
  FROM o FULL JOIN n ON o.state_fips = n.state_fips AND o.trans_id = n.trans_id
    AND o.property_sequence_number IS NOT DISTINCT FROM n.property_sequence_number)
SELECT state_fips, trans_id, property_sequence_number, change, CASE WHEN change = 'changed' THEN columns ELSE [] END AS changed_columns
FROM matched WHERE change <> 'changed' OR len(columns) > 0"""

LOAN_REFINANCING_RATE_SQL = f"""WITH {_FOLLOWED_CTES},
held AS (SELECT f.*, coalesce(end_day, until) AS last_day FROM followed f JOIN until USING (state_fips) WHERE class = 'D'),
owners AS (
  SELECT state_fips, unnest(range(year(day), year(last_day) + 1))::INTEGER AS year FROM held),
loans AS (
  SELECT h.state_fips, year(l.day)::INTEGER AS year, count(*) AS n FROM held h JOIN dated l
    ON l.state_fips = h.state_fips AND l.import_parcel_id = h.import_parcel_id AND l.class IN ('H', 'M')
    AND l.day > h.day AND (h.end_day IS NULL OR l.day < h.end_day)
  GROUP BY ALL)
SELECT state_fips, year, count(*) AS n_owners, coalesce(any_value(n), 0) AS n_new_mortgages, coalesce(any_value(n), 0) / count(*) AS rate
FROM owners LEFT JOIN loans USING (state_fips, year) GROUP BY state_fips, year"""

FLIPPED_HOMES_SQL = f"""SELECT state_fips, year(strptime(second_date, '%Y-%m-%d'))::INTEGER AS year, count(*) AS n_flips,
  avg((second_price - first_price)::DOUBLE) AS mean_gain, median((second_price - first_price)::DOUBLE) AS median_gain
FROM ({REPEAT_SALES_PAIRS_SQL})
WHERE first_date <> '1899-12-30' AND second_date <> '1899-12-30'
  AND date_diff('day', strptime(first_date, '%Y-%m-%d'), strptime(second_date, '%Y-%m-%d')) BETWEEN 0 AND 365
GROUP BY ALL"""

ORACLE_SQL = {
    "hedonics_release_changes": HEDONICS_RELEASE_CHANGES_SQL,
}
