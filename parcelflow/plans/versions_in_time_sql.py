"""The county floor-area rules stated as plain SQL over the stored tables (DuckDB dialect).

The time-consistent hedonics statement lives with the other hedonics statements.
"""

from __future__ import annotations

from parcelflow.plans.hedonics_sql import AREA_KINDS_SQL

COUNTY_SPECIFIC_FLOOR_AREA_SQL = f"""
WITH buildings AS (SELECT DISTINCT state_fips, row_id, building_or_improvement_number AS n FROM assessor_building),
placed AS (SELECT b.*, (SELECT max(fips) FROM assessor_main m WHERE m.state_fips = b.state_fips AND m.row_id = b.row_id) AS fips FROM buildings b)
SELECT p.state_fips, p.row_id, p.n AS building_or_improvement_number, p.fips, (
  SELECT max(a.building_area_sq_ft) FROM assessor_area a
  WHERE a.state_fips = p.state_fips AND a.row_id = p.row_id AND a.building_or_improvement_number = p.n
    AND CASE WHEN EXISTS (SELECT 1 FROM county_area_rules r WHERE r.fips = p.fips)
             THEN EXISTS (SELECT 1 FROM county_area_rules r WHERE r.fips = p.fips AND r.building_area_stnd_code = a.building_area_stnd_code)
             ELSE a.building_area_stnd_code IN {AREA_KINDS_SQL} END) AS sqfeet
FROM placed p"""

ORACLE_SQL = {"county_specific_floor_area": COUNTY_SPECIFIC_FLOOR_AREA_SQL}
