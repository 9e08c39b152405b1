"""The data-quality reports stated as plain SQL over the stored tables (DuckDB dialect).

Each constant restates one report of ``quality`` row for row and serves as its
test oracle.
"""

from __future__ import annotations

from parcelflow.functions.codes import SOURCE_TABLES
from parcelflow.plans.hedonics import HEDONICS_COLUMNS
from parcelflow.plans.hedonics_sql import AREA_KINDS_SQL, ATTRIBUTES_CTES, CLEAN_CTES, HEDONICS_CTES

# Record keys of the versioned tables, and the key columns of every source table.
VERSIONED_KEYS = {
    "assessor_main": "import_parcel_id",
    "transfer_property": "trans_id, property_sequence_number",
    "transfer_main": "trans_id",
}
TABLE_KEYS = {
    "assessor_main": ("import_parcel_id",),
    "assessor_building": ("row_id", "building_or_improvement_number"),
    "assessor_area": ("row_id", "building_or_improvement_number"),
    "transfer_property": ("trans_id", "property_sequence_number"),
    "transfer_main": ("trans_id",),
}
SHAPE_TABLES = SOURCE_TABLES + ("raw_lines", "file_layout", "state_codes")


def _ranked(table: str, keys: str) -> str:
    return (
        f"SELECT *, row_number() OVER (PARTITION BY state_fips, {keys} "
        f"ORDER BY load_id DESC NULLS LAST, line_no DESC) AS _r FROM {table}"
    )


KEY_UNIQUENESS_SQL = """
SELECT state_fips, count(*) AS n_rows,
       count(DISTINCT import_parcel_id) + max(CASE WHEN import_parcel_id IS NULL THEN 1 ELSE 0 END) AS n_keys,
       count(*) = count(DISTINCT import_parcel_id) + max(CASE WHEN import_parcel_id IS NULL THEN 1 ELSE 0 END) AS is_unique
FROM assessor_main GROUP BY state_fips"""

DUPLICATE_KEYS_SQL = """
SELECT state_fips, import_parcel_id, count(*) AS n_rows FROM assessor_main
GROUP BY state_fips, import_parcel_id HAVING count(*) > 1"""

DUPLICATE_PARCEL_VERSIONS_SQL = """
SELECT * EXCLUDE (_n) FROM (
  SELECT *, count(*) OVER (PARTITION BY state_fips, import_parcel_id) AS _n FROM assessor_main) WHERE _n > 1"""

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS n_columns"
    for t in SHAPE_TABLES
)


def _quality_sql(table: str, keys: tuple[str, ...]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key = f"({', '.join(keys)})" if len(keys) > 1 else keys[0]
    distinct = (
        f"count(DISTINCT {key})"
        if len(keys) > 1
        else f"count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END)"
    )
    exclude = " EXCLUDE (line_no)" if table in VERSIONED_KEYS else ""
    return f"""SELECT '{table}' AS table_name, a.state_fips, a.n_rows, a.n_null_key, a.n_distinct_keys,
       a.n_rows - d.n_distinct_rows AS n_copies
FROM (SELECT state_fips, count(*) AS n_rows, count_if({any_null}) AS n_null_key, {distinct} AS n_distinct_keys
      FROM {table} GROUP BY state_fips) a
JOIN (SELECT state_fips, count(*) AS n_distinct_rows FROM (SELECT DISTINCT *{exclude} FROM {table}) GROUP BY state_fips) d
  ON d.state_fips = a.state_fips"""


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(t, k) for t, k in TABLE_KEYS.items())

VERSION_CHURN_BY_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, load_id, count(*) AS n_rows, count_if(_r = 1) AS n_current, "
    f"count(*) - count_if(_r = 1) AS n_superseded FROM ({_ranked(t, k)}) GROUP BY load_id"
    for t, k in VERSIONED_KEYS.items()
)

LOAD_DELTA_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, load_id, count_if(load_id = _first) AS n_new, "
    f"count_if(load_id > _first) AS n_updates FROM (SELECT load_id, min(load_id) OVER "
    f"(PARTITION BY state_fips, {k}) AS _first FROM {t}) WHERE load_id IS NOT NULL GROUP BY load_id"
    for t, k in VERSIONED_KEYS.items()
)

ORPHAN_TRANSACTIONS_SQL = f"""WITH {ATTRIBUTES_CTES},
{CLEAN_CTES}
SELECT * FROM clean c WHERE NOT EXISTS (
  SELECT 1 FROM attributes a WHERE a.state_fips = c.state_fips AND a.import_parcel_id = c.import_parcel_id)"""

PARCELS_WITHOUT_SALES_SQL = f"""WITH {ATTRIBUTES_CTES},
{CLEAN_CTES}
SELECT state_fips, import_parcel_id, count(*) AS n_buildings FROM attributes a
WHERE import_parcel_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clean c WHERE c.state_fips = a.state_fips AND c.import_parcel_id = a.import_parcel_id)
GROUP BY state_fips, import_parcel_id"""

HEDONICS_NULL_PROFILE_SQL = f"WITH {HEDONICS_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT state_fips, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null "
    f"FROM hedonics GROUP BY state_fips"
    for c in HEDONICS_COLUMNS
    if c != "state_fips"
)

AREA_CODE_COVERAGE_SQL = f"""
SELECT state_fips, building_area_stnd_code, count(*) AS n_rows,
       count(DISTINCT (row_id, building_or_improvement_number)) AS n_buildings,
       coalesce(building_area_stnd_code IN {AREA_KINDS_SQL}, false) AS listed
FROM assessor_area GROUP BY state_fips, building_area_stnd_code"""

BUILDING_NUMBER_FREQUENCY_SQL = f"""
SELECT state_fips, building_or_improvement_number, count(*) AS n_rows FROM assessor_area
WHERE building_area_stnd_code IN {AREA_KINDS_SQL} AND building_or_improvement_number IS NOT NULL
GROUP BY state_fips, building_or_improvement_number"""

PARCEL_VERSION_CHANGES_SQL = f"""WITH r AS ({_ranked('assessor_main', 'import_parcel_id')}),
n AS (SELECT state_fips, import_parcel_id, count(*) AS n_versions FROM assessor_main
      WHERE import_parcel_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT n.state_fips, n.import_parcel_id, n.n_versions,
       a.property_full_street_address IS DISTINCT FROM b.property_full_street_address AS address_changed,
       a.tax_amount IS DISTINCT FROM b.tax_amount AS tax_changed
FROM n JOIN r a ON a.state_fips = n.state_fips AND a.import_parcel_id = n.import_parcel_id AND a._r = 1
       JOIN r b ON b.state_fips = n.state_fips AND b.import_parcel_id = n.import_parcel_id AND b._r = 2"""

LINK_PARCEL_REASSIGNMENTS_SQL = f"""WITH r AS ({_ranked('transfer_property', 'trans_id, property_sequence_number')})
SELECT a.state_fips, a.trans_id, a.property_sequence_number, b.import_parcel_id AS previous_parcel_id,
       a.import_parcel_id AS current_parcel_id
FROM r a JOIN r b ON b.state_fips = a.state_fips AND b.trans_id IS NOT DISTINCT FROM a.trans_id
   AND b.property_sequence_number IS NOT DISTINCT FROM a.property_sequence_number AND b._r = 2
WHERE a._r = 1 AND a.import_parcel_id IS DISTINCT FROM b.import_parcel_id"""

MISSING_STATES_SQL = """
SELECT state_abbr, state_fips FROM state_codes WHERE state_fips NOT IN (
  SELECT state_fips FROM assessor_main UNION SELECT state_fips FROM assessor_building
  UNION SELECT state_fips FROM assessor_area UNION SELECT state_fips FROM transfer_property
  UNION SELECT state_fips FROM transfer_main UNION SELECT split_part(path, '/', 1) FROM raw_lines)"""

HEDONICS_STATE_SUMMARY_SQL = f"""WITH {HEDONICS_CTES}
SELECT h.state_fips, any_value(s.state_abbr) AS state_abbr, count(*) AS n_rows,
       count(DISTINCT h.trans_id) AS n_transactions, count(DISTINCT h.import_parcel_id) AS n_parcels,
       count(DISTINCT (h.row_id, h.building_or_improvement_number)) AS n_buildings
FROM hedonics h LEFT JOIN state_codes s ON s.state_fips = h.state_fips GROUP BY h.state_fips"""

LOOKUP_STATE_CODES_SQL = """
WITH present AS (
  SELECT state_fips FROM assessor_main UNION SELECT state_fips FROM assessor_building
  UNION SELECT state_fips FROM assessor_area UNION SELECT state_fips FROM transfer_property
  UNION SELECT state_fips FROM transfer_main)
SELECT p.state_fips, s.state_abbr FROM present p LEFT JOIN state_codes s ON s.state_fips = p.state_fips"""

ORACLE_SQL = {
    "lookup_state_codes": LOOKUP_STATE_CODES_SQL,
    "key_uniqueness": KEY_UNIQUENESS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "duplicate_parcel_versions": DUPLICATE_PARCEL_VERSIONS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "version_churn_by_load": VERSION_CHURN_BY_LOAD_SQL,
    "load_delta_summary": LOAD_DELTA_SUMMARY_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "parcels_without_sales": PARCELS_WITHOUT_SALES_SQL,
    "hedonics_null_profile": HEDONICS_NULL_PROFILE_SQL,
    "area_code_coverage": AREA_CODE_COVERAGE_SQL,
    "building_number_frequency": BUILDING_NUMBER_FREQUENCY_SQL,
    "parcel_version_changes": PARCEL_VERSION_CHANGES_SQL,
    "link_parcel_reassignments": LINK_PARCEL_REASSIGNMENTS_SQL,
    "missing_states": MISSING_STATES_SQL,
    "hedonics_state_summary": HEDONICS_STATE_SUMMARY_SQL,
}
