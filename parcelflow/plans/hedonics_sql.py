"""The hedonics job stated as plain SQL over the stored tables.

Each constant is one self-contained query (DuckDB dialect) over tables named
as stored (``assessor_main``, ``transfer_property`` ...). They restate what the
DataFrame jobs in ``hedonics`` compute, row for row, and serve as the test
oracle of those jobs. The common steps are written once as CTE text and
composed below.
"""

from __future__ import annotations

# Residential land-use codes and counted floor-area kinds, as SQL lists.
RESIDENTIAL_SQL = "('RR101','RR999','RR104','RR105','RR106','RR107','RR108','RR109','RR113','RR116','RR119','RR120')"
AREA_KINDS_SQL = "('BAL','BAF','BAE','BAG','BAJ','BAT','BLF')"
DATA_CLASSES_SQL = "('D','F','H','M')"

PARCEL_COLS = (
    "row_id, import_parcel_id, load_id, fips, state, county, property_full_street_address, "
    "property_house_number, property_house_number_ext, property_street_pre_directional, "
    "property_street_name, property_street_suffix, property_street_post_directional, property_city, "
    "property_state, property_zip, property_building_number, property_address_unit_designator, "
    "property_address_unit_number, property_address_latitude, property_address_longitude, "
    "property_address_census_tract_and_block, no_of_buildings, lot_size_acres, lot_size_square_feet, "
    "tax_amount, tax_year"
)
BUILDING_REST = (
    "no_of_units, year_built, effective_year_built, year_remodeled, no_of_stories, story_type_stnd_code, "
    "total_rooms, total_bedrooms, full_bath, three_quarter_bath, half_bath, quarter_bath, "
    "heating_type_or_system_stnd_code, property_land_use_stnd_code, water_stnd_code"
)
TRANSACTION_REST = (
    "recording_date, document_date, signature_date, effective_date, sales_price_amount, loan_amount, "
    "sales_price_amount_stnd_code, loan_amount_stnd_code, data_class_stnd_code, document_type_stnd_code, "
    "partial_interest_transfer_stnd_code, intra_family_transfer_flag, transfer_tax_exempt_flag, "
    "property_use_stnd_code, assessment_land_use_stnd_code, occupancy_status_stnd_code"
)


def latest_sql(table: str, keys: str) -> str:
    """Rows of ``table`` that are current per ``keys`` (plus state)."""
    return (
        f"SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY state_fips, {keys} "
        f"ORDER BY load_id DESC NULLS LAST, line_no DESC) AS _r FROM {table}) WHERE _r = 1"
    )


def valid_date_sql(c: str) -> str:
    """Whether text ``c`` is a valid yyyy-MM-dd date."""
    return f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"


def year_sql(c: str) -> str:
    """Year of a valid text date, else null."""
    return f"(CASE WHEN {valid_date_sql(c)} THEN year(strptime({c}, '%Y-%m-%d')) END)"


LATEST_PARCEL_CTE = f"latest_parcel AS ({latest_sql('assessor_main', 'import_parcel_id')})"
LATEST_LINK_CTE = f"latest_link AS ({latest_sql('transfer_property', 'trans_id, property_sequence_number')})"
LATEST_TRANSACTION_CTE = f"latest_transaction AS ({latest_sql('transfer_main', 'trans_id')})"
AREA_CTE = (
    "area AS (SELECT state_fips, row_id, building_or_improvement_number, max(building_area_sq_ft) AS sqfeet "
    f"FROM assessor_area WHERE building_area_stnd_code IN {AREA_KINDS_SQL} "
    "GROUP BY state_fips, row_id, building_or_improvement_number)"
)
ATTRIBUTES_CTES = f"""{LATEST_PARCEL_CTE},
{AREA_CTE},
attributes AS (
  SELECT p.state_fips, p.row_id, b.building_or_improvement_number,
         {', '.join('p.' + c.strip() for c in PARCEL_COLS.split(',') if c.strip() != 'row_id')},
         {', '.join('b.' + c.strip() for c in BUILDING_REST.split(','))},
         a.sqfeet
  FROM latest_parcel p
  JOIN assessor_building b ON b.state_fips = p.state_fips AND b.row_id = p.row_id
  LEFT JOIN area a ON a.state_fips = b.state_fips AND a.row_id = b.row_id
       AND a.building_or_improvement_number = b.building_or_improvement_number
  WHERE b.property_land_use_stnd_code IN {RESIDENTIAL_SQL})"""
CLEAN_CTES = f"""{LATEST_LINK_CTE},
multi AS (SELECT DISTINCT state_fips, trans_id FROM latest_link WHERE property_sequence_number > 1),
single AS (
  SELECT l.state_fips, l.trans_id, l.property_sequence_number, l.import_parcel_id FROM latest_link l
  WHERE NOT EXISTS (SELECT 1 FROM multi m WHERE m.state_fips = l.state_fips AND m.trans_id = l.trans_id)),
{LATEST_TRANSACTION_CTE},
clean AS (
  SELECT s.state_fips, s.trans_id, s.property_sequence_number, s.import_parcel_id,
         {', '.join('t.' + c.strip() for c in TRANSACTION_REST.split(','))}
  FROM single s JOIN latest_transaction t ON t.state_fips = s.state_fips AND t.trans_id = s.trans_id
  WHERE t.data_class_stnd_code IN {DATA_CLASSES_SQL})"""
HEDONICS_CTES = f"""{ATTRIBUTES_CTES},
{CLEAN_CTES},
hedonics AS (
  SELECT c.state_fips, c.import_parcel_id, c.trans_id, c.property_sequence_number,
         {', '.join('c.' + c.strip() for c in TRANSACTION_REST.split(','))},
         a.* EXCLUDE (state_fips, import_parcel_id)
  FROM clean c JOIN attributes a ON a.state_fips = c.state_fips AND a.import_parcel_id = c.import_parcel_id)"""

LATEST_PARCEL_SQL = f"WITH {LATEST_PARCEL_CTE} SELECT * FROM latest_parcel"
LATEST_LINK_SQL = f"WITH {LATEST_LINK_CTE} SELECT * FROM latest_link"
LATEST_TRANSACTION_SQL = f"WITH {LATEST_TRANSACTION_CTE} SELECT * FROM latest_transaction"
RESIDENTIAL_BUILDINGS_SQL = f"SELECT * FROM assessor_building WHERE property_land_use_stnd_code IN {RESIDENTIAL_SQL}"
MAX_BUILDING_AREA_SQL = f"WITH {AREA_CTE} SELECT * FROM area"
MULTI_PARCEL_TRANSACTION_IDS_SQL = (
    f"WITH {LATEST_LINK_CTE} SELECT DISTINCT state_fips, trans_id FROM latest_link WHERE property_sequence_number > 1"
)
SINGLE_PARCEL_LINKS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM single"
CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM clean"
PROPERTY_ATTRIBUTES_SQL = f"WITH {ATTRIBUTES_CTES} SELECT * FROM attributes"
HEDONICS_SQL = f"WITH {HEDONICS_CTES} SELECT * FROM hedonics"
PARCEL_BUILDING_VERSIONS_SQL = f"""
SELECT m.state_fips, m.row_id, {', '.join('m.' + c.strip() for c in PARCEL_COLS.split(',') if c.strip() != 'row_id')},
       b.building_or_improvement_number, {', '.join('b.' + c.strip() for c in BUILDING_REST.split(','))}
FROM assessor_main m JOIN assessor_building b ON b.state_fips = m.state_fips AND b.row_id = m.row_id
WHERE b.property_land_use_stnd_code IN {RESIDENTIAL_SQL}"""
HEDONICS_BY_TRANSACTION_SQL = f"""WITH {HEDONICS_CTES}
SELECT state_fips, trans_id, property_sequence_number, any_value(import_parcel_id) AS import_parcel_id,
       any_value(recording_date) AS recording_date, any_value(sales_price_amount) AS sales_price_amount,
       any_value(data_class_stnd_code) AS data_class_stnd_code, count(*) AS n_buildings,
       sum(sqfeet) AS total_sqfeet, min(CASE WHEN year_built > 0 THEN year_built END) AS min_year_built
FROM hedonics GROUP BY state_fips, trans_id, property_sequence_number"""
TYPED_TRANSACTION_DATES_SQL = f"""WITH {LATEST_TRANSACTION_CTE}
SELECT * REPLACE (
  {', '.join(f"CASE WHEN {valid_date_sql(c)} THEN CAST(strptime({c}, '%Y-%m-%d') AS DATE) END AS {c}" for c in ('recording_date', 'document_date', 'signature_date', 'effective_date'))})
FROM latest_transaction"""

PROJECT_PARCELS_SQL = f"SELECT state_fips, {PARCEL_COLS} FROM assessor_main"
PROJECT_BUILDINGS_SQL = f"SELECT state_fips, row_id, building_or_improvement_number, {BUILDING_REST} FROM assessor_building"
PROJECT_LINKS_SQL = "SELECT state_fips, trans_id, property_sequence_number, load_id, import_parcel_id FROM transfer_property"
PROJECT_TRANSACTIONS_SQL = (
    "SELECT state_fips, trans_id, load_id, recording_date, document_date, signature_date, effective_date, "
    "sales_price_amount, loan_amount, sales_price_amount_stnd_code, loan_amount_stnd_code, data_class_stnd_code, "
    "document_type_stnd_code, partial_interest_transfer_stnd_code, intra_family_transfer_flag, "
    "transfer_tax_exempt_flag, property_use_stnd_code, assessment_land_use_stnd_code, occupancy_status_stnd_code "
    "FROM transfer_main"
)
FILTER_AREA_CODES_SQL = f"SELECT * FROM assessor_area WHERE building_area_stnd_code IN {AREA_KINDS_SQL}"
FILTER_DATA_CLASS_SQL = f"WITH {LATEST_TRANSACTION_CTE} SELECT * FROM latest_transaction WHERE data_class_stnd_code IN {DATA_CLASSES_SQL}"
FILTER_EXTRA_PARCELS_SQL = f"WITH {LATEST_LINK_CTE} SELECT * FROM latest_link WHERE property_sequence_number > 1"
JOIN_PARCEL_BUILDINGS_SQL = f"""WITH {LATEST_PARCEL_CTE}
SELECT p.state_fips, p.row_id, {', '.join('p.' + c.strip() for c in PARCEL_COLS.split(',') if c.strip() != 'row_id')},
       b.building_or_improvement_number, {', '.join('b.' + c.strip() for c in BUILDING_REST.split(','))}
FROM latest_parcel p JOIN assessor_building b ON b.state_fips = p.state_fips AND b.row_id = p.row_id
WHERE b.property_land_use_stnd_code IN {RESIDENTIAL_SQL}"""

# Attributes of every assessor record version, keyed by its row_id.
VERSION_ATTRIBUTES_CTE = ATTRIBUTES_CTES.replace("attributes AS (", "version_attributes AS (").replace(
    "FROM latest_parcel p", "FROM assessor_main p"
)
TIME_CONSISTENT_HEDONICS_SQL = f"""WITH {CLEAN_CTES},
{VERSION_ATTRIBUTES_CTE},
versions AS ({latest_sql("(SELECT * FROM assessor_main WHERE import_parcel_id IS NOT NULL AND load_id IS NOT NULL)", "import_parcel_id, load_id")}),
sales AS (SELECT *, strptime(recording_date, '%Y-%m-%d') AS day FROM clean WHERE {valid_date_sql('recording_date')}),
picked AS (
  SELECT s.*, (
    SELECT v.row_id FROM versions v JOIN assessor_loads l ON l.load_id = v.load_id
    WHERE v.state_fips = s.state_fips AND v.import_parcel_id = s.import_parcel_id AND strptime(l.delivery_date, '%Y-%m-%d') <= s.day
    ORDER BY v.load_id DESC LIMIT 1) AS _row
  FROM sales s)
SELECT k.state_fips, a.import_parcel_id, k.trans_id, k.property_sequence_number,
       {', '.join('k.' + c.strip() for c in TRANSACTION_REST.split(','))},
       a.row_id, a.building_or_improvement_number, a.load_id, a.fips, a.property_full_street_address, a.property_zip,
       a.tax_amount, a.tax_year, {', '.join('a.' + c.strip() for c in BUILDING_REST.split(','))}, a.sqfeet
FROM picked k JOIN version_attributes a ON a.state_fips = k.state_fips AND a.row_id = k._row"""

HEDONICS_NULL_SAFE_SQL = HEDONICS_SQL.replace(
    "AND a.building_or_improvement_number = b.building_or_improvement_number",
    "AND a.building_or_improvement_number IS NOT DISTINCT FROM b.building_or_improvement_number",
).replace(
    "AND a.import_parcel_id = c.import_parcel_id", "AND a.import_parcel_id IS NOT DISTINCT FROM c.import_parcel_id"
)

ORACLE_SQL = {
    "time_consistent_hedonics": TIME_CONSISTENT_HEDONICS_SQL,
    "hedonics_null_safe": HEDONICS_NULL_SAFE_SQL,
    "project_parcels": PROJECT_PARCELS_SQL,
    "project_buildings": PROJECT_BUILDINGS_SQL,
    "project_links": PROJECT_LINKS_SQL,
    "project_transactions": PROJECT_TRANSACTIONS_SQL,
    "filter_area_codes": FILTER_AREA_CODES_SQL,
    "filter_data_class": FILTER_DATA_CLASS_SQL,
    "filter_extra_parcels": FILTER_EXTRA_PARCELS_SQL,
    "join_parcel_buildings": JOIN_PARCEL_BUILDINGS_SQL,
    "write_by_state": HEDONICS_SQL,
    "hedonics": HEDONICS_SQL,
    "property_attributes": PROPERTY_ATTRIBUTES_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "latest_parcel": LATEST_PARCEL_SQL,
    "latest_link": LATEST_LINK_SQL,
    "latest_transaction": LATEST_TRANSACTION_SQL,
    "residential_buildings": RESIDENTIAL_BUILDINGS_SQL,
    "max_building_area": MAX_BUILDING_AREA_SQL,
    "single_parcel_links": SINGLE_PARCEL_LINKS_SQL,
    "multi_parcel_transaction_ids": MULTI_PARCEL_TRANSACTION_IDS_SQL,
    "parcel_building_versions": PARCEL_BUILDING_VERSIONS_SQL,
    "hedonics_by_transaction": HEDONICS_BY_TRANSACTION_SQL,
    "typed_transaction_dates": TYPED_TRANSACTION_DATES_SQL,
    "latest_transaction_streaming": LATEST_TRANSACTION_SQL,
    "current_parcel_upsert": LATEST_PARCEL_SQL,
    "sort_by_keys": PROPERTY_ATTRIBUTES_SQL
    + " ORDER BY state_fips NULLS FIRST, import_parcel_id NULLS FIRST, row_id NULLS FIRST,"
    " building_or_improvement_number NULLS FIRST",
}
