"""The delivered-file scans stated as plain SQL over ``raw_lines`` and ``file_layout`` (DuckDB dialect).

Each constant restates one scan of ``delimited`` row for row and serves as its
test oracle.
"""

from __future__ import annotations

# Text with NUL characters deleted and one trailing carriage return removed.
CLEAN_TEXT = "regexp_replace(replace(line, chr(0), ''), '\\r$', '')"
# Fields of the cleaned text: split on '|', empty and 'NA' become null.
FIELDS = "list_transform(string_split(_text, '|'), lambda x: CASE WHEN x = '' OR x = 'NA' THEN NULL ELSE x END)"
# Layout dataset and table of a delivered path.
PATH_DATASET = "split_part(path, '/', 2)"
PATH_TABLE = (
    "CASE split_part(path, '/', 3) WHEN 'Main.txt' THEN 'main' WHEN 'Building.txt' THEN 'building' "
    "WHEN 'BuildingAreas.txt' THEN 'building_areas' WHEN 'PropertyInfo.txt' THEN 'property_info' END"
)

PARSED_CTE = f"""cleaned AS (SELECT path, line_no, line, {CLEAN_TEXT} AS _text FROM raw_lines),
parsed AS (
  SELECT c.path, c.line_no, c.line, split_part(c.path, '/', 1) AS state_fips, {FIELDS} AS fields,
         len(string_split(c._text, '|')) AS n_fields, s.n_expected, s.dataset, s.table_name
  FROM cleaned c LEFT JOIN (SELECT dataset, table_name, count(*)::INTEGER AS n_expected FROM file_layout GROUP BY ALL) s
    ON s.dataset = {PATH_DATASET.replace('path', 'c.path')} AND s.table_name = {PATH_TABLE.replace('path', 'c.path')}
  WHERE c._text <> '')"""

SCAN_DELIMITED_SQL = f"""WITH cleaned AS (SELECT path, line_no, {CLEAN_TEXT} AS _text FROM raw_lines)
SELECT path, line_no, {FIELDS} AS fields FROM cleaned WHERE _text <> ''"""

RAW_LINE_QUARANTINE_SQL = f"""WITH {PARSED_CTE}
SELECT path, line_no, state_fips, n_fields::INTEGER AS n_fields, n_expected, line FROM parsed
WHERE n_expected IS NULL OR n_fields <> n_expected"""

SCAN_STATES_SQL = f"""WITH {PARSED_CTE}
SELECT state_fips, dataset, table_name, count(*) AS n_lines, count_if(n_fields = n_expected) AS n_parsed,
       count(*) - count_if(n_fields = n_expected) AS n_rejected
FROM parsed WHERE state_fips IN (SELECT state_fips FROM state_codes) GROUP BY ALL"""

LIMIT_ROWS_SQL = """
SELECT path, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no) AS _n FROM raw_lines) WHERE _n <= 100"""

SCAN_INFERRED_SQL = f"""WITH {PARSED_CTE},
cells AS (
  SELECT dataset, table_name, u.i::INTEGER AS ordinal, u.v
  FROM parsed, unnest(fields) WITH ORDINALITY AS u(v, i) WHERE n_fields = n_expected),
stats AS (
  SELECT dataset, table_name, ordinal, count(v) AS n_present,
         count_if(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS n_int,
         count_if(regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS n_dec
  FROM cells GROUP BY ALL)
SELECT l.dataset, l.table_name, l.field_name, l.ordinal::INTEGER AS ordinal,
       CASE WHEN coalesce(s.n_present, 0) = 0 THEN 'string' WHEN s.n_int = s.n_present THEN 'bigint'
            WHEN s.n_dec = s.n_present THEN 'double' ELSE 'string' END AS inferred_type
FROM file_layout l LEFT JOIN stats s ON s.dataset = l.dataset AND s.table_name = l.table_name AND s.ordinal = l.ordinal"""

# Fields of the delivered building file, in layout order, with their declared types.
BUILDING_FIELDS = (
    ("row_id", "string"), ("building_or_improvement_number", "int"), ("batch_id", "string"),
    ("no_of_units", "int"), ("year_built", "int"), ("effective_year_built", "int"), ("year_remodeled", "int"),
    ("no_of_stories", "double"), ("story_type_stnd_code", "string"), ("total_rooms", "int"),
    ("building_condition_stnd_code", "string"), ("total_bedrooms", "int"), ("full_bath", "int"),
    ("three_quarter_bath", "int"), ("half_bath", "int"), ("quarter_bath", "int"),
    ("heating_type_or_system_stnd_code", "string"), ("property_land_use_stnd_code", "string"),
    ("water_stnd_code", "string"),
)
INT_RE = "'[+-]?[0-9]+'"
FLOAT_RE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


# Fields of the delivered transaction file, in layout order, with their declared types.
TRANSACTION_FIELDS = (
    ("trans_id", "bigint"), ("batch_id", "string"), ("load_id", "bigint"), ("recording_date", "string"),
    ("document_date", "string"), ("signature_date", "string"), ("effective_date", "string"),
    ("sales_price_amount", "decimal"), ("recorder_book_number", "string"), ("loan_amount", "decimal"),
    ("sales_price_amount_stnd_code", "string"), ("loan_amount_stnd_code", "string"),
    ("data_class_stnd_code", "string"), ("document_type_stnd_code", "string"), ("document_number", "string"),
    ("partial_interest_transfer_stnd_code", "string"), ("intra_family_transfer_flag", "string"),
    ("transfer_tax_exempt_flag", "string"), ("property_use_stnd_code", "string"),
    ("assessment_land_use_stnd_code", "string"), ("occupancy_status_stnd_code", "string"),
)
DECIMAL_RE = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _field(name: str, dataset: str = "assessor", table: str = "building") -> str:
    return (
        f"fields[(SELECT ordinal FROM file_layout WHERE dataset = '{dataset}' AND table_name = '{table}' "
        f"AND field_name = '{name}')]"
    )


def _typed(name: str, kind: str, dataset: str = "assessor", table: str = "building") -> str:
    v = _field(name, dataset, table)
    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({v}, {INT_RE}) THEN TRY_CAST({v} AS BIGINT) END"
    if kind == "decimal":
        return f"CASE WHEN regexp_full_match({v}, {DECIMAL_RE}) THEN TRY_CAST({v} AS DECIMAL(19,4)) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({v}, {INT_RE}) THEN TRY_CAST({v} AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({v}, {FLOAT_RE}) THEN TRY_CAST({v} AS DOUBLE) END"
    return v


def _bad(name: str, kind: str, dataset: str = "assessor", table: str = "building") -> str:
    if kind == "string":
        return "false"
    return f"({_field(name, dataset, table)} IS NOT NULL AND ({_typed(name, kind, dataset, table)}) IS NULL)"


SCAN_WITH_LAYOUT_SQL = f"""WITH {PARSED_CTE}
SELECT state_fips, line_no, {', '.join(f'{_typed(n, k)} AS {n}' for n, k in BUILDING_FIELDS)}
FROM parsed
WHERE dataset = 'assessor' AND table_name = 'building' AND n_fields = n_expected
  AND NOT ({' OR '.join(_bad(n, k) for n, k in BUILDING_FIELDS)})"""

T = ("transaction", "main")
INGEST_RAW_FILES_SQL = f"""WITH {PARSED_CTE}
SELECT state_fips, line_no, {', '.join(f'{_typed(n, k, *T)} AS {n}' for n, k in TRANSACTION_FIELDS)}
FROM parsed
WHERE dataset = 'transaction' AND table_name = 'main' AND n_fields = n_expected
  AND NOT ({' OR '.join(_bad(n, k, *T) for n, k in TRANSACTION_FIELDS)})"""

ORACLE_SQL = {
    "ingest_raw_files": INGEST_RAW_FILES_SQL,
    "scan_with_layout": SCAN_WITH_LAYOUT_SQL,
    "scan_repartitioned": SCAN_WITH_LAYOUT_SQL,
    "scan_inferred": SCAN_INFERRED_SQL,
    "scan_delimited": SCAN_DELIMITED_SQL,
    "raw_line_quarantine": RAW_LINE_QUARANTINE_SQL,
    "scan_states": SCAN_STATES_SQL,
    "limit_rows": LIMIT_ROWS_SQL,
}
