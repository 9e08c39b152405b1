"""Code lists and column lists of the hedonics job.

The code lists are defaults; every function that filters on them takes the list
as an argument so a caller can study another selection.
"""

from __future__ import annotations

# Land-use codes of the residential buildings studied: single-family, inferred
# single-family, townhouse, cluster home, condominium, cooperative, row house,
# planned unit development, bungalow, patio home, garden home, landominium.
# Rural residence (RR102) is deliberately left out.
RESIDENTIAL_USES = (
    "RR101", "RR999", "RR104", "RR105", "RR106", "RR107",
    "RR108", "RR109", "RR113", "RR116", "RR119", "RR120",
)

# Floor-area kinds that count toward a building's area: living, finished,
# effective, gross, adjusted, total, finished living.
AREA_KINDS = ("BAL", "BAF", "BAE", "BAG", "BAJ", "BAT", "BLF")

# Transaction data classes kept: deed transfer, foreclosure, and the two
# mortgage classes.
DATA_CLASSES = ("D", "F", "H", "M")

# The deed-transfer class used by the price studies.
DEED = "D"

# Foreclosure class.
FORECLOSURE = "F"

# Version column and the file-position tie-breaker of every versioned table.
VERSION = "load_id"
FILE_ORDER = "line_no"

# Columns of the current assessor record carried into the attributes.
PARCEL_COLUMNS = (
    "row_id", "import_parcel_id", "load_id", "fips", "state", "county",
    "property_full_street_address", "property_house_number",
    "property_house_number_ext", "property_street_pre_directional",
    "property_street_name", "property_street_suffix",
    "property_street_post_directional", "property_city", "property_state",
    "property_zip", "property_building_number",
    "property_address_unit_designator", "property_address_unit_number",
    "property_address_latitude", "property_address_longitude",
    "property_address_census_tract_and_block", "no_of_buildings",
    "lot_size_acres", "lot_size_square_feet", "tax_amount", "tax_year",
)

# Columns of a building row carried into the attributes.
BUILDING_COLUMNS = (
    "row_id", "building_or_improvement_number", "no_of_units", "year_built",
    "effective_year_built", "year_remodeled", "no_of_stories",
    "story_type_stnd_code", "total_rooms", "total_bedrooms", "full_bath",
    "three_quarter_bath", "half_bath", "quarter_bath",
    "heating_type_or_system_stnd_code", "property_land_use_stnd_code",
    "water_stnd_code",
)

# Columns that tie a transaction to a parcel.
LINK_COLUMNS = ("trans_id", "property_sequence_number", "load_id", "import_parcel_id")

# Columns of a recorded transaction carried into the clean transactions.
TRANSACTION_COLUMNS = (
    "trans_id", "load_id", "recording_date", "document_date", "signature_date",
    "effective_date", "sales_price_amount", "loan_amount",
    "sales_price_amount_stnd_code", "loan_amount_stnd_code",
    "data_class_stnd_code", "document_type_stnd_code",
    "partial_interest_transfer_stnd_code", "intra_family_transfer_flag",
    "transfer_tax_exempt_flag", "property_use_stnd_code",
    "assessment_land_use_stnd_code", "occupancy_status_stnd_code",
)

# The four transaction date columns, delivered as yyyy-MM-dd text.
DATE_COLUMNS = ("recording_date", "document_date", "signature_date", "effective_date")

# Partition column of every table; ids are only meaningful inside one state.
STATE = "state_fips"

# The five typed source tables.
SOURCE_TABLES = (
    "assessor_main", "assessor_building", "assessor_area",
    "transfer_property", "transfer_main",
)

# Declared types of the delivered fields, by name. Any field not listed is text.
# Identifiers that look numeric (FIPS, ZIP, census block) stay text so that
# leading zeros survive.
INT_FIELDS = (
    "building_or_improvement_number", "no_of_units", "year_built", "effective_year_built",
    "year_remodeled", "total_rooms", "total_bedrooms", "full_bath", "three_quarter_bath",
    "half_bath", "quarter_bath", "no_of_buildings", "tax_year", "property_sequence_number",
)
BIGINT_FIELDS = ("import_parcel_id", "load_id", "trans_id")
DOUBLE_FIELDS = (
    "no_of_stories", "property_address_latitude", "property_address_longitude",
    "lot_size_acres", "lot_size_square_feet", "building_area_sq_ft",
)
MONEY_FIELDS = ("tax_amount", "sales_price_amount", "loan_amount")
MONEY_TYPE = "decimal(19,4)"


def declared_type(field: str) -> str:
    """Spark SQL type of a delivered field."""
    if field in INT_FIELDS:
        return "int"
    if field in BIGINT_FIELDS:
        return "bigint"
    if field in DOUBLE_FIELDS:
        return "double"
    if field in MONEY_FIELDS:
        return MONEY_TYPE
    return "string"


# Delivered files: (folder under the state, file name) -> (layout dataset, layout table).
DELIVERED_FILES = {
    ("assessor", "Main.txt"): ("assessor", "main"),
    ("assessor", "Building.txt"): ("assessor", "building"),
    ("assessor", "BuildingAreas.txt"): ("assessor", "building_areas"),
    ("transaction", "PropertyInfo.txt"): ("transaction", "property_info"),
    ("transaction", "Main.txt"): ("transaction", "main"),
}

# Typed table each delivered file becomes.
TYPED_TABLE_OF = {
    ("assessor", "main"): "assessor_main",
    ("assessor", "building"): "assessor_building",
    ("assessor", "building_areas"): "assessor_area",
    ("transaction", "property_info"): "transfer_property",
    ("transaction", "main"): "transfer_main",
}
