"""The market studies stated as plain SQL over the stored tables (DuckDB dialect).

Each constant restates one study of ``market`` row for row and serves as its
test oracle. The approximate studies have no statement: their answers are
only bounded, not fixed.
"""

from __future__ import annotations

from parcelflow.plans.hedonics_sql import (
    CLEAN_CTES,
    HEDONICS_CTES,
    LATEST_PARCEL_CTE,
    LATEST_TRANSACTION_CTE,
    ATTRIBUTES_CTES,
    RESIDENTIAL_SQL,
    valid_date_sql,
    year_sql,
)

# Deed sales: clean transactions of class D with a positive price and a valid recording date.
DEED_CTE = (
    f"deed AS (SELECT *, {year_sql('recording_date')} AS year FROM clean "
    f"WHERE data_class_stnd_code = 'D' AND sales_price_amount > 0 AND {valid_date_sql('recording_date')})"
)
DEED_CTES = f"{CLEAN_CTES},\n{LATEST_PARCEL_CTE},\n{DEED_CTE}"
COUNTY_JOIN = "JOIN latest_parcel p ON p.state_fips = d.state_fips AND p.import_parcel_id = d.import_parcel_id"

COUNTY_PRICE_STATS_SQL = f"""WITH {DEED_CTES},
s AS (SELECT DISTINCT d.state_fips, d.trans_id, p.fips, d.year, d.sales_price_amount FROM deed d {COUNTY_JOIN})
SELECT fips, year, count(*) AS n_sales, avg(sales_price_amount::DOUBLE) AS mean_price,
       median(sales_price_amount::DOUBLE) AS median_price
FROM s GROUP BY fips, year"""

PRICE_PER_SQFT_BY_ZIP_YEAR_SQL = f"""WITH {HEDONICS_CTES},
t AS (SELECT state_fips, trans_id, property_sequence_number, any_value(recording_date) AS recording_date,
             any_value(sales_price_amount) AS sales_price_amount, any_value(data_class_stnd_code) AS data_class_stnd_code,
             any_value(property_zip) AS property_zip, sum(sqfeet) AS total_sqfeet
      FROM hedonics GROUP BY state_fips, trans_id, property_sequence_number)
SELECT state_fips, left(property_zip, 5) AS zip5, {year_sql('recording_date')} AS year, count(*) AS n_sales,
       median(sales_price_amount::DOUBLE / total_sqfeet) AS median_price_per_sqft
FROM t
WHERE data_class_stnd_code = 'D' AND sales_price_amount > 0 AND total_sqfeet > 0
  AND {valid_date_sql('recording_date')} AND length(property_zip) >= 5
GROUP BY ALL"""

MONTHLY_SALES_VOLUME_SQL = f"""WITH {CLEAN_CTES},
s AS (SELECT DISTINCT state_fips, trans_id, left(recording_date, 7) AS month, sales_price_amount FROM clean
      WHERE data_class_stnd_code = 'D' AND {valid_date_sql('recording_date')})
SELECT state_fips, month, count(*) AS n_transactions, count(sales_price_amount) AS n_priced,
       sum(sales_price_amount) AS total_price
FROM s GROUP BY state_fips, month"""

REPEAT_SALES_PAIRS_SQL = f"""WITH {DEED_CTES},
s AS (SELECT DISTINCT state_fips, import_parcel_id, trans_id, recording_date, sales_price_amount
      FROM deed WHERE import_parcel_id IS NOT NULL),
o AS (SELECT *, lead(trans_id) OVER w AS t2, lead(recording_date) OVER w AS d2, lead(sales_price_amount) OVER w AS p2
      FROM s WINDOW w AS (PARTITION BY state_fips, import_parcel_id ORDER BY recording_date, trans_id))
SELECT state_fips, import_parcel_id, trans_id AS first_trans_id, t2 AS second_trans_id,
       recording_date AS first_date, d2 AS second_date, sales_price_amount AS first_price, p2 AS second_price
FROM o WHERE t2 IS NOT NULL"""

LATEST_SALE_PER_PARCEL_SQL = f"""WITH {DEED_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY state_fips, import_parcel_id
                                   ORDER BY recording_date DESC, trans_id DESC) AS _r
      FROM deed WHERE import_parcel_id IS NOT NULL)
SELECT state_fips, import_parcel_id, trans_id, recording_date, sales_price_amount FROM r WHERE _r = 1"""

PARCEL_SALE_COUNTS_SQL = f"""WITH {CLEAN_CTES}
SELECT state_fips, import_parcel_id, count(DISTINCT trans_id) AS n_transactions,
       min(recording_date) AS first_recording_date, max(recording_date) AS last_recording_date
FROM clean WHERE import_parcel_id IS NOT NULL GROUP BY state_fips, import_parcel_id"""

RECORDING_LAG_BY_STATE_SQL = f"""WITH {LATEST_TRANSACTION_CTE},
l AS (SELECT state_fips, date_diff('day', strptime(document_date, '%Y-%m-%d'), strptime(recording_date, '%Y-%m-%d')) AS lag
      FROM latest_transaction WHERE {valid_date_sql('recording_date')} AND {valid_date_sql('document_date')})
SELECT state_fips, count(*) AS n, avg(lag)::DOUBLE AS mean_lag_days, max(lag)::INTEGER AS max_lag_days,
       count_if(lag > 365) AS n_over_365, count_if(lag < 0) AS n_negative
FROM l GROUP BY state_fips"""

LOAN_TO_PRICE_BY_YEAR_SQL = f"""WITH {CLEAN_CTES},
s AS (SELECT DISTINCT state_fips, trans_id, {year_sql('recording_date')} AS year, loan_amount, sales_price_amount
      FROM clean WHERE sales_price_amount > 0 AND loan_amount IS NOT NULL AND {valid_date_sql('recording_date')})
SELECT state_fips, year, count(*) AS n, avg(loan_amount::DOUBLE / sales_price_amount::DOUBLE) AS mean_ratio
FROM s GROUP BY state_fips, year"""

TAX_AMOUNT_BY_COUNTY_SQL = f"""WITH {LATEST_PARCEL_CTE}
SELECT fips, tax_year, count(*) AS n_parcels, sum(tax_amount) AS total_tax, median(tax_amount::DOUBLE) AS median_tax
FROM latest_parcel WHERE tax_amount IS NOT NULL AND tax_year IS NOT NULL GROUP BY fips, tax_year"""

TOP_COUNTIES_BY_SALES_SQL = f"""WITH {DEED_CTES},
s AS (SELECT DISTINCT d.state_fips, d.trans_id, p.fips FROM deed d {COUNTY_JOIN}),
c AS (SELECT state_fips, fips, count(*) AS n_sales FROM s GROUP BY state_fips, fips),
r AS (SELECT *, row_number() OVER (PARTITION BY state_fips ORDER BY n_sales DESC, fips ASC NULLS FIRST) AS rank FROM c)
SELECT state_fips, rank::INTEGER AS rank, fips, n_sales FROM r WHERE rank <= 3"""

FORECLOSURE_SHARE_BY_COUNTY_YEAR_SQL = f"""WITH {CLEAN_CTES},
{LATEST_PARCEL_CTE},
s AS (SELECT DISTINCT d.state_fips, d.trans_id, p.fips, {year_sql('d.recording_date')} AS year, d.data_class_stnd_code
      FROM clean d {COUNTY_JOIN} WHERE {valid_date_sql('d.recording_date')})
SELECT fips, year, count(*) AS n_transactions, count_if(data_class_stnd_code = 'F') AS n_foreclosures,
       count_if(data_class_stnd_code = 'F')::DOUBLE / count(*) AS share
FROM s GROUP BY fips, year"""

INTRA_FAMILY_SHARE_BY_STATE_SQL = f"""WITH {CLEAN_CTES},
s AS (SELECT DISTINCT state_fips, trans_id, intra_family_transfer_flag FROM clean WHERE data_class_stnd_code = 'D')
SELECT state_fips, count(*) AS n_deeds, count_if(coalesce(intra_family_transfer_flag = 'Y', false)) AS n_intra_family,
       count_if(coalesce(intra_family_transfer_flag = 'Y', false))::DOUBLE / count(*) AS share
FROM s GROUP BY state_fips"""

AGED_CTE = f"""aged AS (SELECT *, {year_sql('recording_date')} AS year,
       {year_sql('recording_date')} - year_built AS age FROM hedonics
  WHERE data_class_stnd_code = 'D' AND sales_price_amount > 0 AND {valid_date_sql('recording_date')} AND year_built > 0)"""

NEW_CONSTRUCTION_SALES_SQL = f"""WITH {HEDONICS_CTES},
{AGED_CTE}
SELECT state_fips, year, count(*) AS n_rows, count(DISTINCT trans_id) AS n_transactions
FROM aged WHERE age BETWEEN 0 AND 2 GROUP BY state_fips, year"""

SALES_BY_BUILDING_AGE_BAND_SQL = f"""WITH {HEDONICS_CTES},
{AGED_CTE}
SELECT state_fips, (floor(age / 10) * 10)::INTEGER AS band, count(*) AS n_rows,
       median(sales_price_amount::DOUBLE) AS median_price
FROM aged WHERE age >= 0 GROUP BY ALL"""

LAND_USE_MIX_BY_COUNTY_SQL = f"""WITH {LATEST_PARCEL_CTE}
SELECT p.fips, b.property_land_use_stnd_code, count(*) AS n_buildings,
       coalesce(b.property_land_use_stnd_code IN {RESIDENTIAL_SQL}, false) AS residential
FROM latest_parcel p JOIN assessor_building b ON b.state_fips = p.state_fips AND b.row_id = p.row_id
GROUP BY ALL"""

SALES_GRID_DENSITY_SQL = f"""WITH {DEED_CTES},
s AS (SELECT DISTINCT d.state_fips, d.trans_id,
             floor(p.property_address_latitude * 10)::INTEGER AS lat_cell,
             floor(p.property_address_longitude * 10)::INTEGER AS lon_cell
      FROM deed d {COUNTY_JOIN}
      WHERE p.property_address_latitude IS NOT NULL AND p.property_address_longitude IS NOT NULL
        AND p.property_address_latitude <> 0.0 AND p.property_address_longitude <> 0.0)
SELECT lat_cell, lon_cell, count(*) AS n_sales FROM s GROUP BY lat_cell, lon_cell"""

PARCELS_BY_CENSUS_TRACT_SQL = f"""WITH {ATTRIBUTES_CTES},
t AS (SELECT state_fips, row_id, left(property_address_census_tract_and_block, 11) AS tract FROM latest_parcel
      WHERE length(property_address_census_tract_and_block) >= 11)
SELECT t.tract, count(DISTINCT (t.state_fips, t.row_id)) AS n_parcels, count(a.row_id) AS n_residential_buildings
FROM t LEFT JOIN attributes a ON a.state_fips = t.state_fips AND a.row_id = t.row_id
GROUP BY t.tract"""

PRICE_OUTLIERS_SQL = f"""WITH {DEED_CTES},
s AS (SELECT DISTINCT state_fips, trans_id, year, sales_price_amount FROM deed),
b AS (SELECT state_fips, year, quantile_cont(sales_price_amount::DOUBLE, 0.01) AS low,
             quantile_cont(sales_price_amount::DOUBLE, 0.99) AS high FROM s GROUP BY state_fips, year)
SELECT s.state_fips, s.trans_id, s.year, s.sales_price_amount, b.low, b.high
FROM s JOIN b USING (state_fips, year)
WHERE s.sales_price_amount::DOUBLE < b.low OR s.sales_price_amount::DOUBLE > b.high"""

EFFECTIVE_TAX_RATE_STUDY_SQL = f"""WITH {DEED_CTES},
s AS (SELECT DISTINCT d.state_fips, d.trans_id, p.fips, p.tax_year, p.tax_amount, d.sales_price_amount
      FROM deed d {COUNTY_JOIN}
      WHERE p.tax_amount > 0 AND d.year BETWEEN p.tax_year - 1 AND p.tax_year),
r AS (SELECT *, tax_amount::DOUBLE / sales_price_amount::DOUBLE AS rate FROM s),
m AS (SELECT fips, tax_year, median(rate) AS median_rate FROM r GROUP BY fips, tax_year)
SELECT r.fips, r.tax_year, count(*) AS n_sales, any_value(m.median_rate) AS median_rate,
       100.0 * avg(abs(r.rate - m.median_rate)) / any_value(m.median_rate) AS cod,
       avg(r.rate) / (sum(r.tax_amount::DOUBLE) / sum(r.sales_price_amount::DOUBLE)) AS prd
FROM r JOIN m ON m.fips IS NOT DISTINCT FROM r.fips AND m.tax_year = r.tax_year
GROUP BY r.fips, r.tax_year"""

ORACLE_SQL = {
    "effective_tax_rate_study": EFFECTIVE_TAX_RATE_STUDY_SQL,
    "county_price_stats": COUNTY_PRICE_STATS_SQL,
    "price_per_sqft_by_zip_year": PRICE_PER_SQFT_BY_ZIP_YEAR_SQL,
    "monthly_sales_volume": MONTHLY_SALES_VOLUME_SQL,
    "repeat_sales_pairs": REPEAT_SALES_PAIRS_SQL,
    "latest_sale_per_parcel": LATEST_SALE_PER_PARCEL_SQL,
    "parcel_sale_counts": PARCEL_SALE_COUNTS_SQL,
    "recording_lag_by_state": RECORDING_LAG_BY_STATE_SQL,
    "loan_to_price_by_year": LOAN_TO_PRICE_BY_YEAR_SQL,
    "tax_amount_by_county": TAX_AMOUNT_BY_COUNTY_SQL,
    "top_counties_by_sales": TOP_COUNTIES_BY_SALES_SQL,
    "foreclosure_share_by_county_year": FORECLOSURE_SHARE_BY_COUNTY_YEAR_SQL,
    "intra_family_share_by_state": INTRA_FAMILY_SHARE_BY_STATE_SQL,
    "new_construction_sales": NEW_CONSTRUCTION_SALES_SQL,
    "sales_by_building_age_band": SALES_BY_BUILDING_AGE_BAND_SQL,
    "land_use_mix_by_county": LAND_USE_MIX_BY_COUNTY_SQL,
    "sales_grid_density": SALES_GRID_DENSITY_SQL,
    "parcels_by_census_tract": PARCELS_BY_CENSUS_TRACT_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
}
