SELECT * EXCLUDE (fiscal_year, last_name, first_name, agency_start_date, agency_name, borough, title_description)
FROM {{ lookup_stored_keys }}
