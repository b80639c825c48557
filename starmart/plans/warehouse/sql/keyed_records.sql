-- The export's fact rows without `payroll_id`, whose assignment is free.
WITH records AS {{ clean_payroll }}
SELECT * EXCLUDE (fiscal_year, last_name, first_name, agency_start_date, agency_name, borough, title_description)
FROM {{ ranked_records }}
