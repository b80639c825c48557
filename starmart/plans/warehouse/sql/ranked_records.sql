-- The rows of `records` with the five ids that a new warehouse gives them.
SELECT dense_rank() OVER (ORDER BY last_name, first_name, agency_start_date NULLS LAST) AS employee_id,
       dense_rank() OVER (ORDER BY agency_name NULLS LAST) AS agency_id,
       dense_rank() OVER (ORDER BY title_description) AS title_id,
       dense_rank() OVER (ORDER BY borough) AS location_id,
       dense_rank() OVER (ORDER BY fiscal_year NULLS LAST) AS time_id, *
FROM records
