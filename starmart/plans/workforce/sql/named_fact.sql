-- The fact rows of a known year and a named employee.
SELECT * FROM {{ labelled_fact }}
WHERE has_employee AND fiscal_year IS NOT NULL AND NOT (last_name = 'Unknown' AND first_name = 'Unknown')
