SELECT row_number() OVER (ORDER BY last_name, first_name, agency_start_date NULLS LAST) AS employee_id, *
FROM (SELECT DISTINCT last_name, first_name, agency_start_date FROM {{ clean_payroll }})
