SELECT fiscal_year, count(*) AS fact_rows, count(DISTINCT employee_id) AS employees,
       count(DISTINCT agency_id) AS agencies, sum(gross) AS gross_pay
FROM {{ labelled_fact }} WHERE has_employee AND has_agency AND has_time GROUP BY fiscal_year
