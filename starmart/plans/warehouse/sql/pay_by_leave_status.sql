SELECT fiscal_year, cleaned_status, count(*) AS fact_rows,
       count(DISTINCT employee_id) AS employees, sum(gross) AS gross_pay
FROM {{ labelled_fact }} WHERE has_time GROUP BY ALL
