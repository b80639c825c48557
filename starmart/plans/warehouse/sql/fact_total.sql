SELECT 'fact_payroll' AS table_name, count(*) AS row_count, coalesce(sum(gross), 0) AS gross_pay
FROM {{ labelled_fact }}
