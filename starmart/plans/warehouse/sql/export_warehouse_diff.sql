WITH sides (last_name, first_name, agency_start_date, in_store, in_export) AS (
    SELECT last_name, first_name, agency_start_date, gross, NULL
    FROM {{ labelled_fact }} WHERE has_employee AND fiscal_year = 2017
    UNION ALL
    SELECT last_name, first_name, agency_start_date, NULL, total_compensation - base_salary + regular_gross_paid
    FROM {{ clean_payroll }} WHERE fiscal_year = 2017
)
SELECT last_name, first_name, agency_start_date,
       CASE WHEN count(in_export) = 0 THEN 'only_stored' WHEN count(in_store) = 0 THEN 'only_export'
            ELSE 'changed' END AS status,
       count(in_store) AS stored_rows, count(in_export) AS export_rows,
       sum(in_store) AS stored_gross, sum(in_export) AS export_gross
FROM sides GROUP BY last_name, first_name, agency_start_date
HAVING stored_rows != export_rows OR stored_gross != export_gross
