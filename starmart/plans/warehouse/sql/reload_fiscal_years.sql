WITH reloaded (fiscal_year, cleaned_agency, is_added, gross) AS (
    SELECT fiscal_year, cleaned_agency, false, gross
    FROM {{ labelled_fact }} WHERE fiscal_year IS NULL OR fiscal_year < 2017
    UNION ALL
    SELECT fiscal_year, upper(trim(agency_name, ' ')), true, total_compensation - base_salary + regular_gross_paid
    FROM {{ clean_payroll }} WHERE fiscal_year >= 2017
)
SELECT fiscal_year, cleaned_agency, count(*) FILTER (NOT is_added) AS kept_rows,
       count(*) FILTER (is_added) AS added_rows, sum(gross) AS gross_pay
FROM reloaded GROUP BY fiscal_year, cleaned_agency
