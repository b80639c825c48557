WITH years AS (
    SELECT *, fiscal_year - row_number() OVER (
        PARTITION BY employee_id, cleaned_agency, cleaned_title ORDER BY fiscal_year) AS island
    FROM {{ employee_years }}
)
SELECT employee_id, (row_number() OVER (PARTITION BY employee_id ORDER BY min(fiscal_year)))::INTEGER AS spell_no,
       cleaned_agency, cleaned_title, min(fiscal_year) AS from_year, max(fiscal_year) AS to_year,
       sum(gross_pay) AS gross_pay, max(fiscal_year) = (SELECT max(fiscal_year) FROM years) AS is_current
FROM years GROUP BY employee_id, cleaned_agency, cleaned_title, island
