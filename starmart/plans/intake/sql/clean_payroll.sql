WITH source AS (SELECT 0 AS batch, * FROM payroll_raw)
SELECT * EXCLUDE batch FROM {{ cleaned_rows }}
