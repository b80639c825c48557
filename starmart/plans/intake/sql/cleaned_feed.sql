WITH source AS (SELECT 0 AS batch, * EXCLUDE (delivery_id, received_at, issued_at) FROM payroll_feed)
SELECT * EXCLUDE batch FROM {{ cleaned_rows }}
