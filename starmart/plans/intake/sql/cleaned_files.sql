WITH source AS (SELECT 0 AS batch, * EXCLUDE file_id FROM {{ scan_csv }})
SELECT * EXCLUDE batch FROM {{ cleaned_rows }}
