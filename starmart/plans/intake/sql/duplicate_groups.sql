WITH source AS (SELECT staged::VARCHAR AS batch, * FROM {{ load_staging }} staged)
SELECT * EXCLUDE batch, count(*) AS copies, count(DISTINCT batch) AS raw_forms
FROM {{ converted_rows }}
GROUP BY ALL HAVING copies > 1
