WITH ids AS (
    SELECT key_name, key_id, count(*) AS fact_rows, sum(gross) AS gross_pay
    FROM {{ key_references }} WHERE key_id IS NOT NULL GROUP BY ALL
)
SELECT key_name, 'busiest' AS probe, key_id, fact_rows, gross_pay FROM ids
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY fact_rows DESC, key_id) = 1
UNION ALL
SELECT key_name, 'rarest', key_id, fact_rows, gross_pay FROM ids
QUALIFY row_number() OVER (PARTITION BY key_name ORDER BY fact_rows, key_id) = 1
UNION ALL
SELECT '*', 'all', NULL, count(*), coalesce(sum(gross), 0) FROM {{ labelled_fact }}
