WITH spellings AS (
    SELECT column_name, raw_text, count(*) AS row_count,
           TRY_CAST(regexp_extract(translate(raw_text, '$,', ''), {{ number_pattern }}, 1) AS DECIMAL(18, 2)) AS amount
    FROM payroll_raw
    UNPIVOT INCLUDE NULLS
        (raw_text FOR column_name IN (base_salary, regular_gross_paid, total_ot_paid, total_other_pay))
    GROUP BY column_name, raw_text
)
SELECT column_name, raw_text,
       CASE WHEN coalesce(raw_text, '') IN {{ missing_spellings }} THEN 'missing'
            WHEN amount IS NULL THEN 'bad' ELSE 'valid' END AS status,
       amount, row_count
FROM spellings
