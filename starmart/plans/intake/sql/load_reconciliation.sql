WITH numbered AS (
    SELECT fiscal_year, base_salary >= 1 AS usable, row_number() OVER (PARTITION BY record) > 1 AS is_copy,
           regular_gross_paid::DECIMAL(20, 2) + total_ot_paid + total_other_pay AS gross
    FROM {{ converted_export }} record
)
SELECT fiscal_year,
       count(*) AS staged_rows,
       count(*) FILTER (is_copy) AS duplicate_rows,
       count(*) FILTER (NOT is_copy AND NOT usable) AS filtered_rows,
       count(*) FILTER (NOT is_copy AND usable) AS loaded_rows,
       sum(gross) AS staged_gross,
       sum(if(is_copy, gross, 0)) AS duplicate_gross,
       sum(if(NOT is_copy AND NOT usable, gross, 0)) AS filtered_gross,
       sum(if(NOT is_copy AND usable, gross, 0)) AS loaded_gross
FROM numbered GROUP BY fiscal_year
