WITH ranked AS (
    SELECT fiscal_year, gross_pay AS pay, count(*) OVER (PARTITION BY fiscal_year) AS n,
           row_number() OVER (PARTITION BY fiscal_year ORDER BY gross_pay DESC) AS place
    FROM {{ employee_years }} WHERE gross_pay > 0
)
SELECT fiscal_year, n AS employees, sum(pay) AS gross_pay,
       sum(pay * (n + 1 - 2 * place))::DOUBLE / (n * sum(pay)) AS gini,
       sum(pay) FILTER (place <= (n + 99) // 100)::DOUBLE / sum(pay) AS top_percent_share
FROM ranked GROUP BY fiscal_year, n
