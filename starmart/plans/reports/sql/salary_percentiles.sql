WITH jobs AS (
    SELECT cleaned_title, cleaned_basis, count(*) AS n, list(base_salary ORDER BY base_salary) AS salaries
    FROM {{ labelled_fact }} WHERE has_title GROUP BY ALL
)
SELECT cleaned_title, cleaned_basis, n AS fact_rows,
       salaries[(10 * n + 99) // 100] AS p10, salaries[(25 * n + 99) // 100] AS p25,
       salaries[(50 * n + 99) // 100] AS p50, salaries[(75 * n + 99) // 100] AS p75,
       salaries[(90 * n + 99) // 100] AS p90
FROM jobs
