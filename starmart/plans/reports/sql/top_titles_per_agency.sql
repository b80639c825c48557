WITH means AS (
    SELECT cleaned_agency, cleaned_title, count(*) AS fact_rows,
           (100 * sum(base_salary))::DOUBLE / count(*) / 100 AS avg_salary
    FROM {{ labelled_fact }} WHERE has_agency AND has_title GROUP BY ALL
)
SELECT cleaned_agency,
       (row_number() OVER (PARTITION BY cleaned_agency ORDER BY avg_salary DESC, cleaned_title))::INTEGER AS place,
       cleaned_title, fact_rows, avg_salary
FROM means QUALIFY place <= 10
