WITH rates AS (
    SELECT cleaned_title, base_salary,
           base_salary::DECIMAL(30, 2) * CASE cleaned_basis
               WHEN 'PER ANNUM' THEN 1 WHEN 'PER TERM' THEN 2 WHEN 'PER DAY' THEN 260 WHEN 'PER HOUR' THEN 2080
           END AS rate
    FROM {{ labelled_fact }} WHERE has_title
)
SELECT cleaned_title, count(*) AS fact_rows, avg(base_salary)::DOUBLE AS avg_salary,
       count(rate) AS rated_rows, avg(rate)::DOUBLE AS avg_yearly_rate
FROM rates GROUP BY cleaned_title
