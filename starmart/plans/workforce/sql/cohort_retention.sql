WITH years AS {{ employee_years }}, starters AS (
    SELECT employee_id, fiscal_year AS cohort_year FROM years JOIN wh_employee USING (employee_id)
    WHERE fiscal_year = year(agency_start_date + INTERVAL 6 MONTH)
)
SELECT cohort_year, axis.fiscal_year, count(*) AS cohort_size,
       count(y.employee_id) FILTER (y.cleaned_status IS DISTINCT FROM 'CEASED') AS retained,
       retained / cohort_size AS retention
FROM starters s
JOIN (SELECT DISTINCT fiscal_year FROM years) axis ON axis.fiscal_year >= cohort_year
LEFT JOIN years y ON y.employee_id = s.employee_id AND y.fiscal_year = axis.fiscal_year
GROUP BY cohort_year, axis.fiscal_year
