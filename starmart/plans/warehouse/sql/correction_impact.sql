WITH movements AS (
    SELECT DISTINCT *, -1 AS direction FROM wh_fact SEMI JOIN wh_changes USING (payroll_id)
    UNION ALL
    SELECT *, 1 FROM {{ merge_fact_changes }} SEMI JOIN wh_changes USING (payroll_id)
)
SELECT fiscal_year, upper(trim(agency_name, ' ')) AS cleaned_agency,
       count(*) FILTER (direction < 0) AS rows_out, count(*) FILTER (direction > 0) AS rows_in,
       sum(direction * coalesce(list_sum([regular_gross_paid, total_ot_paid, total_other_pay]), 0)) AS gross_change
FROM movements LEFT JOIN wh_time USING (time_id) LEFT JOIN wh_agency USING (agency_id)
GROUP BY ALL
