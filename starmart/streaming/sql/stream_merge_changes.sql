SELECT fiscal_year, count(*) AS fact_rows,
       count(*) FILTER (payroll_id IN (SELECT payroll_id FROM wh_changes)) AS changed_rows,
       sum(coalesce(regular_gross_paid, 0)) + sum(coalesce(total_ot_paid, 0))
           + sum(coalesce(total_other_pay, 0)) AS gross_pay
FROM {{ merge_fact_changes }} LEFT JOIN wh_time USING (time_id) GROUP BY fiscal_year
