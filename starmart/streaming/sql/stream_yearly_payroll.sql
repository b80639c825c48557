SELECT fiscal_year, upper(trim(borough, ' ')) AS cleaned_borough, count(*) AS fact_rows,
       sum(regular_gross_paid) AS total_salary,
       sum(regular_gross_paid) + sum(total_ot_paid) + sum(total_other_pay) AS gross_pay
FROM {{ cleaned_feed }} GROUP BY ALL
