WITH matrix AS (
    SELECT cleaned_borough,
           sum(if(fiscal_year = 2014, total_salary, 0)) AS pay_2014,
           sum(if(fiscal_year = 2015, total_salary, 0)) AS pay_2015,
           sum(if(fiscal_year = 2016, total_salary, 0)) AS pay_2016,
           sum(if(fiscal_year = 2017, total_salary, 0)) AS pay_2017
    FROM {{ borough_year_payroll }} GROUP BY cleaned_borough
)
SELECT *, printf('$%.0fM', greatest(COLUMNS('pay_(\d+)'), 0) * 1e-6) AS "text_\1"
FROM matrix ORDER BY cleaned_borough
