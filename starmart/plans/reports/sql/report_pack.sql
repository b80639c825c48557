WITH cells AS {{ borough_year_payroll }},
reports (report, fiscal_year, label, amount) AS (
    SELECT 'yearly_payroll', fiscal_year, NULL::VARCHAR, yearly_payroll FROM {{ yearly_payroll }}
    UNION ALL SELECT 'top_agencies', NULL, * FROM {{ top_agencies }}
    UNION ALL SELECT 'payroll_by_borough', NULL, * FROM {{ payroll_by_borough }}
    UNION ALL SELECT 'top_titles', NULL, * FROM {{ top_titles }}
    UNION ALL SELECT 'top_overtime_agencies', NULL, * FROM {{ top_overtime_agencies }}
    UNION ALL SELECT 'salary_by_pay_basis', NULL, * FROM {{ salary_by_pay_basis }}
    UNION ALL SELECT 'borough_year_payroll', axis_year, cleaned_borough,
                     sum(if(fiscal_year IS NOT DISTINCT FROM axis_year, total_salary, 0))
              FROM (SELECT *, unnest((SELECT list(DISTINCT fiscal_year) FROM cells)) AS axis_year FROM cells)
              GROUP BY axis_year, cleaned_borough
)
SELECT report,
       (row_number() OVER (
           PARTITION BY report
           ORDER BY if(report IN ('yearly_payroll', 'borough_year_payroll'), 0, amount) DESC,
                    label NULLS LAST, fiscal_year NULLS LAST))::INTEGER AS place,
       fiscal_year, label, amount,
       CASE WHEN report = 'borough_year_payroll' THEN printf('$%.0fM', greatest(amount, 0) * 1e-6)
            WHEN amount < 1e3 THEN printf('$%.0f', amount)
            WHEN amount < 1e6 THEN printf('$%.0fK', amount * 1e-3)
            WHEN amount < 1e9 THEN printf('$%.1fM', amount * 1e-6)
            ELSE printf('$%.1fB', amount * 1e-9) END AS amount_text
FROM reports
