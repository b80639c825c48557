SELECT fiscal_year, cleaned_basis,
       CASE WHEN agency_start_date <= make_date(fiscal_year, 6, 30)
            THEN date_sub('year', agency_start_date, make_date(fiscal_year, 6, 30)) // 5 * 5
       END::INTEGER AS tenure_from,
       count(*) AS employees, avg(base_salary)::DOUBLE AS avg_salary, avg(gross_pay)::DOUBLE AS avg_gross
FROM {{ employee_years }} JOIN wh_employee USING (employee_id) GROUP BY ALL
