SELECT employee_id, fiscal_year, count(*) OVER one_year AS fact_rows, sum(gross) OVER one_year AS gross_pay,
       (count(DISTINCT cleaned_agency) OVER one_year)::INTEGER AS agencies,
       base_salary, cleaned_agency, cleaned_title, cleaned_basis, cleaned_status
FROM {{ named_fact }}
WINDOW one_year AS (PARTITION BY employee_id, fiscal_year)
QUALIFY row_number() OVER (one_year ORDER BY regular_gross_paid DESC, payroll_id) = 1
