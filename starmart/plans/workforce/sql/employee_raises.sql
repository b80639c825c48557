WITH years AS {{ employee_years }}
SELECT y.employee_id, y.fiscal_year, p.base_salary AS prior_salary, y.base_salary,
       CASE WHEN p.base_salary > 0
            THEN (y.base_salary::DECIMAL(20, 2) - p.base_salary)::DOUBLE / p.base_salary END AS raise_share,
       y.cleaned_title IS DISTINCT FROM p.cleaned_title AS title_changed,
       y.cleaned_agency IS DISTINCT FROM p.cleaned_agency AS agency_changed
FROM years y
JOIN years p ON p.employee_id = y.employee_id AND p.fiscal_year = y.fiscal_year - 1
            AND p.cleaned_basis = y.cleaned_basis
