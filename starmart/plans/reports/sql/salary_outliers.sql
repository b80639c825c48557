SELECT DISTINCT payroll_id, b.cleaned_title, b.cleaned_basis, base_salary, p25, p75,
       if(base_salary < p25, 'low', 'high') AS direction
FROM {{ labelled_fact }} f
JOIN (SELECT *, 3 * (p75::DECIMAL(30, 2) - p25) AS margin FROM {{ salary_percentiles }}) b
  ON b.cleaned_title = f.cleaned_title AND b.cleaned_basis IS NOT DISTINCT FROM f.cleaned_basis
WHERE fact_rows >= 20 AND base_salary NOT BETWEEN p25 - margin AND p75 + margin
