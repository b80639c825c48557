WITH far_out AS (
    SELECT DISTINCT payroll_id, b.cleaned_title, b.cleaned_basis, base_salary, p25, p75
    FROM {{ labelled_fact }} f
    JOIN {{ salary_percentiles }} b
      ON b.cleaned_title = f.cleaned_title AND b.cleaned_basis IS NOT DISTINCT FROM f.cleaned_basis
    WHERE fact_rows >= 20 AND (3 * base_salary::DECIMAL(30, 2) < p25 OR base_salary > 3 * p75::DECIMAL(30, 2))
),
candidates AS (
    SELECT *, unnest([1, 2, 3, 4]) AS preference,
           TRY_CAST(base_salary::DECIMAL(30, 2) * unnest([0.1, 10, 0.01, 100]) AS DECIMAL(18, 2)) AS suggested_salary
    FROM far_out
)
SELECT * EXCLUDE preference FROM candidates
WHERE suggested_salary BETWEEN p25::DECIMAL(30, 2) * 0.8 AND p75::DECIMAL(30, 2) * 1.2
QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY preference) = 1
