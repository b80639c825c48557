WITH years AS {{ employee_years }}, pairs AS (
    SELECT coalesce(y.fiscal_year, p.fiscal_year + 1) AS fiscal_year,
           coalesce(y.cleaned_agency, p.cleaned_agency) AS cleaned_agency, y.gross_pay AS pay, p.gross_pay AS prior_pay
    FROM years y
    FULL JOIN years p ON p.employee_id = y.employee_id AND p.fiscal_year = y.fiscal_year - 1
                     AND p.cleaned_agency IS NOT DISTINCT FROM y.cleaned_agency
)
SELECT fiscal_year, cleaned_agency, count(pay - prior_pay) AS stayed,
       count(*) FILTER (prior_pay IS NULL) AS arrived, count(*) FILTER (pay IS NULL) AS departed,
       coalesce(sum(pay - prior_pay), 0) AS stayed_change,
       sum(if(prior_pay IS NULL, pay, 0)) AS arrived_pay, sum(if(pay IS NULL, prior_pay, 0)) AS departed_pay
FROM pairs
WHERE fiscal_year IN (SELECT fiscal_year FROM years) AND fiscal_year - 1 IN (SELECT fiscal_year FROM years)
GROUP BY fiscal_year, cleaned_agency
