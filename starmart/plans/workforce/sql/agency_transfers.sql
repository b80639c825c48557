WITH years AS {{ employee_years }}
SELECT p.cleaned_agency AS from_agency, y.cleaned_agency AS to_agency, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY p.cleaned_agency) AS outflow_share,
       sum(y.gross_pay - p.gross_pay) AS gross_change
FROM years y JOIN years p ON p.employee_id = y.employee_id AND p.fiscal_year = y.fiscal_year - 1
WHERE p.cleaned_agency != y.cleaned_agency
GROUP BY p.cleaned_agency, y.cleaned_agency
