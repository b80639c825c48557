WITH totals AS (
    SELECT fiscal_year, cleaned_agency, sum(gross) AS gross_pay
    FROM {{ labelled_fact }} WHERE has_agency AND fiscal_year IS NOT NULL GROUP BY ALL
)
SELECT t.*, t.gross_pay::DOUBLE / nullif(sum(t.gross_pay) OVER (PARTITION BY t.fiscal_year), 0) AS year_share,
       (rank() OVER (PARTITION BY t.fiscal_year ORDER BY t.gross_pay DESC))::INTEGER AS year_rank,
       p.gross_pay AS prior_gross,
       CASE WHEN p.gross_pay > 0 THEN (t.gross_pay - p.gross_pay)::DOUBLE / p.gross_pay END AS growth
FROM totals t
LEFT JOIN totals p ON p.fiscal_year = t.fiscal_year - 1 AND p.cleaned_agency IS NOT DISTINCT FROM t.cleaned_agency
