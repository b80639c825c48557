WITH earners AS (
    SELECT fiscal_year, cleaned_agency, employee_id, sum(total_ot_paid) AS pay
    FROM {{ named_fact }} WHERE has_agency GROUP BY ALL HAVING pay > 0
), ranked AS (
    SELECT *, count(*) OVER everyone AS n, sum(pay) OVER everyone AS total,
           row_number() OVER best_first AS place, sum(pay) OVER best_first - pay AS ahead
    FROM earners
    WINDOW everyone AS (PARTITION BY fiscal_year, cleaned_agency),
           best_first AS (PARTITION BY fiscal_year, cleaned_agency ORDER BY pay DESC, employee_id)
)
SELECT fiscal_year, cleaned_agency, n AS earners, total AS overtime_cost,
       sum(pay) FILTER (place <= (n + 9) // 10)::DOUBLE / total AS top_tenth_share,
       count(*) FILTER (2 * ahead < total) AS earners_for_half
FROM ranked GROUP BY fiscal_year, cleaned_agency, n, total
