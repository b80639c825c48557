WITH RECURSIVE years AS (SELECT * FROM {{ employee_years }} WHERE cleaned_title IS NOT NULL),
moves AS (
    SELECT DISTINCT p.cleaned_title AS src, y.cleaned_title AS dst
    FROM years y JOIN years p ON p.employee_id = y.employee_id AND p.fiscal_year = y.fiscal_year - 1
), titles AS (
    SELECT cleaned_title,
           row_number() OVER (ORDER BY (100 * sum(base_salary))::DOUBLE / count(*) DESC, cleaned_title)
               <= (count(*) OVER () + 9) // 10 AS is_goal
    FROM years GROUP BY cleaned_title
), paths (cleaned_title, fewest_steps, nearest_goal) USING KEY (cleaned_title) AS (
    SELECT cleaned_title, 0, cleaned_title FROM titles WHERE is_goal
    UNION ALL
    SELECT src, min(p.fewest_steps) + 1, min(p.nearest_goal)
    FROM paths p JOIN moves ON dst = p.cleaned_title
    WHERE src NOT IN (SELECT cleaned_title FROM recurring.paths)
    GROUP BY src
)
SELECT cleaned_title, fewest_steps, nearest_goal FROM titles LEFT JOIN paths USING (cleaned_title)
