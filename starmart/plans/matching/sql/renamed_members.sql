WITH postings AS (
    SELECT row(last_name, first_name, agency_start_date)::VARCHAR AS employee, fiscal_year,
           unnest(['agency', 'title']) AS dimension, upper(trim(unnest([agency_name, title_description]), ' ')) AS label
    FROM {{ clean_payroll }} WHERE NOT (last_name = 'Unknown' AND first_name = 'Unknown')
), years AS (
    SELECT dimension, employee, fiscal_year, min(label) AS only_label
    FROM postings GROUP BY ALL HAVING count(DISTINCT label) = 1
), flows AS (
    SELECT dimension, y.fiscal_year, p.only_label AS old_label, y.only_label AS new_label, count(*) AS staff
    FROM years y JOIN years p USING (dimension, employee) WHERE p.fiscal_year = y.fiscal_year - 1 GROUP BY ALL
)
SELECT *, staff / sum(staff) OVER (PARTITION BY dimension, fiscal_year, old_label) AS old_share,
       staff / sum(staff) OVER (PARTITION BY dimension, fiscal_year, new_label) AS new_share
FROM flows
QUALIFY old_label != new_label AND staff >= 3 AND old_share >= 0.8 AND new_share >= 0.8
