WITH cells AS {{ export_cells }}, years AS (
    SELECT c.year_number AS fiscal_year, c.column_name, count(*) AS row_count,
           count(*) - count(c.cell) AS missing_cells, count(DISTINCT c.cell) AS distinct_values,
           missing_cells / row_count AS missing_share,
           count(DISTINCT c.cell) FILTER (earlier.cell IS NULL) AS unseen
    FROM cells c
    LEFT JOIN (SELECT DISTINCT * FROM cells) earlier
           ON earlier.year_number = c.year_number - 1 AND earlier.column_name = c.column_name AND earlier.cell = c.cell
    GROUP BY c.year_number, c.column_name
)
SELECT y.* EXCLUDE unseen, CASE WHEN p.row_count > 0 THEN y.unseen END AS new_values,
       p.missing_share AS prior_missing_share
FROM years y LEFT JOIN years p ON p.fiscal_year = y.fiscal_year - 1 AND p.column_name = y.column_name
