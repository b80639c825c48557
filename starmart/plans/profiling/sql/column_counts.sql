-- One row per column of the export, even if it has no rows.
SELECT column_name, (SELECT count(*) FROM payroll_raw) AS row_count,
       count(cell) AS present_cells, count(DISTINCT cell) AS distinct_values,
       count(TRY_CAST(regexp_extract(cell, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT)) AS integer_cells,
       count(*) FILTER (regexp_matches(cell, {{ number_pattern }})) AS number_cells
FROM (DESCRIBE payroll_raw) LEFT JOIN {{ export_cells }} USING (column_name)
GROUP BY column_name
