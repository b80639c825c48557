SELECT column_name, row_count - present_cells AS missing_cells,
       round_even(1000 * missing_cells / nullif(row_count, 0), 0) / 10 AS missing_percent
FROM {{ column_counts }}
