SELECT column_name, present_cells, integer_cells, number_cells,
       CASE WHEN present_cells = 0 THEN 'double' WHEN integer_cells = present_cells THEN 'bigint'
            WHEN number_cells = present_cells THEN 'double' ELSE 'string' END AS inferred_type
FROM {{ column_counts }}
