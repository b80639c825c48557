WITH numbers (section, column_name, metric, metric_value) AS (
    SELECT 'basic', '*', unnest(['rows', 'columns']), unnest([row_count, column_count])::DOUBLE FROM {{ profile_shape }}
    UNION ALL SELECT 'basic', '*', 'duplicates', duplicate_rows FROM {{ profile_duplicates }}
    UNION ALL SELECT 'missing', column_name, unnest(['count', 'percent']), unnest([missing_cells, missing_percent])
              FROM {{ profile_nulls }}
    UNION ALL SELECT 'salary', 'base_salary', unnest(['valid', 'mean', 'min', 'max']),
                     unnest([valid_values, mean_amount, min_amount, max_amount])
              FROM {{ profile_numeric }}
    UNION ALL SELECT 'salary', 'base_salary', 'bad', bad_values FROM {{ profile_bad_values }}
    UNION ALL SELECT 'unique', column_name, 'distinct', distinct_values FROM {{ profile_cardinality }}
)
SELECT *, NULL::VARCHAR AS metric_text FROM numbers
UNION ALL SELECT 'types', column_name, 'type', NULL, inferred_type FROM {{ profile_types }}
