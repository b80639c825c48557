WITH fact AS (
    SELECT *, (base_salary::DECIMAL(20, 2) + total_ot_paid + total_other_pay)::DECIMAL(20, 2) AS total_compensation,
           ot_hours > 0 AS has_overtime
    FROM wh_fact
), described (table_name, names, types, counts) AS (
    SELECT 'fact_payroll', * FROM (WITH source AS (FROM fact) FROM {{ column_description }})
    UNION ALL SELECT 'dim_employee', * FROM (WITH source AS (FROM wh_employee) FROM {{ column_description }})
    UNION ALL SELECT 'dim_agency', * FROM (WITH source AS (FROM wh_agency) FROM {{ column_description }})
    UNION ALL SELECT 'dim_title', * FROM (WITH source AS (FROM wh_title) FROM {{ column_description }})
    UNION ALL SELECT 'dim_location', * FROM (WITH source AS (FROM wh_location) FROM {{ column_description }})
    UNION ALL SELECT 'dim_time', * FROM (WITH source AS (FROM wh_time) FROM {{ column_description }})
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS place,
       replace(replace(lower(unnest(types)), 'varchar', 'string'), 'integer', 'int') AS column_type,
       unnest(counts) AS filled_rows
FROM described
