WITH members AS {{ build_dimensions }}
SELECT 'staging_payroll' AS table_name, count(*) AS row_count FROM payroll_raw
UNION ALL SELECT 'dim_employee', count(*) FROM {{ build_employee_dimension }}
UNION ALL SELECT 'dim_' || name, (SELECT count(*) FROM members WHERE dimension = name)
          FROM (SELECT unnest(['agency', 'title', 'location', 'time']) AS name)
UNION ALL SELECT 'fact_payroll', count(*) FROM {{ clean_payroll }}
