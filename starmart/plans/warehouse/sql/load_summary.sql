SELECT 'fact_payroll' AS table_name, count(*) AS row_count FROM wh_fact
UNION ALL SELECT 'dim_employee', count(*) FROM wh_employee
UNION ALL SELECT 'dim_agency', count(*) FROM wh_agency
UNION ALL SELECT 'dim_title', count(*) FROM wh_title
UNION ALL SELECT 'dim_location', count(*) FROM wh_location
UNION ALL SELECT 'dim_time', count(*) FROM wh_time
