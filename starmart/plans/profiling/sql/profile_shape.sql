SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE payroll_raw))::INTEGER AS column_count FROM payroll_raw
