WITH entries (table_name, id, content) AS (
    SELECT 'wh_fact', payroll_id, row(*COLUMNS(* EXCLUDE payroll_id))::VARCHAR FROM wh_fact
    UNION ALL SELECT 'wh_employee', employee_id, row(last_name, first_name, agency_start_date)::VARCHAR FROM wh_employee
    UNION ALL SELECT 'wh_agency', * FROM wh_agency
    UNION ALL SELECT 'wh_title', * FROM wh_title
    UNION ALL SELECT 'wh_location', * FROM wh_location
    UNION ALL SELECT 'wh_time', time_id, fiscal_year::VARCHAR FROM wh_time
), repeated AS (SELECT table_name FROM entries WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1),
shared AS (SELECT table_name FROM entries GROUP BY table_name, content HAVING count(DISTINCT id) > 1)
SELECT name AS table_name, count(e.table_name) AS row_count, count(e.table_name) - count(id) AS null_ids,
       (SELECT count(*) FROM repeated r WHERE r.table_name = name) AS repeated_ids,
       count(id) - count(DISTINCT id) AS surplus_rows,
       (SELECT count(*) FROM shared s WHERE s.table_name = name) AS shared_values
FROM (SELECT unnest(['wh_fact', 'wh_employee', 'wh_agency', 'wh_title', 'wh_location', 'wh_time']) AS name)
LEFT JOIN entries e ON e.table_name = name
GROUP BY name
