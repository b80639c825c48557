WITH members (table_name, row_id, too_long) AS (
    SELECT 'wh_agency', agency_id, length(rtrim(agency_name, ' ')) > 255 FROM wh_agency
    UNION ALL SELECT 'wh_title', title_id, length(rtrim(title_description, ' ')) > 255 FROM wh_title
    UNION ALL SELECT 'wh_location', location_id, length(rtrim(borough, ' ')) > 100 FROM wh_location
    UNION ALL SELECT 'wh_time', time_id, false FROM wh_time
    UNION ALL
    SELECT 'wh_employee', employee_id, length(rtrim(last_name, ' ')) > 100 OR length(rtrim(first_name, ' ')) > 100
    FROM wh_employee
), fact_keys AS (
    SELECT payroll_id, unnest(['wh_employee', 'wh_agency', 'wh_title', 'wh_location', 'wh_time']) AS table_name,
           unnest([employee_id, agency_id, title_id, location_id, time_id]) AS key_id,
           length(rtrim(pay_basis, ' ')) > 50 OR length(rtrim(leave_status, ' ')) > 100 AS too_long
    FROM wh_fact
)
SELECT table_name, row_id, if(too_long, 'too_long', 'kept') AS outcome, 1::BIGINT AS row_count FROM members
UNION ALL
SELECT 'wh_fact', payroll_id, 'repeated_id', count(*) - 1 FROM wh_fact GROUP BY payroll_id HAVING count(*) > 1
UNION ALL
SELECT 'wh_fact', payroll_id,
       CASE WHEN bool_or(k.too_long) THEN 'too_long' WHEN count(key_id) > count(row_id) THEN 'orphan'
            WHEN bool_or(m.too_long) THEN 'rejected_member' ELSE 'kept' END, 1
FROM fact_keys k LEFT JOIN members m ON m.table_name = k.table_name AND row_id = key_id GROUP BY payroll_id
