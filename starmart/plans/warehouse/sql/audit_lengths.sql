WITH limits (table_name, column_name, max_length) AS (
    VALUES ('wh_agency', 'agency_name', 255), ('wh_title', 'title_description', 255), ('wh_location', 'borough', 100),
           ('wh_employee', 'last_name', 100), ('wh_employee', 'first_name', 100),
           ('wh_fact', 'pay_basis', 50), ('wh_fact', 'leave_status', 100)
), texts (column_name, cell) AS (
    SELECT 'agency_name', agency_name FROM wh_agency
    UNION ALL SELECT 'title_description', title_description FROM wh_title
    UNION ALL SELECT 'borough', borough FROM wh_location
    UNION ALL SELECT unnest(['last_name', 'first_name']), unnest([last_name, first_name]) FROM wh_employee
    UNION ALL SELECT unnest(['pay_basis', 'leave_status']), unnest([pay_basis, leave_status]) FROM wh_fact
)
SELECT table_name, column_name, max_length, count(cell) AS checked_values,
       count(*) FILTER (length(rtrim(cell, ' ')) > max_length) AS too_long,
       max(length(rtrim(cell, ' ')))::INTEGER AS longest
FROM limits LEFT JOIN texts USING (column_name) GROUP BY table_name, column_name, max_length
