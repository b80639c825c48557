WITH members AS {{ build_dimensions }},
wh_fact AS (SELECT row_number() OVER () AS payroll_id, * FROM {{ keyed_records }}),
wh_employee AS {{ build_employee_dimension }},
wh_agency AS (SELECT member_id AS agency_id, member_value AS agency_name FROM members WHERE dimension = 'agency'),
wh_title AS (SELECT member_id AS title_id, member_value AS title_description FROM members WHERE dimension = 'title'),
wh_location AS (SELECT member_id AS location_id, member_value AS borough FROM members WHERE dimension = 'location'),
wh_time AS (
    SELECT member_id AS time_id, TRY_CAST(member_value AS INTEGER) AS fiscal_year FROM members WHERE dimension = 'time'
)
SELECT * FROM {{ report_pack }}
