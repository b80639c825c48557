SELECT (SELECT min(employee_id) FROM wh_employee d
        WHERE d.last_name = r.last_name AND d.first_name = r.first_name
          AND d.agency_start_date IS NOT DISTINCT FROM r.agency_start_date) AS employee_id,
       (SELECT min(agency_id) FROM wh_agency d WHERE d.agency_name IS NOT DISTINCT FROM r.agency_name) AS agency_id,
       (SELECT min(title_id) FROM wh_title d WHERE d.title_description = r.title_description) AS title_id,
       (SELECT min(location_id) FROM wh_location d WHERE d.borough = r.borough) AS location_id,
       (SELECT min(time_id) FROM wh_time d WHERE d.fiscal_year IS NOT DISTINCT FROM r.fiscal_year) AS time_id,
       r.*
FROM {{ clean_payroll }} r
