SELECT * EXCLUDE (employee_id, agency_id, title_id, location_id, time_id), agency_id FROM {{ lookup_stored_keys }}
