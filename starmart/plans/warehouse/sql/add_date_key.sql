SELECT *, coalesce(agency_start_date::VARCHAR, 'NaT') AS start_date_key FROM wh_employee
