SELECT row_number() OVER (ORDER BY stored_id) AS payroll_id, stored_id
FROM (SELECT DISTINCT payroll_id AS stored_id FROM wh_fact)
