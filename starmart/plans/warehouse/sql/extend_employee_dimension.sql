SELECT *, false AS is_new FROM wh_employee
UNION ALL
SELECT coalesce((SELECT max(employee_id) FROM wh_employee), 0) + row_number() OVER (ORDER BY n.employee_id),
       n.* EXCLUDE employee_id, true
FROM {{ build_employee_dimension }} n
ANTI JOIN wh_employee k ON k.last_name = n.last_name AND k.first_name = n.first_name
                       AND k.agency_start_date IS NOT DISTINCT FROM n.agency_start_date
