SELECT DISTINCT * FROM wh_fact ANTI JOIN wh_changes USING (payroll_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM wh_changes
QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type != 'delete'
