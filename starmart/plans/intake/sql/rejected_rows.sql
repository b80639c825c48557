SELECT r.*, if(m.status = 'valid', 'below_minimum', m.status) AS reason
FROM payroll_raw r
JOIN {{ clean_money }} m ON m.column_name = 'base_salary' AND m.raw_text IS NOT DISTINCT FROM r.base_salary
WHERE m.amount IS NULL OR m.amount < 1
