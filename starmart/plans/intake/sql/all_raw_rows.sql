SELECT * FROM payroll_raw
UNION ALL SELECT * EXCLUDE (delivery_id, received_at, issued_at) FROM payroll_feed
