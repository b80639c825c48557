SELECT * EXCLUDE mid_init FROM payroll_raw
