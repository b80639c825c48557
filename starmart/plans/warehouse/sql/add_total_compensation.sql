SELECT *, (base_salary::DECIMAL(20, 2) + total_ot_paid + total_other_pay)::DECIMAL(20, 2) AS total_compensation
FROM wh_fact
