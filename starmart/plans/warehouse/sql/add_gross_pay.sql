SELECT *, (regular_gross_paid::DECIMAL(20, 2) + total_ot_paid + total_other_pay)::DECIMAL(20, 2) AS gross_pay
FROM wh_fact
