-- One row per fact row and key.
SELECT key_name, key_id, regular_gross_paid::DECIMAL(20, 2) + total_ot_paid + total_other_pay AS gross
FROM wh_fact UNPIVOT INCLUDE NULLS (key_id FOR key_name IN (employee_id, agency_id, title_id, location_id, time_id))
