-- The distinct usable records of each batch of `source`, with the derived columns.
SELECT DISTINCT *,
       (base_salary::DECIMAL(20, 2) + total_ot_paid + total_other_pay)::DECIMAL(20, 2) AS total_compensation,
       ot_hours > 0 AS has_overtime
FROM {{ converted_rows }}
WHERE base_salary >= 1
