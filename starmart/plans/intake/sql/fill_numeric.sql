SELECT base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
FROM {{ converted_export }}
