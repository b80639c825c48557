SELECT *, printf('$%.0fM', greatest(COLUMNS('pay_(\d+)')::DOUBLE, 0) * 1e-6) AS "text_\1"
FROM {{ agency_year_matrix }}
