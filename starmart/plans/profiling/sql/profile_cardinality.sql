SELECT column_name, distinct_values FROM {{ column_counts }}
WHERE column_name IN ('agency_name', 'borough', 'title_description', 'leave_status', 'pay_basis', 'fiscal_year')
