-- Every fact row with its labels and derived amounts, and whether each of its keys has a member.
SELECT f.*, fiscal_year, last_name, first_name, agency_start_date, agency_name, borough, title_description,
       (regular_gross_paid::DECIMAL(20, 2) + total_ot_paid + total_other_pay)::DECIMAL(20, 2) AS gross,
       (base_salary::DECIMAL(20, 2) + total_ot_paid + total_other_pay)::DECIMAL(20, 2) AS compensation,
       upper(trim(agency_name, ' ')) AS cleaned_agency,
       upper(trim(title_description, ' ')) AS cleaned_title,
       upper(trim(borough, ' ')) AS cleaned_borough,
       upper(trim(pay_basis, ' ')) AS cleaned_basis,
       upper(trim(leave_status, ' ')) AS cleaned_status,
       e.employee_id IS NOT NULL AS has_employee, a.agency_id IS NOT NULL AS has_agency,
       j.title_id IS NOT NULL AS has_title, l.location_id IS NOT NULL AS has_location, t.time_id IS NOT NULL AS has_time
FROM wh_fact f
LEFT JOIN wh_employee e ON e.employee_id = f.employee_id
LEFT JOIN wh_agency a ON a.agency_id = f.agency_id
LEFT JOIN wh_title j ON j.title_id = f.title_id
LEFT JOIN wh_location l ON l.location_id = f.location_id
LEFT JOIN wh_time t ON t.time_id = f.time_id
