SELECT payroll_id, fiscal_year, last_name, first_name, agency_start_date, agency_name, borough, title_description,
       base_salary, regular_hours, regular_gross_paid, ot_hours, total_ot_paid, total_other_pay,
       pay_basis, leave_status,
       compensation AS total_compensation, ot_hours > 0 AS has_overtime, gross AS gross_pay,
       coalesce(agency_start_date::VARCHAR, 'NaT') AS start_date_key
FROM {{ labelled_fact }}
WHERE has_employee AND has_agency AND has_title AND has_location AND has_time
