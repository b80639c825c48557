SELECT payroll_id, cleaned_basis, cleaned_status FROM {{ labelled_fact }}
