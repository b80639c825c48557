SELECT last_name, first_name, agency_start_date FROM wh_employee
UNION SELECT last_name, first_name, agency_start_date FROM {{ clean_payroll }}
UNION SELECT last_name, first_name, agency_start_date FROM {{ cleaned_feed }}
