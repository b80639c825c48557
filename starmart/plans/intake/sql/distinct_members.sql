SELECT DISTINCT agency_name, title_description FROM {{ clean_payroll }}
