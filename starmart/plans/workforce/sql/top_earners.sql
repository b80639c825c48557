SELECT fiscal_year, cleaned_agency,
       (row_number() OVER (PARTITION BY fiscal_year, cleaned_agency
                           ORDER BY sum(gross) DESC, employee_id))::INTEGER AS place,
       employee_id, last_name, first_name, sum(gross) AS gross_pay
FROM {{ named_fact }} WHERE has_agency
GROUP BY fiscal_year, cleaned_agency, employee_id, last_name, first_name QUALIFY place <= 10
