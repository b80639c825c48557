SELECT * FROM {{ converted_export }} WHERE base_salary >= 1
