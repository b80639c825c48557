SELECT * FROM {{ load_staging }} WHERE base_salary IS NOT NULL
