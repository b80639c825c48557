SELECT * FROM {{ build_warehouse }} WHERE table_name LIKE 'dim%'
