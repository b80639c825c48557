SELECT DISTINCT * FROM {{ converted_export }}
