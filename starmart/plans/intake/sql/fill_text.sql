SELECT * REPLACE (coalesce(last_name, 'Unknown') AS last_name, coalesce(first_name, 'Unknown') AS first_name,
                  coalesce(borough, 'Unknown') AS borough, coalesce(title_description, 'Unknown') AS title_description)
FROM {{ load_staging }}
