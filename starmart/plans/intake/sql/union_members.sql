WITH source AS (
    SELECT {'id': delivery_id, 'day': received_at::DATE} AS batch, * EXCLUDE (delivery_id, received_at, issued_at)
    FROM payroll_feed
), members AS (
    SELECT batch, unnest(['agency', 'title', 'location', 'time']) AS dimension,
           unnest([agency_name, title_description, borough, fiscal_year::VARCHAR]) AS member_value
    FROM {{ cleaned_rows }}
)
SELECT dimension, member_value, count(DISTINCT batch.id) AS deliveries,
       min(batch.day) AS first_day, max(batch.day) AS last_day
FROM members GROUP BY ALL
