WITH members AS (
    SELECT DISTINCT unnest(['agency', 'title', 'location', 'time']) AS dimension,
           unnest([agency_name, title_description, borough, fiscal_year::VARCHAR]) AS member_value,
           unnest([0, 0, 0, fiscal_year]) AS number
    FROM {{ clean_payroll }}
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY number NULLS LAST, member_value NULLS LAST) AS member_id,
       member_value
FROM members
