WITH known (dimension, member_id, member_value) AS (
    SELECT 'agency', * FROM wh_agency UNION ALL SELECT 'title', * FROM wh_title
    UNION ALL SELECT 'location', * FROM wh_location UNION ALL SELECT 'time', time_id, fiscal_year::VARCHAR FROM wh_time
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT n.dimension,
       coalesce((SELECT max(member_id) FROM known m WHERE m.dimension = n.dimension), 0)
           + row_number() OVER (PARTITION BY n.dimension ORDER BY n.member_id),
       n.member_value, true
FROM {{ build_dimensions }} n
ANTI JOIN known k ON k.dimension = n.dimension AND k.member_value IS NOT DISTINCT FROM n.member_value
