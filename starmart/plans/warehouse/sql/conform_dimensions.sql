WITH members (dimension, member_id, name) AS (
    SELECT 'agency', * FROM wh_agency
    UNION ALL SELECT 'title', * FROM wh_title
    UNION ALL SELECT 'location', * FROM wh_location
), counted AS (
    SELECT dimension, member_id, upper(trim(name, ' ')) AS cleaned_label, count(key_id) AS rows_before
    FROM members LEFT JOIN {{ key_references }} ON key_name = dimension || '_id' AND key_id = member_id
    GROUP BY ALL
)
SELECT dimension, member_id, cleaned_label, min(member_id) OVER same_label AS survivor_id, rows_before,
       if(member_id = survivor_id, sum(rows_before) OVER same_label, 0)::BIGINT AS rows_after
FROM counted WINDOW same_label AS (PARTITION BY dimension, cleaned_label)
