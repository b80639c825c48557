WITH refs AS {{ key_references }}, members (key_name, key_id) AS (
    SELECT 'employee_id', employee_id FROM wh_employee UNION ALL SELECT 'agency_id', agency_id FROM wh_agency
    UNION ALL SELECT 'title_id', title_id FROM wh_title UNION ALL SELECT 'location_id', location_id FROM wh_location
    UNION ALL SELECT 'time_id', time_id FROM wh_time
), orphans AS (SELECT * FROM refs ANTI JOIN members USING (key_name, key_id) WHERE key_id IS NOT NULL),
matched AS (SELECT * FROM refs SEMI JOIN members USING (key_name, key_id)),
unused AS (SELECT * FROM members ANTI JOIN refs USING (key_name, key_id))
SELECT name AS key_name,
       (SELECT count(*) FROM refs r WHERE r.key_name = name AND key_id IS NULL) AS null_rows,
       (SELECT count(*) FROM orphans o WHERE o.key_name = name) AS orphan_rows,
       (SELECT count(DISTINCT key_id) FROM orphans o WHERE o.key_name = name) AS orphan_ids,
       (SELECT count(*) FROM matched m WHERE m.key_name = name) AS matched_rows,
       (SELECT count(*) FROM unused u WHERE u.key_name = name) AS unused_members
FROM (SELECT unnest(['employee_id', 'agency_id', 'title_id', 'location_id', 'time_id']) AS name)
