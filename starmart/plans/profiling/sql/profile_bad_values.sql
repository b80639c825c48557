SELECT coalesce(sum(row_count), 0)::BIGINT AS bad_values
FROM {{ clean_money }} WHERE column_name = 'base_salary' AND status = 'bad'
