SELECT coalesce(sum(row_count), 0)::BIGINT AS valid_values,
       coalesce(round_even((100 * sum(amount * row_count))::DOUBLE / sum(row_count), 0) / 100, 0) AS mean_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM {{ clean_money }} WHERE column_name = 'base_salary' AND status = 'valid'
