WITH arrivals AS (
    SELECT issued_at::DATE AS issue_day, received_at > issued_at + INTERVAL 24 HOUR AS is_late,
           len([cell FOR cell IN cells IF coalesce(cell, '') IN {{ missing_spellings }}]) AS missing,
           base_salary NOT IN {{ missing_spellings }} AS has_salary,
           TRY_CAST(regexp_extract(translate(base_salary, '$,', ''), {{ number_pattern }}, 1)
                    AS DECIMAL(18, 2)) AS salary
    FROM (SELECT *, [*COLUMNS(* EXCLUDE (delivery_id, received_at, issued_at))] AS cells FROM payroll_feed)
)
SELECT issue_day, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows, sum(missing)::BIGINT AS missing_cells,
       count(salary) AS valid_salaries, count(*) FILTER (has_salary AND salary IS NULL) AS bad_salaries,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM arrivals GROUP BY issue_day
