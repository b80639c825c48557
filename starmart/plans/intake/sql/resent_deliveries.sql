WITH delivered AS (
    SELECT delivery_id, received_at,
           [coalesce(cell, '') FOR cell IN [*COLUMNS(* EXCLUDE (delivery_id, received_at, issued_at))]] AS cells
    FROM payroll_feed
), deliveries AS (
    SELECT delivery_id, min(received_at) AS arrival, count(*) AS row_count, list(cells ORDER BY cells) AS content
    FROM delivered GROUP BY delivery_id
)
SELECT delivery_id, first(delivery_id) OVER copies AS original_id, row_count,
       (arrival::DATE - (first(arrival) OVER copies)::DATE)::INTEGER AS days_later
FROM deliveries
WINDOW copies AS (PARTITION BY content ORDER BY arrival, delivery_id)
QUALIFY delivery_id != original_id
