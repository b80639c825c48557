WITH source AS (
    SELECT date_trunc('month', received_at)::DATE AS batch, * EXCLUDE (delivery_id, received_at, issued_at)
    FROM payroll_feed
)
SELECT batch AS batch_month, count(*) AS batch_rows,
       sum(regular_gross_paid) + sum(total_ot_paid) + sum(total_other_pay) AS gross_pay,
       (sum(count(*)) OVER (ORDER BY batch))::BIGINT AS total_rows
FROM {{ cleaned_rows }} GROUP BY batch
