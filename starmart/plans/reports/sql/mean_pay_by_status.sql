SELECT cleaned_status, count(*) AS row_count, avg(regular_gross_paid)::DOUBLE AS avg_regular_pay
FROM {{ labelled_fact }} GROUP BY cleaned_status
