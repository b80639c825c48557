SELECT cleaned_basis, cleaned_status, sum(gross) AS gross_pay FROM {{ labelled_fact }} GROUP BY ALL
