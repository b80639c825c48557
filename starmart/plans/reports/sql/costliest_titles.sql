SELECT cleaned_title, sum(gross) AS gross_pay FROM {{ labelled_fact }} WHERE has_title
GROUP BY cleaned_title ORDER BY gross_pay DESC, cleaned_title LIMIT 10
