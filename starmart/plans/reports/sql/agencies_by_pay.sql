SELECT cleaned_agency, sum(gross) AS gross_pay FROM {{ labelled_fact }} WHERE has_agency
GROUP BY cleaned_agency ORDER BY gross_pay DESC, cleaned_agency NULLS LAST
