SELECT (row_number() OVER (ORDER BY sum(total_ot_paid) DESC, cleaned_agency NULLS LAST))::INTEGER AS place,
       cleaned_agency, sum(total_ot_paid) AS overtime_cost
FROM {{ labelled_fact }} WHERE has_agency GROUP BY cleaned_agency QUALIFY place <= 10
