SELECT cleaned_title, sum(gross) AS gross_pay,
       CASE WHEN gross_pay < 1e3 THEN printf('$%.0f', gross_pay::DOUBLE)
            WHEN gross_pay < 1e6 THEN printf('$%.0fK', gross_pay::DOUBLE * 1e-3)
            WHEN gross_pay < 1e9 THEN printf('$%.1fM', gross_pay::DOUBLE * 1e-6)
            ELSE printf('$%.1fB', gross_pay::DOUBLE * 1e-9) END AS amount_text
FROM {{ labelled_fact }} WHERE has_title GROUP BY cleaned_title
