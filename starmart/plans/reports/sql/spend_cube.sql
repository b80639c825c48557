SELECT grouping(fiscal_year, cleaned_agency, cleaned_borough)::INTEGER AS rolled_up,
       fiscal_year, cleaned_agency, cleaned_borough,
       count(*) AS fact_rows, sum(gross) AS gross_pay, sum(compensation) AS total_compensation
FROM {{ labelled_fact }} WHERE has_time AND has_agency AND has_location
GROUP BY CUBE (fiscal_year, cleaned_agency, cleaned_borough) HAVING count(*) > 0
