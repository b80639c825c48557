SELECT fiscal_year, cleaned_agency, count(*) AS fact_rows, count(*) FILTER (ot_hours > 0) AS overtime_rows,
       sum(total_ot_paid) AS overtime_cost,
       CASE WHEN sum(gross) > 0 THEN sum(total_ot_paid)::DOUBLE / sum(gross) END AS overtime_share,
       count(*) FILTER (total_ot_paid > 0 AND ot_hours <= 0) AS paid_without_hours,
       count(*) FILTER (ot_hours > 0 AND total_ot_paid <= 0) AS hours_without_pay
FROM {{ labelled_fact }} WHERE has_time AND has_agency GROUP BY fiscal_year, cleaned_agency
