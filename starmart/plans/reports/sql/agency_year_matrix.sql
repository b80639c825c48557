SELECT cleaned_agency,
       sum(if(fiscal_year = 2014, gross, 0)) AS pay_2014, sum(if(fiscal_year = 2015, gross, 0)) AS pay_2015,
       sum(if(fiscal_year = 2016, gross, 0)) AS pay_2016, sum(if(fiscal_year = 2017, gross, 0)) AS pay_2017
FROM {{ labelled_fact }} WHERE has_agency AND has_time GROUP BY cleaned_agency
